"""Streaming jobs whose results are independent of arrival order, batch boundaries and restarts.

Each function returns a configured writer; start it with ``drain`` or ``follow``. No job uses a
watermark, because deliveries and corrections can arrive days late and must still be processed.
"""

from cartload.streaming.running import drain, follow

__all__ = ["drain", "follow"]
