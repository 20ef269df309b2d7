"""Row lineage metadata, recorded in the same format by every job so that jobs can share a table.

Rows arrive through two ingestion channels, each with its own ordering: head office deliveries by
sequence number, and shop uploads by timestamp. Each row has one hidden column per channel, holding
the latest position at which its key was seen in that channel. This distinguishes late-arriving rows
from new ones, regardless of which job last wrote the key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.specs import UPLOAD_ORDER

DELIVERY = "_delivery"
UPLOAD = "_upload"
CHANNELS = (DELIVERY, UPLOAD)


def delivery_origin(df: DataFrame) -> Column:
    """Build the delivery lineage struct: ``delivery_id``, ``line_no`` and source file, if any."""
    source_file = (
        F.col("object_key")
        if "object_key" in df.columns
        else F.lit(None).cast("string")
    )
    return F.struct("delivery_id", "line_no", source_file.alias("object_key")).alias(
        DELIVERY
    )


def upload_origin() -> Column:
    """Build the lineage struct for rows read from landing zone files."""
    return F.struct(*UPLOAD_ORDER).alias(UPLOAD)
