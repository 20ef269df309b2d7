"""Lease-based locking that prevents concurrent runs on the same tables."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartload.errors import RunInProgressError
from cartload.runtime.folder import Folder

LEASE_SECONDS = 120


@contextmanager
def exclusive_run(
    spark: SparkSession, location: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease on ``location`` for the duration of the block, or raise RunInProgressError.

    Leases are numbered files. A heartbeat thread renews the holder's file, so the lease of a
    killed run expires after ``lease_seconds`` and the next run acquires the next number.
    """
    leases = Folder(spark, f"{location}/_leases")
    last_lease_id = leases.last_number("{}.held".format)
    if last_lease_id and not leases.has(f"{last_lease_id}.released"):
        if time.time() - leases.modified_at(f"{last_lease_id}.held") < lease_seconds:
            raise RunInProgressError(f"Another run is active on {location}")
    lease_id = last_lease_id + 1
    try:
        leases.publish(f"{lease_id}.held")
    except FileExistsError as exc:
        raise RunInProgressError(f"Another run has just started on {location}") from exc

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            leases.write(f"{lease_id}.held")

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        leases.write(f"{lease_id}.released")
