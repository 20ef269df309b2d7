"""Keeping a table's history on storage, for reading it as it stood at any moment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.jobs.upsert import get_affected_partitions
from cartload.operators.history import as_of, delivery_states, with_landed_at
from cartload.sources.table import Table
from cartload.specs import TableSpec


def initialize_history(history: Table, stored: DataFrame) -> None:
    """Begin a history with the table as it stood before the first delivery."""
    undelivered = {
        "delivery_id": F.lit(None).cast("bigint"),
        "landed_at": F.lit(None).cast("timestamp_ntz"),
    }
    history.overwrite(stored.withColumns(undelivered), partition_by="delivery_id")


def record_deliveries(
    history: Table, spec: TableSpec, delivered: DataFrame, deliveries: DataFrame
) -> None:
    """Add each landed delivery as a partition of its own, in any order and as often as needed."""
    base = history.version()
    states = with_landed_at(delivery_states(spec, delivered), deliveries)
    history.replace_partitions(base, get_affected_partitions(base, delivered), states)


def read_as_of(history: Table, spec: TableSpec, moment: datetime) -> DataFrame:
    """The table at ``moment``, a UTC time without zone.

    All rows of a file have one landing time, so Parquet's statistics skip the later deliveries.
    """
    return as_of(spec, history.read(), moment)
