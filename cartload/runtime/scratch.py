"""Scratch storage for intermediate results that are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Unique to this process, so it never contains another run's data.
_PROCESS_FOLDER = f"cartload-{uuid.uuid4().hex}"
# Thread-local Spark property, inherited by child threads that submit Spark jobs.
_SCOPE_PROPERTY = "cartload.scratch.scope"


def scratch_location(spark: SparkSession) -> str:
    """A fresh location in the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    if not _get_checkpoint_dir(spark):
        sc = spark.sparkContext
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="cartload-")).as_uri())
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{_new_name(spark)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Intended for jobs that run indefinitely."""
    sc, scope = spark.sparkContext, _new_name(spark)
    parent_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope)
        _remove(spark, scope)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call once its results are no longer needed."""
    _remove(spark, _PROCESS_FOLDER)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage, snapshots a result whose sources may change, and gives the optimizer
    accurate size statistics.
    """
    spark = frame.sparkSession
    location = scratch_location(spark)
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


@contextmanager
def cached(frame: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a block that reads it several times.

    Caching is eager by default so that joins in the block are planned with accurate size
    statistics. Pass ``eager=False`` if the block's first action computes every row anyway.
    """
    if frame.is_cached:
        yield frame
        return
    try:
        frame.persist()
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


def _new_name(spark: SparkSession) -> str:
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _PROCESS_FOLDER}/{uuid.uuid4().hex}"


def _remove(spark: SparkSession, relative_path: str) -> None:
    if checkpoint_dir := _get_checkpoint_dir(spark):
        path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir, relative_path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
