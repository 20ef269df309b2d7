"""Compact the small files left by repeated loads into fewer, larger files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.ordering import with_stored_position
from cartload.runtime.scratch import materialize
from cartload.sources.table import Table, Version

ROWS_PER_FILE = 100_000
# Each write task sorts its rows by partition, so larger tables get more tasks, not larger ones.
ROWS_PER_WRITER = 500_000


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each partition into the fewest files of at most ``rows_per_file`` rows each.

    The data is unchanged, and partitions that are already compact are skipped. The rewrite is
    committed atomically at the end. Returns ``row_count``, ``files_before`` and ``files_after``
    for each ``partition``.
    """
    if rows_per_file < 1:
        raise ValueError(f"A file cannot hold at most {rows_per_file} rows")
    base_version = table.version()
    stats_before_df = materialize(_get_partition_stats(table, base_version))
    min_files = F.ceil(F.col("row_count") / rows_per_file)
    needs_compaction = (F.col("files") > min_files) | (
        F.col("largest_file") > rows_per_file
    )
    if target_file_counts := dict(
        stats_before_df.where(needs_compaction).select("partition", min_files).collect()
    ):
        # Number rows by storage position to avoid a sort, then repartition by output file. This
        # spreads a large partition across many write tasks and fills all but one of its files.
        source_df = table.read_located(base_version, target_file_counts)
        numbered_df = with_stored_position(
            source_df, base_version.partition(), name="_row"
        )
        file_number = F.floor((F.col("_row") - 1) / rows_per_file)
        num_files = sum(target_file_counts.values())
        shuffle_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = min(
            num_files,
            max(shuffle_partitions, num_files * rows_per_file // ROWS_PER_WRITER),
        )
        repartitioned_df = numbered_df.repartition(
            num_tasks, base_version.partition(), file_number
        ).drop("_row")
        table.replace_partitions(
            base_version,
            target_file_counts,
            repartitioned_df,
            rows_per_file=rows_per_file,
        )

    stats_after_df = _get_partition_stats(table, table.version())
    files_before_df = stats_before_df.select(
        F.col("partition").alias("same"), F.col("files").alias("files_before")
    )
    return stats_after_df.join(
        files_before_df, F.col("partition").eqNullSafe(F.col("same"))
    ).select(
        "partition", "row_count", "files_before", F.col("files").alias("files_after")
    )


def _get_partition_stats(table: Table, version: Version) -> DataFrame:
    """Return row and file counts per partition, reading only the file footers."""
    by_file = table.read_located(version).groupBy(
        version.partition().alias("partition"), "_file"
    )
    by_partition = by_file.count().groupBy("partition")
    return by_partition.agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.max("count").alias("largest_file"),
    )
