"""Run a refresh in the current directory, failing each file task once after it does its work.

Uses a separate session with Spark's defaults and workers that cannot import the library.
The command-line argument is the directory that contains the library.
"""

import json
import sys
from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import SparkSession


def fail_once(method):
    def wrapper(*args):
        result = method(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Task lost on purpose")
        return result

    return wrapper


def main() -> None:
    sys.path.append(sys.argv[1])
    from cartload.jobs.intake import Zones
    from cartload.jobs.refresh import refresh
    from cartload.sources.store_client import StoreClient

    for method_name in ("children", "open", "move"):
        setattr(StoreClient, method_name, fail_once(getattr(StoreClient, method_name)))
    builder = SparkSession.builder.master("local[4, 2]").config(
        "spark.ui.enabled", "false"
    )
    zones = Zones("raw", "tables", "results", "archive")
    summary_df = refresh(builder.getOrCreate(), zones, "shop", datetime(2025, 5, 2))
    print(json.dumps(dict(summary_df.select("table_name", "row_count").collect())))


if __name__ == "__main__":
    main()
