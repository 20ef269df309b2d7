"""Test helpers for files, session settings and fault injection."""

import contextlib
import io
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartload.operators import joins
from cartload.runtime import sizing
from cartload.session import temporary_settings
from cartload.sources import numbered_csv, object_store
from cartload.specs import SHOP_TABLES, TableSpec


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_files(root: Path | str) -> dict[str, str]:
    """Return the text of each file under ``root`` by relative path, excluding archive metadata."""
    paths = (p for p in Path(root).rglob("*") if p.is_file() and "_runs" not in p.parts)
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in paths}


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before (or ``after``) a function's n-th call and assert the block raises."""
    original = getattr(owner, name)
    call_counter = iter(range(1, 10_000))

    def inject_crash(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        with pytest.raises(Exception, match="Stopped on purpose"):
            yield


@contextlib.contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable small-input optimizations so that tests exercise the large-input code paths."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, conf_overrides
    ):
        patch.setattr(sizing, "ONE_TASK_BYTES", -1)
        patch.setattr(joins, "PROBED_SHARE", 1.0)
        patch.setattr(joins, "NARROW_BROADCAST_ROWS", -1)
        patch.setattr(numbered_csv, "ONE_TASK_FILE_BYTES", -1)
        patch.setattr(object_store, "GLANCE_OBJECTS", 0)
        yield


def csv_with_keys(spec: TableSpec, keys: Iterable[str], filler: str = "v") -> str:
    """Build a table's CSV text with one record per key and ``filler`` in all other fields."""
    records = [
        [key if column == spec.key else filler for column in spec.columns]
        for key in keys
    ]
    return "".join(",".join(record) + "\n" for record in [spec.columns, *records])


def drop(folder: str = "", filler: str = "v", **keys: Iterable[str]) -> dict[str, str]:
    """Return CSV text by path for one delivery or drop folder, given each table's row keys."""
    return {
        f"{folder}/{spec.file_name}".lstrip("/"): csv_with_keys(
            spec, keys[spec.name], filler
        )
        for spec in SHOP_TABLES
        if spec.name in keys
    }
