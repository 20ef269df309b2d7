import json
import subprocess
import sys
import threading
from pathlib import Path

import pytest

import cartload
from cartload.runtime.scratch import (
    cached,
    discard_scratch,
    materialize,
    scratch_location,
)
from cartload.runtime.threads import map_concurrently
from cartload.specs import SHOP_TABLES
from tests.helpers import csv_with_keys, read_files, write_files


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_runs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    write_files(checkpoint_dir, {"cartload-of-another-run/part": "theirs"})
    assert Path(scratch_location(spark)).is_relative_to(checkpoint_dir)
    (scratch_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    discard_scratch(spark)
    assert not Path(scratch_file.removeprefix("file:")).exists()
    assert read_files(checkpoint_dir / "cartload-of-another-run") == {"part": "theirs"}


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_map_concurrently_waits_for_other_calls_before_raising(spark):
    failed, completed = threading.Event(), []

    def run_task(index: int) -> None:
        if index == 0:
            failed.set()
            raise KeyError(index)
        failed.wait()
        completed.append(spark.range(index).count())

    with pytest.raises(KeyError):
        map_concurrently(spark, run_task, range(3))
    assert sorted(completed) == [1, 2]


def test_refresh_recovers_from_task_failures_with_default_session_config(tmp_path):
    files = {
        spec.file_name: csv_with_keys(spec, ["v", "v", "w"]) for spec in SHOP_TABLES
    }
    write_files(tmp_path / "raw", files)
    script = Path(__file__).with_name("flaky_refresh.py")
    command = [sys.executable, script, Path(cartload.__file__).parents[1]]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert "Task lost on purpose" in result.stderr
    assert json.loads(result.stdout) == {spec.name: 2 for spec in SHOP_TABLES}
    assert read_files(tmp_path / "archive/2025-05-02_00-00-00") == files
