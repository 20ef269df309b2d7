import os
from datetime import datetime, timedelta, timezone

import pytest

from cartload.jobs.archive import Archive, archive_files, format_run_timestamp
from cartload.sources import object_store
from cartload.sources.object_store import ObjectStore
from cartload.sources.store_client import StoreClient
from tests.comparison import assert_rows
from tests.helpers import read_files, stopped_at, write_files

RUN_TIME = datetime(2025, 5, 2, 3, 4, 5)
RUN_FOLDER = "archive/2025-05-02_03-04-05"
LANDED_FILES = {
    "a.csv": "\ufeffa\r\n",
    "x/raw/é b.txt": "é",
    "x/_DONE": "",
    "x/.hidden": "h",
    "z.gz": "z",
}
UNRELATED_FILES = {
    "raw-old/a.csv": "old",
    "Raw/a.csv": "other case",
    f"{RUN_FOLDER}/earlier.csv": "earlier",
}
MANIFEST = [
    (f"raw/{key}", f"{RUN_FOLDER}/{key}", len(text.encode()))
    for key, text in LANDED_FILES.items()
]
FILES_AFTER_ARCHIVE = UNRELATED_FILES | {
    f"{RUN_FOLDER}/{key}": text for key, text in LANDED_FILES.items()
}


@pytest.fixture
def store(spark, tmp_path) -> ObjectStore:
    write_files(
        tmp_path,
        UNRELATED_FILES | {f"raw/{key}": text for key, text in LANDED_FILES.items()},
    )
    (tmp_path / "raw/empty").mkdir()
    return ObjectStore(spark, str(tmp_path))


def test_moves_all_files_under_prefix_and_preserves_content(store, tmp_path):
    assert_rows(archive_files(store, "raw/", "archive/", RUN_TIME), MANIFEST)
    assert read_files(tmp_path) == FILES_AFTER_ARCHIVE
    assert_rows(archive_files(store, "raw/", "archive/", RUN_TIME), MANIFEST)
    assert archive_files(store, "raw/", "archive/").isEmpty()


def test_restart_resumes_pending_moves_and_skips_late_arriving_files(store, tmp_path):
    with stopped_at(ObjectStore, "move"):
        archive_files(store, "raw/", "archive/", RUN_TIME)
    (tmp_path / "raw/a.csv").rename(tmp_path / RUN_FOLDER / "a.csv")
    write_files(tmp_path, {"raw/late.csv": "late"})
    assert_rows(archive_files(store, "raw/", "archive/", RUN_TIME), MANIFEST)
    assert read_files(tmp_path) == FILES_AFTER_ARCHIVE | {"raw/late.csv": "late"}


def test_restart_does_not_archive_file_reuploaded_under_same_key(store, tmp_path):
    with stopped_at(ObjectStore, "move", after=True):
        archive_files(store, "raw/", "archive/", RUN_TIME)
    write_files(tmp_path, {"raw/a.csv": "a newer delivery"})
    archive_files(store, "raw/", "archive/", RUN_TIME)
    assert read_files(tmp_path) == FILES_AFTER_ARCHIVE | {
        "raw/a.csv": "a newer delivery"
    }


def test_existing_destination_is_backed_up_and_replaced(store, tmp_path):
    write_files(tmp_path, {f"{RUN_FOLDER}/a.csv": "in the way"})
    archive_files(store, "raw/", "archive/", RUN_TIME)
    ((key, text),) = read_files(tmp_path).items() - FILES_AFTER_ARCHIVE.items()
    assert key.startswith(f"{RUN_FOLDER}/a.csv.replaced-") and text == "in the way"


def test_rejects_archive_inside_source_prefix(store):
    with pytest.raises(ValueError, match="outside"):
        archive_files(store, "raw/", "raw/archive/")


def test_archive_on_different_file_system_fails_fast(store):
    assert not store.client.shares_file_system(StoreClient("s3a://bucket/archive"))
    assert not StoreClient("s3a://one/raw").shares_file_system(
        StoreClient("s3a://other/archive")
    )
    with pytest.raises(ValueError, match="file system"):
        Archive("test", store, "/proc/archive")


def test_run_timestamp_is_formatted_in_utc():
    local_time = datetime(2025, 5, 2, 5, 4, 5, tzinfo=timezone(timedelta(hours=2)))
    assert (
        format_run_timestamp(local_time)
        == format_run_timestamp(RUN_TIME)
        == "2025-05-02_03-04-05"
    )


@pytest.mark.parametrize("limit", [100, 2], ids=["by one task", "by all cores"])
def test_object_keys_round_trip_without_path_traversal(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(object_store, "GLANCE_OBJECTS", limit)
    keys = ["a/", "a//b", "../up", "/top", "a/./%", "a/%../c d", "deep/er/and/deep/er"]
    store = ObjectStore(spark, str(tmp_path / "the store"))
    store.put(
        spark.createDataFrame([(key, "é") for key in keys], ["object_key", "content"])
    )
    objects_df = store.list().objects
    assert_rows(
        objects_df.select("object_key", "size_bytes"), [(key, 2) for key in keys]
    )
    assert os.listdir(tmp_path) == ["the store"]
