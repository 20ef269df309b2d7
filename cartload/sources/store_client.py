"""What a task uses to reach the objects of a store, through Arrow's file systems."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from cartload.errors import FileChangedError

# A folder marker is stored as a file of this name. Key segments that a file system cannot hold
# ('', '.' and '..') are stored behind a '%', so that no key can point outside its store.
_MARKER = "%marker"
_RESERVED_SEGMENT_PATTERN = re.compile(rf"%*(\.{{0,2}}|{_MARKER})")

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:]+):(//(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A listed object, or with its key alone, a folder that is still to be listed."""

    key: str
    size: int | None = None
    written_us: int | None = None

    @classmethod
    def of(cls, key: str, info: fs.FileInfo) -> Entry:
        return cls(key, info.size or 0, (info.mtime_ns or 0) // 1000)


class StoreClient:
    """The objects under the root ``uri``. It travels to the tasks and connects on first use."""

    def __init__(self, uri: str):
        self.uri = uri
        self._connection: tuple[fs.FileSystem, str] | None = None

    def descendants(self, prefix: str) -> Iterator[Entry]:
        """All objects under a key prefix."""
        for entry in self.children(prefix):
            yield from self.descendants(entry.key) if entry.size is None else [entry]

    def children(self, prefix: str) -> Iterator[Entry]:
        """The objects and folders directly under a key prefix. An empty folder is its marker."""
        folder = prefix[: prefix.rfind("/") + 1]
        path = self._path(folder).rpartition("/")[0]
        found = self._filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        if not found and prefix.endswith("/"):
            info = self._filesystem.get_file_info(path)
            if info.type == fs.FileType.Directory:
                yield Entry.of(folder, info)
        for info in found:
            key = folder + _unescape(info.base_name)
            if key.startswith(prefix):
                yield Entry.of(key, info) if info.is_file else Entry(f"{key}/")

    def entry(self, key: str) -> Iterator[Entry]:
        """The object with this key, if there is one."""
        info = self._filesystem.get_file_info(self._path(key))
        if info.is_file:
            yield Entry.of(key, info)

    def open(self, key: str, listed_size: int) -> pa.NativeFile:
        file = self._filesystem.open_input_file(self._path(key))
        if file.size() != listed_size:
            file.close()
            raise FileChangedError(f"{self.uri}/{key}")
        return file

    def create(self, key: str) -> pa.NativeFile:
        return self._filesystem.open_output_stream(self._prepare(key), compression=None)

    def write(self, key: str, content: bytes) -> None:
        with self.create(key) as file:
            file.write(content)

    def shares_file_system(self, other: StoreClient) -> bool:
        """Whether objects can be moved between the two stores."""
        return _get_file_system_id(self.uri) == _get_file_system_id(other.uri)

    def changed(self, listed: Sequence[Entry]) -> list[str]:
        """The keys of the objects that were replaced or removed since they were listed."""
        found = self._filesystem.get_file_info(
            [self._path(entry.key) for entry in listed]
        )
        return [
            entry.key
            for entry, now in zip(listed, found)
            if Entry.of(entry.key, now) != entry
        ]

    def move(self, listed: Entry, target: StoreClient, target_key: str) -> None:
        """Move an object, unless that was done before or it has been replaced since its listing."""
        source = self._path(listed.key)
        destination = target._prepare(target_key)
        at_source, at_destination = self._filesystem.get_file_info(
            [source, destination]
        )
        if not at_source.is_file and not at_destination.is_file:
            raise FileNotFoundError(source)
        if at_source.is_file and Entry.of(listed.key, at_source) == listed:
            if at_destination.is_file:
                self._filesystem.move(
                    destination, f"{destination}.replaced-{uuid.uuid4().hex}"
                )
            self._filesystem.move(source, destination)

    @property
    def _filesystem(self) -> fs.FileSystem:
        return self._connect()[0]

    def _path(self, key: str) -> str:
        *folders, name = key.split("/")
        stored = [*map(_escape, folders), _escape(name) if name else _MARKER]
        return "/".join([self._connect()[1], *stored])

    def _prepare(self, key: str) -> str:
        path = self._path(key)
        self._filesystem.create_dir(path.rpartition("/")[0])
        return path

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if self._connection is None:
            uri = _URI_PATTERN.fullmatch(self.uri)
            scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
            filesystem, top = fs.FileSystem.from_uri(
                f"{scheme}://{uri['authority'] or ''}/"
            )
            self._connection = filesystem, top.rstrip("/") + uri["path"].rstrip("/")
        return self._connection


def _get_file_system_id(uri: str) -> tuple:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).group(
        "scheme", "authority", "path"
    )
    if scheme != "file":
        return _ARROW_SCHEMES.get(scheme, scheme), authority
    while not os.path.exists(path):
        path = os.path.dirname(path)
    return scheme, os.stat(path).st_dev


def _escape(segment: str) -> str:
    return f"%{segment}" if _RESERVED_SEGMENT_PATTERN.fullmatch(segment) else segment


def _unescape(name: str) -> str:
    if name == _MARKER:
        return ""
    return name[1:] if _RESERVED_SEGMENT_PATTERN.fullmatch(name) else name
