"""Files on whatever file system a path names, written from inside tasks.

A plain path is a mounted folder; a URI names its own file system (file, hdfs,
s3, gs, abfs).  A file appears under its name only when it is complete: where a
file system can rename, it is written beside its place first, and object stores
publish an object when its upload ends.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

# Names that Hadoop clients give to a file system known here under another one.
ALIASES = {"s3a": "s3", "s3n": "s3"}
RENAMING = {"local", "hdfs"}


class Store:
    """The file system of ``root``; its methods take full paths under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        scheme, colon, rest = self.root.partition(":")
        if not colon or "/" in scheme:
            self.files, self.base = fs.LocalFileSystem(), os.path.abspath(self.root)
            return
        try:
            self.files, self.base = fs.FileSystem.from_uri(f"{ALIASES.get(scheme, scheme)}:{rest}")
        except pa.ArrowInvalid as error:
            raise ValueError(f"no file system for {root}") from error

    def inner(self, path: str) -> str:
        if path != self.root and not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} is not under {self.root}")
        return self.base.rstrip("/") + path[len(self.root) :]

    def exists(self, path: str) -> bool:
        return self.files.get_file_info(self.inner(path)).type != fs.FileType.NotFound

    def read(self, path: str) -> bytes:
        with self.files.open_input_stream(self.inner(path)) as source:
            return source.read()

    def holds(self, path: str, data: bytes) -> bool:
        """Whether ``path`` is a file with exactly these bytes; its length is compared first."""
        info = self.files.get_file_info(self.inner(path))
        return info.type == fs.FileType.File and info.size == len(data) and self.read(path) == data

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """A stream whose bytes become the file ``path`` once all are written."""
        target = self.inner(path)
        if self.files.type_name not in RENAMING:
            out = self.files.open_output_stream(target)
            yield out
            out.close()
            return
        self.files.create_dir(os.path.dirname(target), recursive=True)
        unfinished = f"{target}.{uuid.uuid4().hex}.part"
        try:
            with self.files.open_output_stream(unfinished) as out:
                yield out
            self.files.move(unfinished, target)
        except BaseException:
            self.files.delete_file(unfinished)
            raise
