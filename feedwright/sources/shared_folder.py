"""Shared storage access for tasks and streaming sources without the JVM, and offset checkpointing on top of it."""

from __future__ import annotations

import json
import os
import re
import uuid
from functools import cached_property

import pyarrow.fs

from feedwright.session import register_modules_by_value

register_modules_by_value(__name__)


class SharedFolder:
    """A directory on a mounted file system, HDFS, S3, GCS or Azure. A *note* is a small JSON metadata file in it."""

    def __init__(self, uri: str) -> None:
        self.uri = uri.rstrip("/") if re.match(r"\w+:/", uri) else os.path.abspath(uri)
        self.system, self._root = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.uri)
        )

    def __truediv__(self, name: str) -> SharedFolder:
        return SharedFolder(f"{self.uri}/{name}")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def create(self) -> SharedFolder:
        self.system.create_dir(self._root)
        return self

    def holds(self, name: str) -> bool:
        return self.system.get_file_info(self.path(name)).is_file

    def files(self) -> dict[str, pyarrow.fs.FileInfo]:
        """List all files recursively, keyed by relative path."""
        entries = self.system.get_file_info(
            pyarrow.fs.FileSelector(self._root, allow_not_found=True, recursive=True)
        )
        return {
            info.path.removeprefix(f"{self._root}/"): info
            for info in entries
            if info.is_file
        }

    def folders(self) -> set[str]:
        """Return the names of the immediate subdirectories."""
        entries = self.system.get_file_info(
            pyarrow.fs.FileSelector(self._root, allow_not_found=True)
        )
        return {info.base_name for info in entries if not info.is_file}

    def read_note(self, name: str, default: object = None) -> object:
        try:
            with self.system.open_input_stream(self.path(name)) as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return default

    def write_note(self, name: str, content: object) -> None:
        """Write a JSON file atomically, so readers never see partial content."""
        temp_path = self.create().path(f".{uuid.uuid4().hex}.draft")
        with self.system.open_output_stream(temp_path) as file:
            file.write(json.dumps(content).encode())
        self.system.move(temp_path, self.path(name))


class OffsetCheckpoint:
    """Persists the end offset of a stream's last planned micro-batch across restarts.

    A source needs this offset to limit the next micro-batch, but Spark requests a Python source's end offset
    without passing the start offset. Spark does pass both before running or replaying each micro-batch, so
    updating the stored offset at that point keeps it consistent with Spark's own checkpoint.
    """

    _NOTE = "_bookmark"

    def __init__(self, folder: SharedFolder, first: dict) -> None:
        self._folder, self._first_if_new = folder, first

    @property
    def first(self) -> dict:
        return self._offsets["first"]

    @property
    def planned(self) -> dict:
        return self._offsets["planned"]

    def move(self, start: dict, end: dict) -> None:
        if self.planned not in (start, end):
            raise ValueError(
                f"the bookmark in {self._folder.uri} belongs to another checkpoint"
            )
        if self.planned != end:
            self._folder.write_note(self._NOTE, self._offsets | {"planned": end})
            self._offsets["planned"] = end

    @cached_property
    def _offsets(self) -> dict:
        if not self._folder.holds(self._NOTE):
            self._folder.write_note(
                self._NOTE, {"first": self._first_if_new, "planned": self._first_if_new}
            )
        return self._folder.read_note(self._NOTE)
