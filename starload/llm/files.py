"""Files that tasks write and read themselves, in any store that pyarrow can reach.

A task names its file after its partition and a random suffix and reports it as a row. Only reported files
count, so a repeated or speculative attempt leaves at most an unread file behind.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext


def _located(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create(folder: str, suffix: str) -> tuple[str, int, pa.NativeFile]:
    """A new file in the folder for the running task: its path, the task's partition, and the open file."""
    part = TaskContext.get().partitionId()
    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, part, system.open_output_stream(inner, compression=None)


def open_output(path: str) -> pa.NativeFile:
    system, inner = _located(path)
    return system.open_output_stream(inner, compression=None)


def open_input(path: str) -> pa.NativeFile:
    """The file for random access; a local one is mapped into memory."""
    system, inner = _located(path)
    return pa.memory_map(inner) if isinstance(system, pafs.LocalFileSystem) else system.open_input_file(inner)


def open_stream(path: str) -> pa.NativeFile:
    system, inner = _located(path)
    return system.open_input_stream(inner, compression=None)
