"""Binary files in shared storage, written and read by tasks.

Paths are URIs that ``pyarrow.fs`` knows (local, HDFS, S3, GCS) or absolute local paths.
A task that runs again writes a file of another name; only the files that a job's
committed table lists belong to its result.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def new_name(folder: str, part: int, ending: str) -> str:
    """A name that no other attempt at the same part uses."""
    return f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.{ending}"


def create(path: str):
    """A new file for writing; its folder is made where missing."""
    store, inner = _place(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_for_reading(path: str):
    """A file that can be read at any position."""
    store, inner = _place(path)
    return store.open_input_file(inner)


def listing(folder: str, endings: tuple[str, ...]) -> list[tuple[str, int]]:
    """(path, size) of the files below a folder whose names end in one of ``endings``."""
    store, inner = _place(folder)
    found = store.get_file_info(fs.FileSelector(inner, recursive=True))
    base = folder.rstrip("/")
    return sorted((base + f.path[len(inner.rstrip("/")):], f.size) for f in found
                  if f.type == fs.FileType.File and f.path.endswith(endings))
