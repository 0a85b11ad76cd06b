"""Files that tasks write to and read from the storage all executors share.

A task may run twice, so every attempt writes a file of its own name, and only
the rows that Spark commits say which files count.  Files of lost attempts stay
unlisted.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def new_file(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


@contextmanager
def writer(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield out


@contextmanager
def reader(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        yield file
