"""Binary files on the shared store, written and range-read by tasks.

Paths are those Spark uses (``file:``, ``hdfs:``, ``s3:`` ... or a plain path). Each attempt of a task writes a file
of its own name and reports it only when the file is complete, so lost executors and repeated tasks leave at most
files that nobody lists.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(folder: str, stem: str, suffix: str):
    """(path, stream) of a new file in the folder, under a name that no other attempt uses."""
    path = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex}{suffix}"
    store, local = _open(path)
    store.create_dir(local.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(local) as stream:
        yield path, stream


def open_file(path: str):
    """A seekable stream that reads only the ranges asked for."""
    store, local = _open(path)
    return store.open_input_file(local)
