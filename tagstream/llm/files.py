"""Binary files that tasks write to, and read from, a folder all machines share.

Paths are URIs, as in ``spark.checkpoint.dir``; a plain path is a mounted
folder.  A task's retries write files of their own names, and only the rows of
the attempt that Spark commits name a file, so a lost executor leaves at most
a stray file and never a wrong result.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create(folder: str, name: str) -> tuple[str, NativeFile]:
    """A new file in ``folder``: its path and the stream to write it."""
    system, inner = FileSystem.from_uri(folder)
    system.create_dir(inner, recursive=True)
    unique = f"{uuid.uuid4().hex[:12]}-{name}"
    return f"{folder}/{unique}", system.open_output_stream(f"{inner}/{unique}", compression=None)


def open_file(path: str) -> NativeFile:
    """A stored file, open for random access."""
    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)
