"""Binary files that tasks write to, and read from, a folder all executors share.

A task writes to a name of its own attempt and returns the name with its
rows.  Spark keeps the rows of one attempt only, so a file left by a lost or
repeated attempt is never listed, and never read.
"""

from __future__ import annotations

import uuid
from typing import IO

from pyarrow import fs


def create(folder: str, prefix: str, suffix: str) -> tuple[str, IO[bytes]]:
    """A new file in ``folder`` (a URI or an absolute path): its name and the open file."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)


def open_file(folder: str, name: str) -> IO[bytes]:
    """Open a file of ``folder`` for reading from its start."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_stream(f"{path}/{name}", buffer_size=1 << 20)


def open_at(folder: str, name: str) -> IO[bytes]:
    """Open a file of ``folder`` for reading from any place."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
