"""Opening the file system behind a path.

Paths may be plain local paths, ``file:`` URIs or URIs of a cluster file
system (``hdfs://``, ``s3://`` ...); ``pyarrow.fs`` resolves each.
"""

from __future__ import annotations

import re


def filesystem(path: str):
    """``(pyarrow FileSystem, path inside it)`` for ``path``."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
