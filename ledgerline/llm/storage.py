"""Files on the storage that the Spark driver and all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


#: Hadoop's names for object stores, and PyArrow's.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_address(uri: str) -> str:
    """``uri`` with the scheme that PyArrow knows the same storage by."""
    scheme, mark, rest = uri.partition("://")
    return f"{SCHEMES.get(scheme, scheme)}://{rest}" if mark else uri


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri`` (a plain path is local or mounted)."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(arrow_address(uri)) if "://" in uri else (fs.LocalFileSystem(), uri)


def write_new(folder: str, suffix: str, parts) -> str:
    """Write byte buffers to a new, uniquely named file of ``folder``; return its URI.

    A task that runs twice writes two files and only the one whose name reaches
    the task's output is ever read, so retries and lost executors do no harm.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
    return uri


def read_whole(uri: str) -> bytes:
    system, path = locate(uri)
    with system.open_input_file(path) as file:
        return file.read()
