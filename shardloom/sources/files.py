"""File-system access for shard stores through pyarrow.fs.

Works on local paths, ``file:`` URIs and any URI pyarrow can open (HDFS,
S3, GCS), from the driver and from executors alike.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def join(uri: str, name: str) -> str:
    return f"{uri.rstrip('/')}/{name}"


def list_names(uri: str) -> list[str]:
    """Base names of the entries directly inside folder ``uri`` ([] if absent)."""
    fsys, path = filesystem(uri)
    info = fsys.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return []
    entries = fsys.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(e.base_name for e in entries)


def create_fresh_dir(uri: str) -> None:
    """Create folder ``uri``; refuse it if it already holds anything.

    A store written over an older one would leave the older run's higher
    shard numbers behind, and readers would pick them up. The library never
    deletes files it did not make, so a non-empty folder is an error.
    """
    names = list_names(uri)
    if names:
        raise FileExistsError(f"output folder {uri} is not empty ({len(names)} entries)")
    fsys, path = filesystem(uri)
    fsys.create_dir(path, recursive=True)


def write_bytes_atomic(uri: str, data: bytes) -> None:
    """Write a small file completely or not at all (temporary name, then rename)."""
    fsys, path = filesystem(uri)
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with fsys.open_output_stream(tmp) as out:
        out.write(data)
    fsys.move(tmp, path)


def read_bytes(uri: str) -> bytes:
    fsys, path = filesystem(uri)
    with fsys.open_input_stream(path) as f:
        return f.read()


def file_size(uri: str) -> int:
    fsys, path = filesystem(uri)
    return fsys.get_file_info(path).size
