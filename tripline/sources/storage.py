"""Files on shared storage, opened from Python inside Spark tasks."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote


def open_location(uri: str):
    """The file system of ``uri`` and the path in it. Takes Spark's spellings (``s3a://``, ``file:/``) and plain paths."""
    from pyarrow import fs

    uri = re.sub(r"^s3[an]://", "s3://", uri)
    if re.match(r"file:/", uri):
        return fs.LocalFileSystem(), "/" + re.sub(r"^file:/+", "", uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def open_listed(path: str):
    """As ``open_location``, for a path as Spark lists files: every character stands for itself, a ``%`` too."""
    scheme, mark, rest = path.partition("://")
    return open_location(f"{scheme}://{quote(rest)}" if mark and scheme != "file" else path)


def write_whole(filesystem, path: str, parts) -> None:
    """Write ``parts`` (bytes-like) to ``path`` under another name first, so that no reader ever sees half a file."""
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder, recursive=True)
    temporary = f"{folder}/_tmp-{uuid.uuid4().hex}-{name}"
    with filesystem.open_output_stream(temporary) as out:
        for part in parts:
            out.write(part)
    filesystem.move(temporary, path)


def remove_own_folder(uri: str) -> None:
    """Delete a folder that this run has made for itself; one that was never written is no error."""
    filesystem, path = open_location(uri)
    if filesystem.get_file_info(path).type.name == "Directory":
        filesystem.delete_dir(path)
