"""Raw files that tasks write to and read from a folder all machines share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; ``file:/a b`` is a plain path with its scheme, as Spark writes it."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def whole_file(uri: str) -> Iterator[NativeFile]:
    """A stream whose content appears at ``uri`` once complete.

    A task that is lost leaves no part of the file under its name, and one
    that runs twice writes the same file again.
    """
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}.unfinished"
    with store.open_output_stream(unfinished, compression=None) as out:
        yield out
    store.move(unfinished, path)


def make_folder(uri: str) -> None:
    """Make sure that the folder is there, also if no file will be written to it."""
    store, path = _located(uri)
    store.create_dir(path, recursive=True)


def open_file(uri: str) -> NativeFile:
    """The file at ``uri``, open for reading from any position."""
    store, path = _located(uri)
    return store.open_input_file(path)


def files_in(folder: str) -> list[tuple[str, int]]:
    """Path and size of the complete files of a folder, in the order of their names."""
    store, path = _located(folder)
    found = sorted((f.path, f.size) for f in store.get_file_info(fs.FileSelector(path)) if f.is_file and not f.path.endswith(".unfinished"))
    scheme = folder.partition("://")[0] + "://" + folder.partition("://")[2].partition("/")[0] if "://" in folder and not folder.startswith("file:") else ""
    return [(scheme + path, size) for path, size in found]
