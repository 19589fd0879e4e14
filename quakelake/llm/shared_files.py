"""Plain files that tasks write to and read from the shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def written(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only once it is complete, so a
    repeated or lost task never leaves half of one."""
    store, path = located(uri)
    folder = path.rpartition("/")[0]
    store.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as file:
        yield file
    store.move(unfinished, path)


def save_array(uri: str, values: np.ndarray) -> None:
    with written(uri) as file:
        file.write(np.ascontiguousarray(values).data)


def mapped_array(uri: str, dtype: str) -> np.ndarray:
    """A saved array, memory-mapped.  From a store without mappable files it is
    first copied to a local file that goes with the mapping."""
    store, path = located(uri)
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path, compression=None) as file:
        while chunk := file.read(1 << 22):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, dtype, "r")
