"""Arrays in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Store ``array`` as ``folder/name``; a repeated task replaces the file in one step."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The stored array, memory-mapped; from a remote store it is first copied to a file that goes with the worker."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        file = open(f"{path}/{name}", "rb")
    else:
        file = tempfile.TemporaryFile()
        with store.open_input_stream(f"{path}/{name}") as source:
            while block := source.read(1 << 24):
                file.write(block)
        file.flush()
    with file:
        if not os.fstat(file.fileno()).st_size:
            return np.zeros(0, dtype)
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype)
