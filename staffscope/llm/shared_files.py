"""Files that tasks write to and read from the storage that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs

_FETCHED: dict[str, str] = {}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_once(uri: str, data: bytes) -> None:
    """Write a whole file under a temporary name and rename it, so that readers never see a part.

    Repeated attempts of a task write the same content.
    """
    system, path = locate(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        out.write(data)
    system.move(part, path)


def mapped(uri: str, dtype=np.uint8) -> np.ndarray:
    """Memory-map a shared file; from remote storage it is first copied once per worker process."""
    system, path = locate(uri)
    if not isinstance(system, fs.LocalFileSystem):
        if uri not in _FETCHED:
            with system.open_input_stream(path, compression=None) as source, \
                    tempfile.NamedTemporaryFile(delete=False) as copy:
                while block := source.read(8 << 20):
                    copy.write(block)
            _FETCHED[uri] = copy.name
        path = _FETCHED[uri]
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


def read_ranges(uri: str, starts: list[int], lengths: list[int], gap: int = 64 << 10, most: int = 8 << 20) -> list[bytes]:
    """Byte ranges of a file, in the order given, which must be ascending.

    Ranges that lie less than ``gap`` bytes apart come from one read of up to
    ``most`` bytes, or of one longer range.
    """
    system, path = locate(uri)
    found: list[bytes] = []
    with system.open_input_file(path) as source:
        first = 0
        for last in range(1, len(starts) + 1):
            end = starts[last - 1] + lengths[last - 1]
            if last < len(starts) and starts[last] - end < gap and starts[last] + lengths[last] - starts[first] <= most:
                continue
            block = memoryview(source.read_at(end - starts[first], starts[first]))
            found += [bytes(block[s - starts[first] : s - starts[first] + n])
                      for s, n in zip(starts[first:last], lengths[first:last], strict=True)]
            first = last
    return found
