"""Block-compressed file I/O for tasks on a shared file system."""

from __future__ import annotations

import os
import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow import NativeFile, fs

_GZIP_WBITS = 31


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else os.path.abspath(folder))


class BlockWriter(AbstractContextManager):
    """Write blocks to a new file as separate gzip members, together forming a valid gzip file.

    File names are unique, so task attempts never write to the same file. Readers open only files
    reported by successful attempts, and never see orphaned output from a lost executor.
    """

    def __init__(self, folder: str, suffix: str):
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = filesystem.open_output_stream(
            f"{path}/{self.name}", None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a block and return its offset and compressed length."""
        compressed = zlib.compress(content, 3, _GZIP_WBITS)
        self._stream.write(compressed)
        self.size += len(compressed)
        return self.size - len(compressed), len(compressed)

    def __exit__(self, *_: object) -> None:
        self._stream.close()


class BlockReader(AbstractContextManager):
    """Read blocks by byte range from files in a folder, keeping the most recent file open."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._name: str | None = None
        self._file: NativeFile | None = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()
