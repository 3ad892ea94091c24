"""Read a drop folder file inside a task while other processes may modify, rename or delete it.

A file version is identified by its listed path, size and modification time. A read is valid only if these
still match afterwards, so tasks that share a file never combine data from two different versions.
"""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from enum import StrEnum
from functools import lru_cache
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs

_BUFFER_BYTES = 1 << 16
_get_file_system = lru_cache(maxsize=16)(arrow_fs.FileSystem.from_uri)


class FileProblem(StrEnum):
    """The reason a file produced no rows. Only ``BROKEN`` is caused by the file's content."""

    BROKEN = "broken"
    CHANGED = "changed"
    FORBIDDEN = "forbidden"
    VANISHED = "vanished"


class FileUnavailableError(Exception):
    """Non-retryable error raised when the listed version of a file cannot be read."""

    def __init__(self, problem: FileProblem):
        super().__init__(problem)
        self.problem = problem


class RetryableStorageError(Exception):
    """A read failure that Spark should retry. Not an ``OSError``, which parsers would treat as a corrupt file."""


class DroppedFile(NamedTuple):
    """A file at ``file_path`` under the URI ``folder``, or held in memory as ``file_bytes``."""

    file_path: str
    folder: str | None
    n_bytes: int
    modified: int | None
    file_bytes: bytes | None = None

    @classmethod
    def of(cls, row: Mapping[str, Any]) -> "DroppedFile":
        """Create an instance from a table row."""
        return cls(*map(row.get, cls._fields))

    @contextmanager
    def opened(self) -> Iterator[BinaryIO]:
        """Open a seekable stream. Raises :class:`FileUnavailableError`, also on exit, if the listing is stale."""
        if self.folder is None:
            yield io.BytesIO(self.file_bytes)
            return
        file_system, root = _get_file_system(self.folder)
        try:
            with _translate_storage_errors():
                file = file_system.open_input_file(f"{root}/{self.file_path}")
            with file:
                yield io.BufferedReader(
                    _RandomAccessReader(file, self.n_bytes), _BUFFER_BYTES
                )
        finally:
            if problem := self.change():
                raise FileUnavailableError(problem)

    def change(self) -> FileProblem | None:
        """Return how the file has changed since it was listed, or ``None`` if it is unchanged."""
        file_system, root = _get_file_system(self.folder)
        try:
            file_info = file_system.get_file_info(f"{root}/{self.file_path}")
        except PermissionError:
            return FileProblem.FORBIDDEN
        if not file_info.is_file:
            return FileProblem.VANISHED
        return (
            None
            if (file_info.size, file_info.mtime_ns) == (self.n_bytes, self.modified)
            else FileProblem.CHANGED
        )


class _RandomAccessReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, size: int):
        self._file = file
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        with _translate_storage_errors():
            data = self._file.read_at(
                min(len(buffer), self._size - self._position), self._position
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def _translate_storage_errors() -> Iterator[None]:
    try:
        yield
    except FileNotFoundError:
        raise FileUnavailableError(FileProblem.VANISHED) from None
    except PermissionError:
        raise FileUnavailableError(FileProblem.FORBIDDEN) from None
    except OSError as error:
        raise RetryableStorageError(str(error)) from error
