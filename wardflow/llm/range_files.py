"""Files of concatenated gzip members, written by tasks and read back by byte range.

Tasks access the files through Arrow file systems, so the directory can be on HDFS, an object store
or a mount shared by all executors.
"""

import gzip
import uuid
from contextlib import AbstractContextManager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wardflow.sources import files

_COMPRESSION_LEVEL = 3


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI for ``folder`` that resolves identically on every executor."""
    return quote(files.qualify_path(spark, folder), safe="/:@")


class MemberWriter(AbstractContextManager):
    """Writes gzip members to a uniquely named file, so task retries never conflict.

    The file is renamed to its final path only after a successful write.
    """

    def __init__(self, uri: str, suffix: str):
        self._file_system, folder = FileSystem.from_uri(uri)
        self._file_system.create_dir(folder)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._path = f"{folder}/{self.name}"
        self._stream = self._file_system.open_output_stream(
            f"{self._path}.open", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> dict:
        """Write ``content`` as a gzip member and return its ``file``, ``offset`` and ``length``."""
        offset = self.size
        self.size += self._stream.write(
            gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        )
        return {"file": self.name, "offset": offset, "length": self.size - offset}

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._file_system.move(f"{self._path}.open", self._path)


class MemberReader(AbstractContextManager):
    """Reads gzip members from a directory by byte range, keeping the last-used file open."""

    def __init__(self, uri: str):
        self._file_system, self._folder = FileSystem.from_uri(uri)
        self._name = self._file = None

    def read(self, location: dict) -> bytes:
        """Read and decompress the member at ``location`` (``file``, ``offset`` and ``length``)."""
        if location["file"] != self._name:
            self._close()
            self._name = location["file"]
            self._file = self._file_system.open_input_file(
                f"{self._folder}/{self._name}"
            )
        return gzip.decompress(
            self._file.read_at(location["length"], location["offset"])
        )

    def __exit__(self, *_) -> None:
        self._close()

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
