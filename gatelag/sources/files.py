"""Utilities for any Hadoop-compatible file system (HDFS, an object store, a mounted folder).

These handle only metadata, file heads and tails, and small JSON documents. Rows are always read and written by Spark.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_CODEC_FACTORY = "org.apache.hadoop.io.compress.CompressionCodecFactory"


class Location:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own_temporary = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List this folder's entries sorted by name, skipping hidden ones as Spark does."""
        fs, path = self._resolve()
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def numbered(self, number: int, suffix: str = "") -> Location:
        """Return the child path for a 1-based sequence number."""
        return self / f"{number:010d}{suffix}"

    def count_numbered(self, suffix: str = "") -> int:
        """Count the sequentially numbered entries in this folder, using binary search to avoid a slow listing."""
        upper_bound = 1
        while self.numbered(upper_bound, suffix).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self.numbered(n, suffix).exists(),
        )

    def data_files(self) -> Iterator[Location]:
        """Yield this file, or recursively yield the non-hidden files under this folder."""
        fs, path = self._resolve()
        if fs.getFileStatus(path).isFile():
            yield self
        else:
            for child in self.children():
                yield from child.data_files()

    def first_line(self) -> str:
        """Return the first non-blank line, or an empty string. As in Spark, the file extension selects the codec."""
        fs, path = self._resolve()
        java_io = self.spark._jvm.java.io
        codec_factory = getattr(self.spark._jvm, _CODEC_FACTORY)
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(path)
        with closing(fs.open(path)) as file, closing(
            codec.createInputStream(file) if codec else file
        ) as stream:
            reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), "")

    def opening_line(self) -> str:
        """Return the ``first_line`` of this file, or of the first non-blank file under this folder."""
        return next(filter(None, (part.first_line() for part in self.data_files())), "")

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the end of this file, without decompressing."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as file:
            file.seek(max(0, fs.getFileStatus(path).getLen() - num_bytes))
            return bytes(file.readNBytes(num_bytes))

    def read_json(self) -> Any:
        """Read a JSON document written by ``write_json``."""
        return json.loads(self.first_line())

    def write_json(self, document: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        with self.staged() as staging_path:
            fs, path = staging_path._resolve()
            with closing(fs.create(path, False)) as stream:
                stream.write(json.dumps(document).encode())

    def make_folder(self, temporary: bool = False) -> None:
        """Create this folder, which must not exist yet. A temporary folder is deleted on application exit."""
        self._require_absent()
        fs, path = self._resolve()
        fs.mkdirs(path)
        if temporary:
            fs.deleteOnExit(path)
            self._is_own_temporary = True

    def remove_temporary(self) -> None:
        """Delete this temporary folder immediately. Only the instance that created it may delete it."""
        if not self._is_own_temporary:
            raise PermissionError(f"{self} was not made as a temporary folder here")
        fs, path = self._resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist yet."""
        target._require_absent()
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path in the same folder, and rename it to this path if the block succeeds.

        Output at the final path is therefore always complete. An aborted job leaves staged data that is never read.
        """
        self._require_absent()
        parent, separator, name = self.path.rpartition("/")
        staging_path = Location(
            self.spark, f"{parent}{separator}.draft-{name}-{uuid.uuid4().hex}"
        )
        yield staging_path
        staging_path.move_to(self)

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists and will not be overwritten")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
