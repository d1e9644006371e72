"""Access to directories and small metadata files on any file system in the cluster's Hadoop configuration."""

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Opening files on remote storage is I/O-bound, so open many concurrently.
MAX_OPEN_FILES = 32


class FileSystemClient:
    """Lists directories and reads and writes JSON documents. Bulk data always goes through Spark instead.

    PySpark has no file system API, so calls to the JVM's Hadoop FileSystem API are centralized here.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def first_lines(self, paths: Sequence[str]) -> list[tuple[int, str] | None]:
        """Return the 1-based number and text of each file's first non-blank line, reading only the start of the file."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        )
        buffered_reader_cls = self._jvm.java.io.BufferedReader
        stream_reader_cls = self._jvm.java.io.InputStreamReader

        def read_first_line(path: str) -> tuple[int, str] | None:
            fs, hadoop_path = self._locate(path)
            stream = fs.open(hadoop_path)
            codec = codec_factory.getCodec(hadoop_path)
            try:
                reader = buffered_reader_cls(
                    stream_reader_cls(
                        stream if codec is None else codec.createInputStream(stream),
                        "UTF-8",
                    )
                )
                lines = (
                    line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
                )
                return next(
                    (
                        (line_number, line)
                        for line_number, line in enumerate(lines, 1)
                        if max(line, default="") > " "
                    ),
                    None,
                )
            finally:
                stream.close()

        with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
            return list(pool.map(read_first_line, paths))

    def write_json(self, path: str, document: Any) -> None:
        """Atomically write a new JSON file. Dates and times are serialized as strings."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_pending-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2, default=str).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not publish {path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a directory created by ``new_folder`` and delete it when the context exits."""
        temp_dir = self.new_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            fs, hadoop_path = self._locate(temp_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class Journal:
    """An append-only log stored as a directory of JSON files, numbered consecutively from 1.

    The directory is never listed. The latest entry is found by exponential search from the last known position, so a
    lookup takes only a few calls regardless of the total number of entries.
    """

    def __init__(self, fs: FileSystemClient, directory: str):
        self._files = fs
        self._folder = directory
        self._seen = 0

    def __len__(self) -> int:
        length, step = self._seen, 1
        while step:
            entry_exists = self._files.exists(self._path(length + step))
            length, step = (
                (length + step, step * 2) if entry_exists else (length, step // 2)
            )
        self._seen = length
        return length

    def last(self) -> Any:
        """Return the latest entry, or ``None`` if the journal is empty."""
        return (
            self._files.read_json(self._path(length)) if (length := len(self)) else None
        )

    def add(self, entry: Any) -> None:
        """Atomically append an entry."""
        self._files.write_json(self._path(len(self) + 1), entry)

    def _path(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:06d}.json"
