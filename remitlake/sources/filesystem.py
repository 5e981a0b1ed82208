"""File listing and small marker files on Hadoop-compatible filesystems. Not used for table data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(sc: SparkContext):
    return sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration()


@dataclass(frozen=True)
class Location:
    """A file or folder, identified by a path or a URI such as ``s3a://bucket/prefix``."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: object) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.uri)
        return path.getFileSystem(hadoop_conf), path

    def absolute_uri(self) -> str:
        """Return the fully qualified URI. Catalogs resolve relative paths against their own root."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).depth()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the sorted glob matches under this folder, or an empty list if it is missing."""
        fs, path = (self / pattern)._resolve()
        uris = [status.getPath().toString() for status in fs.globStatus(path) or ()]
        return [Location(self.spark, uri) for uri in sorted(uris)]

    def files(self) -> Iterator[Location]:
        """Recursively yield the files under this folder, or this location if it is a file."""
        fs, path = self._resolve()
        files = fs.listFiles(path, True)
        while files.hasNext():
            yield Location(self.spark, files.next().getPath().toString())

    def hidden_files(self) -> list[Location]:
        """Recursively list files whose relative path has a part starting with ``_`` or ``.``."""
        hidden, prefix = [], ""
        while self._count(f"{prefix}*"):
            hidden += [
                file for entry in self.glob(f"{prefix}[_.]*") for file in entry.files()
            ]
            prefix += "[^_.]*/"
        return hidden

    def _count(self, pattern: str) -> int:
        fs, path = (self / pattern)._resolve()
        return len(fs.globStatus(path) or ())

    def require_replaceable(self) -> None:
        """Raise if the folder contains anything but Spark output and is unsafe to overwrite."""
        for entry in self.glob("[^_.]*"):
            if not entry.name.startswith("part-") and "=" not in entry.name:
                raise FileExistsError(
                    f"{self.uri} holds {entry.name}, which no job here wrote"
                )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        (fs, source), (_, destination) = self._resolve(), target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.uri)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_json(self) -> Any:
        """Parse a small JSON file. Return None if it is missing or was only partially written."""
        if not self.exists():
            return None
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            content = bytes(stream.readAllBytes())
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return None

    def write_json(self, value: dict) -> None:
        fs, path = self._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(json.dumps(value).encode())


class OwnedFolder:
    """A uniquely named folder created by this run, and therefore safe for it to delete."""

    def __init__(self, parent: Location, label: str) -> None:
        self.location = parent / f"{label}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def remove(self) -> None:
        fs, path = self.location._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self.location._resolve()
        fs.deleteOnExit(path)
