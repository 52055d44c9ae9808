"""Helpers for small files and directories on Spark's configured Hadoop file system."""

import json
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(str(root))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(root_path).toString().rstrip("/")
        self._reserved: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str, prefix: str = "") -> list[str]:
        """List the entry names in directory `name` that start with `prefix`, in sorted order."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(child for child in names if child.startswith(prefix))

    def last_child(self, name: str) -> str | None:
        """Return the last child name without fetching the others; glob matches are sorted."""
        matches = self._fs.globStatus(self._at(f"{name}/*"))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_json(self, name: str) -> dict:
        with closing(self._fs.open(self._at(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = self._at(f"_draft-{uuid4().hex}")
        target_path = self._at(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(json.dumps(content, default=str).encode()))
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path(name)}")

    def reserve(self, prefix: str) -> str:
        """Reserve a unique subdirectory name. Only reserved subdirectories can be deleted."""
        name = f"{prefix}-{uuid4().hex}"
        self._reserved.add(name)
        return name

    def reserve_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its name."""
        name = self.reserve(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return name

    def discard(self, name: str) -> bool:
        """Delete `name` if this instance reserved its top-level directory; return True if deleted."""
        child, *subpath_parts = name.split("/")
        is_reserved = child in self._reserved and ".." not in subpath_parts
        return is_reserved and self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(self.path(name))
