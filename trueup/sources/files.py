"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFiles:
    """Manage small files and directories on the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, path: str) -> list[str]:
        """List the non-hidden entries in ``path``, or return an empty list if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return [name for name in names if not name.startswith((".", "_"))]

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it when the context exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(path))
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))
        return path

    def create_once(self, path: str, write_contents: Callable[[str], None]) -> bool:
        """Atomically create directory ``path`` if absent, and return whether this call created it.

        ``write_contents`` populates a hidden staging directory, which is committed with a single
        rename. If two writers race, Hadoop moves the second writer's staging directory inside the
        committed one. It stays hidden there, and its presence lets that writer detect the conflict.
        """
        if self.exists(path):
            return False
        with self.temporary_folder(path.rpartition("/")[0], "_draft") as staging_dir:
            write_contents(staging_dir)
            renamed = self._system.rename(self._path(staging_dir), self._path(path))
        if not self.exists(path):
            raise OSError(f"cannot create {path}")
        return renamed and not self.exists(f"{path}/{staging_dir.rpartition('/')[2]}")
