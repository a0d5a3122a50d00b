"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._hadoop_path(self.child(pattern)))
        return [statuses[i].getPath().getName() for i in range(len(statuses or ()))]

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Raise `OSError` if the target exists or the rename fails."""
        source, target = (
            self._hadoop_path(self.child(name)) for name in (old_name, new_name)
        )
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"cannot rename {self.child(old_name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they created in this run."""
        self._file_system.delete(self._hadoop_path(self.child(name)), True)
