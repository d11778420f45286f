"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. The directory does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._drafts: set[str] = set()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def names(self, subdir: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``subdir`` that match the glob ``pattern``."""
        statuses = self._system.globStatus(self._resolve(f"{subdir}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as one string, since a Py4J round trip costs more than listing a file.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def touch(self, name: str) -> None:
        """Create an empty file, which becomes visible atomically on every storage backend."""
        self._system.create(self._resolve(name), False).close()

    def draft(self, name: str) -> str:
        """Reserve an unused name for writing and return its path. Only reserved names can be discarded."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._drafts.add(name)
        return f"{self.path}/{name}"

    def discard(self, name: str) -> None:
        """Recursively delete anything written under a name reserved with :meth:`draft`."""
        self._drafts.remove(name)
        self._system.delete(self._resolve(name), True)

    def temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the Spark application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.draft(name)
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return path

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Call ``write_fn`` on a hidden staging directory, then rename it to ``name``. Failed writes are cleaned up.

        Published output is never overwritten: if ``name`` already exists, nothing is written and False is returned.
        """
        if self.holds(name):
            return False
        staging_name = f"_draft-{uuid4().hex}"
        path = self.draft(staging_name)
        try:
            write_fn(path)
            if self.holds(name) or not self._system.rename(
                self._resolve(staging_name), self._resolve(name)
            ):
                raise OSError(f"Could not publish {self.path}/{name}")
        finally:
            self.discard(staging_name)
        return True
