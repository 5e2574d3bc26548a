"""Directory operations on any Hadoop-compatible file system. None of them delete data."""

from functools import partial

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted file system rather than a storage service."""
        return self._files.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._at(name))

    def children(self, holding: str = "") -> list[str]:
        """List the names of direct children, optionally only subdirectories that contain the file ``holding``."""
        statuses = self._files.globStatus(self._at(f"*/{holding}"))
        # Concatenate the paths in the JVM: one Py4J call per entry would take seconds for thousands of entries.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return [
            path.split("/")[-2 if holding else -1]
            for path in listing.split("\0")
            if path
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._at(name)).close()

    def make(self, name: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. Raises ``OSError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")
