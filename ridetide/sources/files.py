"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# IDs and names repeat in every pull. Parquet dictionary-encodes them only if the dictionary fits
# all distinct values and the first page is large enough to contain repeats.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 * 2**20,
    "parquet.page.size": 8 * 2**20,
    "parquet.page.row.count.limit": 250_000,
}


def write_counted(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Write ``rows`` with the given options, and return the row count without a second pass."""
    observation = Observation()
    rows.observe(observation, expr("count(*) AS rows")).write.save(
        path, file_format, **options
    )
    return observation.get["rows"]


class Folder:
    """A folder on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._class("org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(root).toString()

    def path(self, *names: str) -> str:
        """Return an entry's fully qualified path, for use with Spark readers and writers."""
        return "/".join([self.location, *names])

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._entry(pattern))
        if not matches:
            return []
        # Join the paths in the JVM, since fetching them individually takes several Py4J calls each.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            path.removeprefix(self.path("")) for path in joined_paths.split("\n")
        )

    def make(self, name: str) -> None:
        """Create a folder and any missing parents, if it does not already exist."""
        self._files.mkdirs(self._entry(name))

    def make_temporary(self, name: str) -> str:
        """Create a new folder that is deleted when the application exits, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self.make(name)
        self._files.deleteOnExit(self._entry(name))
        return self.path(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a new folder that is deleted when the block exits, and yield its path."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._entry(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def ensure_moved(self, name: str, new_name: str) -> None:
        """Rename a file or folder, tolerating an earlier or concurrent rename by another job."""
        try:
            self.move(name, new_name)
        except (OSError, Py4JJavaError):
            if not self.exists(new_name):
                raise

    def claim(self, name: str, requester_id: str) -> str:
        """Try to acquire ``name`` as a permanent lock, and return the ID of its owner.

        A temporary folder containing the requester's ID is renamed to ``name``. Only one requester
        can win on POSIX or HDFS: a later rename either fails or nests inside the winner's folder.
        """
        temp_name = _make_temp_name(name)
        self.write_text(f"{temp_name}/{requester_id}", "")
        self.ensure_moved(temp_name, name)
        (owner_path,) = self.find(f"{name}/[^_.]*")
        return owner_path.rpartition("/")[2]

    def replace_text(self, name: str, text: str) -> None:
        """Write a small text file via a temp file and rename, so readers see no partial write."""
        temp_name = _make_temp_name(name)
        self.write_text(temp_name, text)
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._class("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._entry(temp_name), self._entry(name), options)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._files.create(self._entry(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._new_path(self.path(name))

    def _class(self, name: str):
        return getattr(self._jvm, name)


def _make_temp_name(name: str) -> str:
    """Return a unique hidden name in the same folder as ``name``."""
    parent, separator, _ = name.rpartition("/")
    return f"{parent}{separator}_{uuid.uuid4().hex}"
