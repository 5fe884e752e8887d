"""File system operations that the DataFrame API lacks, for any path or Hadoop URI."""

import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def as_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, so it resolves the same way on every machine."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    filesystem, path = resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    filesystem, path = resolve(spark, pattern)
    return bool(filesystem.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a file rather than a folder."""
    filesystem, path = resolve(spark, location)
    return filesystem.getFileStatus(path).isFile()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = resolve(spark, location)
    filesystem.create(path, False).close()


class ManagedFolder:
    """A uniquely named folder owned by the library, which never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.token = uuid.uuid4().hex
        self.path = f"{parent}/{prefix}{self.token}"

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        filesystem, path = resolve(self._spark, self.path)
        filesystem.delete(path, True)
