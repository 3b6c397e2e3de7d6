"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes keyed by full path for a directory's entries or a single file, skipping hidden entries."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    sizes = {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        entry: sizes[entry]
        for entry in sorted(sizes)
        if not base_name(entry).startswith(("_", "."))
    }


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last name, in sort order, that matches a glob pattern in a directory, or ``None``."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{directory}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{parent(path)}/.{uuid4().hex}.partial"
    fs, hadoop_path = get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, destination_path = get_filesystem_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"cannot move {source} to {destination}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the same form as ``list_entries``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
