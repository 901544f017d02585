"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, such as `hdfs://host/data`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Recursively count the files that Spark would read in a folder. The file listing stays in the JVM."""
    return len(
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        ._jdf.inputFiles()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of the newest data file under a folder, in epoch milliseconds."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return status.getModificationTime()
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.selectExpr("coalesce(unix_millis(max(modificationTime)), 0)").first()[
        0
    ]


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named folder inside `parent`, deleted on application exit. The parent is left in place."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
