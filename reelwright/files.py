"""Helpers for small control files on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import uuid

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    """Look up a class by its fully qualified name, avoiding one JVM call per package segment."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List entry names in ``directory`` non-recursively; return ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_files(spark: SparkSession, directory: str) -> int:
    """Count the data files directly in ``directory``, excluding marker and checksum files."""
    fs, pattern = _get_filesystem_and_path(spark, f"{directory}/[^_.]*")
    return len(fs.globStatus(pattern))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the names of all files under ``directory``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    file_iterator = fs.listFiles(hadoop_path, True)
    names = []
    while file_iterator.hasNext():
        names.append(file_iterator.next().getPath().getName())
    return names


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer without triggering a Spark job."""
    input_file_cls = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    file = input_file_cls.fromPath(
        _get_filesystem_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        file
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file; raise ``FileExistsError`` if ``new_path`` already exists."""
    fs, destination = _get_filesystem_and_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(
        _get_filesystem_and_path(spark, path)[1], destination
    ):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically; raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


class TemporaryDirectory:
    """A uniquely named directory under ``parent``, deleted on ``remove()`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/trial-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
