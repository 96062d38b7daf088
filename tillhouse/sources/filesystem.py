"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read (HDFS, object stores, NFS)."""

import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape wildcard characters for readers that treat paths as glob patterns."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def list_relative_paths(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted paths matching `pattern`, relative to `folder`, or an empty list if `folder` is missing."""
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching file name in sort order, if any, without fetching the others from the JVM."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or ()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, without overwriting an existing file."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = _path(spark, f"{path}.{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within its file system, without overwriting the destination."""
    fs, target_path = resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_path(spark, path), target_path):
        raise OSError(f"cannot move {path} to {new_path}")


def read_stored_columns(df: DataFrame) -> set[str] | None:
    """Return the column names in the footer and partition path of a Parquet scan's first file, if it has one.

    This reads the same metadata as Spark's schema inference without triggering a Spark job.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return None
    parquet = getattr(spark._jvm, "org.apache.parquet.hadoop")
    hadoop_path = _path(spark, spark._jvm.java.net.URI(input_files[0]))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(
            hadoop_path, spark._jsc.hadoopConfiguration()
        )
    )
    try:
        footer_columns = {
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields().toArray()
        }
    finally:
        reader.close()
    return footer_columns | set(re.findall(r"/([^/=]+)=", input_files[0]))
