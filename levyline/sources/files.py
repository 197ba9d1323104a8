"""Utilities for paths and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern matches any path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Return the path and size in bytes of each match of a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return [(status.getPath().toString(), status.getLen()) for status in statuses]


def get_total_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and folders matching a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}.")


def delete_created_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that the caller has just created."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def read_parquet_column_names(spark: SparkSession, uri: str) -> set[str]:
    """Return the lowercased column names from a Parquet footer without starting a Spark job."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    schema = footer.getFileMetaData().getSchema()
    return {
        schema.getFieldName(index).lower() for index in range(schema.getFieldCount())
    }


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
