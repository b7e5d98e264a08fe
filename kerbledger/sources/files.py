"""Helpers for small metadata files on any file system Spark is configured for.

Data always goes through Spark's readers and writers. These helpers only handle pointer files,
commit records and renaming completed files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Nothing outside them is ever deleted.
_OWN_FOLDERS: set[str] = set()


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_package(spark).Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    _, hadoop_path = _resolve_path(spark, path)
    return hadoop_path.toString()


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise if the target contains the source, since Spark clears the target before reading."""
    source_path, target_path = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_path.startswith(target_path):
        raise ValueError(f"Replacing {target} would destroy its own input, {source}.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return partition values as strings, parsed from the `<column>=<value>` subfolder names."""
    name_parts = (name.partition("=") for name in list_names(spark, folder))
    return [value for key, _, value in name_parts if key == column]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def move_into_place(
    spark: SparkSession, draft: str, target: str, replace: bool = True
) -> None:
    """Atomically rename a staged file to `target`, so readers never see a partial file.

    If `replace` is False, the rename fails when the target exists.
    """
    hadoop = _hadoop_fs_package(spark)
    file_system, hadoop_path = _resolve_path(spark, target)
    file_system.mkdirs(hadoop_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(file_system.makeQualified(hadoop.Path(draft)), hadoop_path, options)


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small UTF-8 file atomically."""
    staging_path = f"{dirname(path)}/_draft-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move_into_place(spark, staging_path, path, replace)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_owned_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder at `prefix` plus a random suffix and track it as owned by this process."""
    folder = f"{prefix}{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    _OWN_FOLDERS.add(folder)
    return folder


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if this process created it or its parent with `create_owned_folder`."""
    if _OWN_FOLDERS & {folder, dirname(folder)}:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
        _OWN_FOLDERS.discard(folder)


def create_application_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    folder = create_owned_folder(spark, f"{parent}/{label}-")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder under `parent` and delete it when the context exits."""
    folder = create_owned_folder(spark, f"{parent}/_draft-")
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)
