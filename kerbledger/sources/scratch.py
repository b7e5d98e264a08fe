"""Scratch storage that is shared by all executors and survives executor loss."""

from contextlib import AbstractContextManager
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from kerbledger.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="kerbledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_temp_folder().name


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.create_application_folder(spark, shared_folder(spark), label)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for an empty folder in shared storage, deleted on exit."""
    return files.draft_folder(spark, shared_folder(spark))


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with the DataFrame and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Truncate the DataFrame's lineage by materializing it in the shared folder.

    The result survives executor loss. Spark also knows its actual size, so it is broadcast in a
    join only below the session's threshold. Above that, both sides are reshuffled, which lets
    adaptive query execution split skewed join keys.
    """
    return store(frame, create_scratch_folder(frame.sparkSession, "step"))
