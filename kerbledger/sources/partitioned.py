"""Partitioned writes that avoid both small files and skewed tasks."""

from pyspark.sql import DataFrame, DataFrameWriter


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that partitions the output by the given columns.

    Rebalancing coalesces small partitions and splits skewed ones across enough tasks to stay
    within the session's advisory partition size.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)
