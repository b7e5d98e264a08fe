"""Copy-on-write Parquet tables with atomic multi-partition commits.

Overwriting partitions that a job also reads loses data if the job fails midway. Instead, each
change writes its partitions to a new folder, then publishes a small commit record with the
location of every current partition:

    <table>/data/write=<id>/<column>=<value>/*.parquet
    <table>/commits/<number>.json

A table supports one writer at a time. `expire` deletes superseded folders only if this process
wrote them; `superseded_folders` lists the rest for a retention job.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kerbledger.functions.text import all_of
from kerbledger.schemas import to_ddl
from kerbledger.sources import files
from kerbledger.sources.partitioned import partitioned_writer
from kerbledger.sources.tables import literal_table

Partition = date | int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_value(partition: Partition) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _commit_path(table_path: str, version: int) -> str:
    return f"{table_path}/commits/{version:010}.json"


@dataclass(frozen=True)
class SnapshotTable:
    """A table at `path`, partitioned by a date or bucket column with bounded cardinality."""

    spark: SparkSession
    path: str
    partition_by: str

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest()["number"] > 0

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether change `sequence` from `source`, or a later one, has been committed."""
        return self._latest()["applied"].get(source, -1) >= sequence

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in the DataFrame."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all partitions or the given ones. Later commits are not visible."""
        commit = self._latest()
        if not commit["number"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        writes = commit["partitions"]
        if partitions is not None:
            requested = set(map(_format_partition_value, partitions))
            writes = {
                value: write_id
                for value, write_id in writes.items()
                if value in requested
            }
        return self._scan(commit["columns"], writes)

    def create(self, df: DataFrame, **write_options) -> None:
        """Create the table from the DataFrame, passing `write_options` to `replace`."""
        if self.exists():
            raise FileExistsError(f"A table is already stored at {self.path}.")
        self.replace(df, **write_options)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        source: str | None = None,
        sequence: int = 0,
        rebalance: bool = True,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `partitions`.

        `source` and `sequence` are recorded in the same commit, for `has_applied`. Unshuffled rows
        from `read` are already grouped by partition and do not need `rebalance`.
        """
        commit = self._latest()
        write_id = self._new_write()
        for value in map(_format_partition_value, partitions):
            commit["partitions"].pop(value, None)
        if source is not None:
            commit["applied"][source] = sequence
        self._commit(
            commit, dict(df.dtypes), self._write(df, write_id, rebalance, rows_per_file)
        )

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Upsert rows by key and return the rewritten partitions.

        A key must always map to the same partition. The changes are computed only once: they are
        written first, then existing rows with no matching key are appended to the same write.
        """
        commit = self._latest()
        write_id = self._new_write()
        schema = dict(changes_df.dtypes)
        written = self._write(changes_df, write_id)
        overlap = {
            value: old_id
            for value, old_id in commit["partitions"].items()
            if value in written
        }
        if overlap:
            existing_df = self._scan(schema, overlap)
            staged_df = self._scan(schema, written)
            join_condition = all_of(
                existing_df[key].eqNullSafe(staged_df[key]) for key in keys
            )
            self._write(
                existing_df.join(staged_df, join_condition, "left_anti"), write_id
            )
        self._commit(commit, schema, written)
        return list(written)

    def versions(self) -> dict[str | None, str]:
        """Map each current partition, as a string, to a write ID that changes on every rewrite."""
        writes = self._latest()["partitions"].items()
        return {
            None if value == _NULL_PARTITION else value: write_id
            for value, write_id in writes
        }

    def expire(self, retained_versions: int = 0) -> None:
        """Delete data written by this process and superseded `retained_versions` commits ago.

        Call this after every commit. Readers that started up to that many commits ago are safe.
        """
        version = self._latest()["number"] - retained_versions
        if version < 2:
            return
        before, after = (
            self._commit_record(n)["partitions"] for n in (version - 1, version)
        )
        for value, write_id in before.items() - after.items():
            in_use = write_id in after.values()
            files.remove_owned_folder(
                self.spark, self._folder(write_id, value if in_use else None)
            )

    def superseded_folders(self) -> list[str]:
        """List partition folders not in the current snapshot. Call only with no active writer."""
        current_writes = self._latest()["partitions"]
        return [
            self._folder(write_id, value)
            for write_id in files.partition_values(
                self.spark, f"{self.path}/data", "write"
            )
            for value in files.partition_values(
                self.spark, self._folder(write_id), self.partition_by
            )
            if current_writes.get(value) != write_id
        ]

    def _new_write(self) -> str:
        return files.create_owned_folder(self.spark, self._folder("w")).rpartition("=")[
            2
        ]

    def _folder(self, write_id: str, value: str | None = None) -> str:
        folder = f"{self.path}/data/write={write_id}"
        return folder if value is None else f"{folder}/{self.partition_by}={value}"

    def _scan(self, schema: Mapping[str, str], writes: Mapping[str, str]) -> DataFrame:
        if not writes:
            return literal_table(self.spark, schema)
        folders = (self._folder(write_id, value) for value, write_id in writes.items())
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*schema)

    def _write(
        self,
        df: DataFrame,
        write_id: str,
        rebalance: bool = True,
        rows_per_file: int | None = None,
    ) -> dict[str, str]:
        """Append rows to an uncommitted write and map all of its partitions to `write_id`."""
        column = self.partition_by
        folder = self._folder(write_id)
        writer = (
            partitioned_writer(df, column)
            if rebalance
            else df.write.partitionBy(column)
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.mode("append").parquet(folder)
        return dict.fromkeys(
            files.partition_values(self.spark, folder, column), write_id
        )

    def _commit(
        self, commit: dict, schema: Mapping[str, str], written: Mapping[str, str]
    ) -> None:
        """Publish the version after `commit`, failing if a concurrent writer already has."""
        version = commit["number"] + 1
        partitions = commit["partitions"] | written
        metadata = {"columns": schema, "partition_by": self.partition_by}
        record = commit | metadata | {"number": version, "partitions": partitions}
        path = _commit_path(self.path, version)
        files.write_text(self.spark, path, json.dumps(record), replace=False)

    def _commit_record(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, _commit_path(self.path, version)))

    def _latest(self) -> dict:
        """Return the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version):
            return not files.exists(self.spark, _commit_path(self.path, version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return {"number": 0, "columns": {}, "partitions": {}, "applied": {}}
        return self._commit_record(latest_version)


def open_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table at `path`, reading its partition column from the first commit."""
    first_commit = json.loads(files.read_text(spark, _commit_path(path, 1)))
    return SnapshotTable(spark, path, first_commit["partition_by"])
