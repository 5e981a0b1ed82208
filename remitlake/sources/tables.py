"""Partitioned Parquet tables with idempotent writes that are safe to retry after a failure.

Tables use the standard Hive-style layout that any engine can read, and every write is a Spark
partition overwrite. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, collect_set, lit
from pyspark.sql.types import StructField, StructType

from remitlake.functions.times import day_of
from remitlake.operators.frames import empty_frame
from remitlake.operators.merge import upsert_rows
from remitlake.operators.skew import find_oversized_keys, rebalance, sum_per_key
from remitlake.schemas import COUNT, DATE, TEXT
from remitlake.session import session_defaults
from remitlake.sources.filesystem import Location, OwnedFolder
from remitlake.sources.scratch import materialize

MAX_ROWS_PER_FILE = 2_000_000
# Opening a file has a fixed cost regardless of row count, so avoid coalescing small partitions.
MIN_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
LOAD_ID_COLUMN = "load_id"
COPIES_COLUMN = "copies"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOAD_ID_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_REMEMBERED_LOADS = 1_000
_PARALLEL_MOVES = 8
# Only the DataSource V2 Parquet reader can compute counts from footers without scanning rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

Day = date | None
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised when the source of an upsert contains duplicate keys."""


def write_table(rows: DataFrame, location: Location) -> DataFrame:
    """Write an unpartitioned table, overwriting any existing one, and read it back."""
    location.require_replaceable()
    rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
        location.uri, "overwrite"
    )
    return location.spark.read.schema(rows.schema).parquet(location.uri)


def open_partitions(
    table: Location, schema: StructType, partition_dirs: Sequence[Location]
) -> DataFrame:
    """Read the given partition directories, including the partition columns in ``schema``."""
    spark = table.spark
    if not partition_dirs:
        return empty_frame(spark, schema)
    # Cap listing parallelism; Spark would otherwise start one task per directory.
    parallelism = spark.sparkContext.defaultParallelism
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    reader = spark.read.schema(schema).option("basePath", table.uri)
    with session_defaults(spark, listing_conf):
        return reader.parquet(*[folder.uri for folder in partition_dirs])


def collect_distinct_days(rows: DataFrame, time: Column | str) -> set[Day]:
    """Collect the distinct days in ``time``. The result size is bounded by the date range."""
    return {row[0] for row in rows.select(day_of(time)).distinct().collect()}


def _format_partition_day(day: Day) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _parse_partition_value(folder: Location) -> str:
    return folder.name.partition("=")[2]


def _parse_partition_day(folder: Location) -> Day:
    value = _parse_partition_value(folder)
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class _PartitionedTable:
    """Base class for tables partitioned first by the day of ``time_column``, if set.

    A date column is used directly as the partition column. For a timestamp, a ``day`` column is
    derived. A table that has never been written reads as empty.

    Partition overwrites are not atomic: Spark deletes the old partition before moving the new one
    in, so a failure in between would lose data. Replacement rows are therefore saved to a
    write-ahead journal, which the next writer replays to complete an interrupted commit.
    """

    _inner_partitions: tuple[str, ...] = ()

    def __init__(
        self,
        location: Location,
        schema: StructType,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.time_column = time_column
        self._sort_by = list(sort_by)
        self._max_rows_per_file = max_rows_per_file

        is_date = time_column is not None and schema[time_column].dataType == DATE
        self._day = time_column if is_date else "day"
        partition_types = {self._day: DATE} if time_column else {}
        partition_types |= dict.fromkeys(self._inner_partitions, TEXT)
        self.partition_by = list(partition_types)
        extra_fields = [
            StructField(name, dtype)
            for name, dtype in partition_types.items()
            if name not in schema.names
        ]
        self.stored_schema = StructType([*schema.fields, *extra_fields])

    def days(self) -> set[Day]:
        """Return the days that have a partition."""
        return {
            _parse_partition_day(folder)
            for folder in self.location.glob(f"{self._day}=*")
        }

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        return self.read_stored(days).select(*self.schema.names)

    def read_stored(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the same rows as `read`, including the partition columns."""
        if days is not None:
            return self._open(
                [self._day_folder(day) for day in self.days().intersection(days)]
            )
        return self._open([self.location] if self.location.glob("*=*") else [])

    def truncate(self) -> None:
        """Overwrite the whole table with an empty DataFrame."""
        self.location.require_replaceable()
        writer = empty_frame(self.spark, self.stored_schema).write.partitionBy(
            *self.partition_by
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.location.uri, "overwrite"
        )

    def finish_interrupted(self) -> None:
        """Replay interrupted commits from the journal. Call before a read-modify-write."""
        for manifest_file in self.location.glob("_journal/*/sealed.json"):
            completion_marker = manifest_file.parent / "finished.json"
            if not completion_marker.exists() and manifest_file.read_json() is not None:
                self._publish(manifest_file.parent)
                completion_marker.write_json({})

    def _commit(self, journal: OwnedFolder, manifest: dict) -> None:
        (journal.location / "sealed.json").write_json(manifest)
        self._publish(journal.location)
        (journal.location / "finished.json").write_json({})
        journal.remove()

    def _publish(self, journal: Location) -> None:
        """Apply a committed journal entry to the table. Must be idempotent."""
        raise NotImplementedError

    def _day_folder(self, day: Day) -> Location:
        return self.location / f"{self._day}={_format_partition_day(day)}"

    def _open(self, partition_dirs: Sequence[Location]) -> DataFrame:
        return open_partitions(self.location, self.stored_schema, partition_dirs)

    def _overwrite_partitions(
        self, rows: DataFrame, day_sizes: Mapping[date, int] | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, writing one file per small partition."""
        if self.time_column:
            rows = rows.withColumn(self._day, day_of(self.time_column))
        self._write(rows.select(*self.stored_schema.names), self.location, day_sizes)

    def _write(
        self,
        rows: DataFrame,
        folder: Location,
        day_sizes: Mapping[date, int] | None = None,
    ) -> None:
        writer = (
            rebalance(rows, self.partition_by, day_sizes if self.time_column else {})
            .sortWithinPartitions(*dict.fromkeys([*self.partition_by, *self._sort_by]))
            .write.partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", self._max_rows_per_file)
        )
        with session_defaults(rows.sparkSession, MIN_COALESCE_SETTINGS):
            writer.parquet(folder.uri, "overwrite")


class LoadPartition(NamedTuple):
    """A partition identified by day and load ID."""

    day: Day
    load: str


class TableVersion(NamedTuple):
    """A table version. Version numbers are comparable only within the same ``history``."""

    history: str | None
    number: int


class LoadPartitionedTable(_PartitionedTable):
    """An append-only table partitioned by load ID.

    Rerunning a load overwrites its own partitions, so retries and replays never duplicate rows.
    """

    _inner_partitions = (LOAD_ID_COLUMN,)

    def append(
        self,
        rows: DataFrame,
        load: str | Column,
        day_sizes: Mapping[date, int] | None = None,
        load_ids: Collection[str] = ("*",),
    ) -> None:
        """Append rows under a load ID, given as a string or a column. Empty input writes no data.

        Pass approximate ``day_sizes`` for the large days to skip a sampling pass. If ``load`` is a
        column, pass its values as ``load_ids`` so `changes_since` does not report every load.
        """
        if isinstance(load, str) and not _LOAD_ID_PATTERN.fullmatch(load):
            raise ValueError(
                f"a load id has only letters, digits and . _ -, unlike {load!r}"
            )
        self.finish_interrupted()
        load_ids = [load] if isinstance(load, str) else load_ids
        # Bump the version before the write in case it fails, and after in case of concurrent reads.
        self._note(load_ids)
        self._overwrite_partitions(
            rows.withColumn(LOAD_ID_COLUMN, lit(load).cast(TEXT)), day_sizes
        )
        self._note(load_ids)

    def changes_since(
        self, previous: TableVersion | None
    ) -> tuple[TableVersion, set[LoadPartition] | None]:
        """Return the current version and the partitions written since version ``previous``.

        Only changed loads are listed. The partitions are None if the changelog does not go back
        to that version, in which case any partition may have changed.
        """
        changelog = self._latest_loads.read_json() or {
            "history": None,
            "number": 0,
            "loads": {},
        }
        current = TableVersion(changelog["history"], changelog["number"])
        load_versions = changelog["loads"]
        if previous is None or previous.history != current.history:
            return current, None
        changed_loads = [
            load for load, version in load_versions.items() if version > previous.number
        ]
        if len(changed_loads) == _REMEMBERED_LOADS:
            return current, None
        return current, {
            partition
            for load in changed_loads
            for partition in self.partitions(load=load)
        }

    def loads(self) -> set[str]:
        """Return the IDs of all non-empty loads."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return {
            _parse_partition_value(folder) for folder in self.location.glob(pattern)
        }

    def partitions(
        self, days: Collection[Day] | None = None, load: str = "*"
    ) -> set[LoadPartition]:
        """List partitions, optionally filtered by days or load ID. Requires a time column."""
        day_patterns = ["*"] if days is None else map(_format_partition_day, days)
        return {
            LoadPartition(
                _parse_partition_day(folder.parent), _parse_partition_value(folder)
            )
            for day in day_patterns
            for folder in self.location.glob(
                f"{self._day}={day}/{LOAD_ID_COLUMN}={load}"
            )
        }

    def read_partitions(self, partitions: Collection[LoadPartition]) -> DataFrame:
        """Read the given partitions, as listed by `partitions`."""
        partition_dirs = [
            self._day_folder(day) / f"{LOAD_ID_COLUMN}={load}"
            for day, load in partitions
        ]
        return self._open(partition_dirs).select(*self.schema.names)

    def latest_time(self, ignoring: Collection[str] = ()) -> datetime | None:
        """Return the latest timestamp, excluding the loads in ``ignoring``. Scans only one day."""
        self.finish_interrupted()
        for day in sorted(self.days() - {None}, reverse=True):
            if partitions := [
                p for p in self.partitions([day]) if p.load not in ignoring
            ]:
                return (
                    self.read_partitions(partitions)
                    .agg(F.max(self.time_column))
                    .first()[0]
                )
        return None

    def read_counted(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read like `read_stored`, adding ``copies``, each row's count before deduplication."""
        schema = StructType([*self.schema.fields, StructField(COPIES_COLUMN, COUNT)])
        df = LoadPartitionedTable(self.location, schema, self.time_column).read_stored(
            days
        )
        return df.fillna({COPIES_COLUMN: 1})

    def compact(
        self,
        days: Collection[Day] | None = None,
        keep: Collection[str] = (),
        drop_repeats: bool = False,
    ) -> None:
        """Compact the loads of the given days (all by default) into one load with few files.

        ``drop_repeats`` deduplicates identical rows; `read_counted` returns their original counts.
        Rerunning a compacted load is not idempotent, so list loads that may be rerun in ``keep``.
        """
        if not self.time_column:
            return
        self.finish_interrupted()
        compacted_load_id = f"compacted-{uuid.uuid4().hex}"
        is_excluded = col(LOAD_ID_COLUMN).isin(list(keep))
        existing_df = self.read_counted(days)
        df = existing_df.filter(~is_excluded).drop(LOAD_ID_COLUMN)
        if drop_repeats:
            keys = df.drop(COPIES_COLUMN).columns
            df = sum_per_key(
                df, keys, COPIES_COLUMN, may_be_hot=lambda: self._is_crowded(days, keep)
            )
        df = df.withColumn(LOAD_ID_COLUMN, lit(compacted_load_id)).unionByName(
            existing_df.filter(is_excluded)
        )
        journal = OwnedFolder(self.location / "_journal", "change")
        df.write.parquet((journal.location / "rows").uri)
        self._commit(journal, {"load": compacted_load_id, "all_merged": not keep})

    def _is_crowded(
        self, days: Collection[Day] | None, ignoring: Collection[str]
    ) -> Column:
        """Return a predicate matching days large enough for duplicate rows to cause data skew."""
        day = coalesce(col(self._day).cast(TEXT), lit(_NULL_PARTITION))
        with session_defaults(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            counts_df = self.read_stored(days).groupBy(*self.partition_by).count()
            daily_df = (
                counts_df.filter(~col(LOAD_ID_COLUMN).isin(list(ignoring)))
                .groupBy(day)
                .sum("count")
            )
            return day.isin(find_oversized_keys(self.spark, dict(daily_df.collect())))

    def _publish(self, journal: Location) -> None:
        """Apply a journaled compaction to the table.

        Spark overwrites all loads of a day only when the write is partitioned by day alone. One
        job therefore writes all compacted rows that way, and the files are then moved into their
        load directory. Loads excluded from compaction are written back in the usual way.
        """
        manifest = (journal / "sealed.json").read_json()
        schema = StructType(
            [*self.stored_schema.fields, StructField(COPIES_COLUMN, COUNT)]
        )
        df = self.spark.read.schema(schema).parquet((journal / "rows").uri)
        is_compacted = col(LOAD_ID_COLUMN) == manifest["load"]
        day_table = _PartitionedTable(
            self.location,
            self.schema,
            self.time_column,
            self._sort_by,
            self._max_rows_per_file,
        )
        day_table._write(
            df.filter(is_compacted).drop(LOAD_ID_COLUMN), self.location, {}
        )

        def move_to_load_partition(file: Location) -> None:
            file.move_to(
                file.parent / f"{LOAD_ID_COLUMN}={manifest['load']}" / file.name
            )

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    move_to_load_partition, self.location.glob(f"{self._day}=*/part-*")
                )
            )
        if not manifest.get("all_merged"):
            self._write(df.filter(~is_compacted), self.location, {})
        self._note([manifest["load"]])

    @property
    def _latest_loads(self) -> Location:
        return self.location / "_loads.json"

    def _note(self, load_ids: Collection[str]) -> None:
        """Log the loads under a new version. A missing or truncated log starts a new history."""
        if not self.time_column:
            return
        changelog = self._latest_loads.read_json() or {
            "history": uuid.uuid4().hex,
            "number": 0,
        }
        version = changelog["number"] + 1
        load_versions = changelog.get("loads", {}) | dict.fromkeys(load_ids, version)
        recent_loads = sorted(load_versions.items(), key=lambda load: load[1])[
            -_REMEMBERED_LOADS:
        ]
        self._latest_loads.write_json(
            changelog | {"number": version, "loads": dict(recent_loads)}
        )


class DayPartitionedTable(_PartitionedTable):
    """A table updated through journaled overwrites of whole day partitions."""

    def has_applied(self, change: str) -> bool:
        """Return whether `replace_days` has already applied this change ID."""
        self.finish_interrupted()
        return (self.location / "_applied" / change).exists()

    def fill(self, rows: DataFrame) -> None:
        """Populate an empty table, skipping the journal because no existing data is at risk."""
        if self.days():
            raise FileExistsError(f"{self.location.uri} already holds rows")
        self._overwrite_partitions(rows)

    def replace_days(
        self, rows: DataFrame, days: Collection[Day] = (), change: str | None = None
    ) -> None:
        """Overwrite the day partitions present in ``rows`` and clear any others in ``days``.

        The rows may be derived from the table itself. Non-idempotent jobs can pass a ``change`` ID
        and check it with `has_applied` before rerunning.
        """
        journal = OwnedFolder(self.location / "_journal", "change")
        partition_value = coalesce(
            day_of(self.time_column).cast(TEXT), lit(_NULL_PARTITION)
        )
        observation = Observation()
        observed_df = rows.select(*self.schema.names).observe(
            observation, array_join(collect_set(partition_value), " ").alias("days")
        )
        observed_df.write.parquet((journal.location / "rows").uri)

        existing_days = {
            _format_partition_day(day) for day in self.days().intersection(days)
        }
        days_to_clear = sorted(
            existing_days.difference(observation.get["days"].split())
        )
        self._commit(journal, {"emptied": days_to_clear, "change": change})

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction = upsert_rows,
    ) -> set[Day]:
        """Upsert rows into their day partitions and return the affected days.

        The keys must include the time column. Duplicate source keys raise `DuplicateKeyError`.
        """
        self.finish_interrupted()
        source = materialize(source.select(*self.schema.names))
        key_counts_df = source.groupBy(*keys).agg(F.count("*").alias("_rows"))
        max_count_by_day = dict(
            key_counts_df.groupBy(day_of(self.time_column)).max("_rows").collect()
        )
        days_with_duplicates = sorted(
            _format_partition_day(day)
            for day, count in max_count_by_day.items()
            if count > 1
        )
        if days_with_duplicates:
            raise DuplicateKeyError(
                f"the source repeats a key {tuple(keys)} on {days_with_duplicates}"
            )
        if max_count_by_day:
            self.replace_days(merge_fn(self.read(max_count_by_day), source, keys))
        return set(max_count_by_day)

    def _publish(self, journal: Location) -> None:
        manifest = (journal / "sealed.json").read_json()
        df = self.spark.read.schema(self.schema).parquet((journal / "rows").uri)
        self._overwrite_partitions(df)
        empty_df = empty_frame(self.spark, self.schema).drop(self._day)
        for day in manifest["emptied"]:
            empty_df.write.parquet(
                (self.location / f"{self._day}={day}").uri, "overwrite"
            )
        if manifest["change"] is not None:
            (self.location / "_applied" / manifest["change"]).write_json({})
