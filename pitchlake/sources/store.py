"""Parquet tables with atomic overwrites and upserts.

Plain Parquet supports neither. Every write goes to a new directory, and a commit file lists the
directories that make up each table. Data files are never modified or deleted, so a job that fails
before committing has no visible effect and is safe to rerun.

A keyed table is partitioned by its key. An upsert appends a *segment* (a run, in LSM tree terms)
of only the incoming rows to each affected partition, and superseded rows are filtered out at read
time (merge-on-read). A partition's segments are compacted once the newer ones are large enough
relative to an older one, so write amplification is logarithmic. Unaffected partitions are neither
read nor written.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from pitchlake.operators.sieve import filter_by_hashes
from pitchlake.relational import aggregate, join_nulls_equal, literal_rows, union_all
from pitchlake.runtime import configure
from pitchlake.sources.commits import CommitLog

logger = logging.getLogger(__name__)

# Keys are broadcast if their measured size is within this limit. Otherwise Spark plans the join.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Approximate per-key overhead in a broadcast hash table, on top of the key's string length.
KEY_OVERHEAD_BYTES = 48
# Target bucket size. Tables that outgrow it get at least 4x the buckets, up to MAX_BUCKETS.
BUCKET_BYTES = 1 << 30
MAX_BUCKETS = 1024

# A stored row is an insert (_adds), a tombstone for earlier writes of its key (_drops), or both.
_CHANGE_FLAG_COLUMNS = {"_adds": "boolean", "_drops": "boolean", "_write": "int"}


class Key(NamedTuple):
    """A table's upsert key ``columns`` and the partitioning derived from them.

    A row's partition combines ``group``, a low-cardinality expression with simple values such as
    the season, and a hash bucket of the first ``placed_by`` key columns (all by default).
    """

    columns: list[str]
    placed_by: int | None = None
    group: str = "'all'"


class _Segment(NamedTuple):
    folder: str
    part: str = ""
    rows: int = 0
    bytes: int = 0
    key_bytes: int = 0


@dataclass(frozen=True)
class _Table:
    """Table metadata. ``runs`` lists the segments, oldest first; an unkeyed table has only one."""

    name: str
    columns: dict[str, str]
    key: Key | None = None
    buckets: int = 1
    writes: int = 0
    runs: Sequence[_Segment] = ()

    @property
    def placing_columns(self) -> list[str]:
        return self.key.columns[: self.key.placed_by]

    @property
    def part_of_row(self) -> str:
        bucket_expr = f"pmod({self.hash_of(self.placing_columns)}, {self.buckets})"
        return f"concat_ws('-', {self.key.group}, {bucket_expr})"

    def hash_of(self, columns: Sequence[str]) -> str:
        cast_exprs = ", ".join(
            f"CAST({name} AS {self.columns[name]})" for name in columns
        )
        return f"xxhash64({cast_exprs})"

    def parts(self, names: Iterable[str] | None = None) -> list[list[_Segment]]:
        """Return the segments of each named partition, or of every partition by default."""
        by_partition = defaultdict(list)
        for segment in self.runs:
            by_partition[segment.part].append(segment)
        return [
            by_partition[name]
            for name in by_partition.keys() & (by_partition if names is None else names)
        ]


class TableStore:
    """The latest committed snapshot of the tables under ``root``, plus this instance's writes.

    Writes become visible to other readers atomically on :meth:`commit`. Different tables may be
    written from different threads, but only one job may write to a store at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._log = CommitLog(spark, f"{self.root}/_commits")
        self.version = self._log.latest_number()
        self._tables = self._tables_at(self.version)
        self._committed = dict(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def key_of(self, name: str) -> Key | None:
        """Return the table's key, or None if the table is unkeyed or does not exist."""
        return self._tables[name].key if name in self else None

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories. An unkeyed table has one, in plain Parquet."""
        return [f"{self.root}/{segment.folder}" for segment in self._tables[name].runs]

    def expired_folders(self, keep_versions: int) -> list[str]:
        """Return the directories referenced only by commits older than the last ``keep_versions``.

        They can be deleted once no job is reading those versions. Deletion is left to the caller.
        """
        last_versions = {
            segment.folder: version
            for version in range(1, self.version + 1)
            for table in self._tables_at(version).values()
            for segment in table.runs
        }
        min_version = self.version - max(keep_versions, 1) + 1
        return [
            f"{self.root}/{path}"
            for path in last_versions
            if last_versions[path] < min_version
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        table = self._tables[name]
        return self._present(table, table.parts())

    def lookup(self, name: str, keys: DataFrame, sieve: bool = False) -> DataFrame:
        """Return the rows matching ``keys``, which should be cached or materialized.

        Partitions are pruned if ``keys`` includes the bucketing columns. If the keys are too large
        to broadcast, ``sieve`` prefilters by hash to drop most unmatched rows before the shuffle.
        """
        table, keys = self._tables[name], keys.distinct()
        can_prune = table.key and set(table.placing_columns) <= set(keys.columns)
        partition_expr = table.part_of_row if can_prune else "''"
        key_sizes = dict(
            aggregate(
                keys, [partition_expr], f"sum({_key_size_expr(keys.columns)})"
            ).collect()
        )
        df = self._present(table, table.parts(key_sizes if can_prune else None))
        key_bytes = sum(key_sizes.values())
        if not sieve or key_bytes <= MAX_BROADCAST_BYTES:
            lookup_keys_df = _broadcast_if_small(keys, key_bytes)
            return join_nulls_equal(df, lookup_keys_df, keys.columns, "left_semi")
        key_hash = table.hash_of(keys.columns)
        candidates_df = filter_by_hashes(df, keys.selectExpr(key_hash), key_hash)
        # Spark would push a semi join below the prefilter. Distinct keys prevent join fan-out.
        return join_nulls_equal(candidates_df, keys, keys.columns, "inner")

    def replace(self, name: str, df: DataFrame, key: Key | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        table = _Table(name, dict(df.dtypes), key)
        if key is None:
            segments = [_Segment(self._new_folder(table))]
            df.write.parquet(f"{self.root}/{segments[0].folder}")
        else:
            segments = self._write(
                table,
                df.selectExpr("*", *_change_flag_exprs(True, False), "0 AS _write"),
            )
        self._tables[name] = self._grown(replace(table, runs=segments))
        return self.read(name)

    def upsert(self, name: str, df: DataFrame, key: Key) -> DataFrame:
        """Upsert ``df`` by ``key`` and return the upserted rows as stored.

        Key matching is null-safe. The table is created if it does not exist.
        """
        if name not in self:
            return self.replace(name, df, key)
        return self._change(
            name, df.selectExpr("*", *_change_flag_exprs(True, True)), key
        )

    def swap(self, name: str, keys: DataFrame, df: DataFrame, key: Key) -> DataFrame:
        """Delete rows matching the distinct ``keys``, insert ``df`` and return it as stored.

        Use this instead of :meth:`upsert` when a key has many rows or may end up with none.
        """
        if name not in self:
            return self.replace(name, df, key)
        inserts_df = df.selectExpr("*", *_change_flag_exprs(True, False))
        deletes_df = keys.selectExpr(*key.columns, *_change_flag_exprs(False, True))
        return self._change(
            name, inserts_df.unionByName(deletes_df, allowMissingColumns=True), key
        )

    def insert_missing(self, name: str, df: DataFrame, key: Key) -> None:
        """Insert the rows whose key is not already in the table."""
        if name in self:
            existing_keys_df = self.lookup(name, df.select(key.columns)).select(
                key.columns
            )
            df = join_nulls_equal(df, existing_keys_df, key.columns, "left_anti")
        self.upsert(name, df, key)

    def commit(self) -> None:
        """Commit all pending writes atomically. This is a no-op if there are none."""
        if self._tables != self._committed:
            tables = [asdict(self._tables[name]) for name in self.names()]
            self._log.write(self.version + 1, {"tables": tables})
            self.version += 1
            self._committed = dict(self._tables)
            logger.info("Committed version %d of %s", self.version, self.root)

    def _tables_at(self, version: int) -> dict[str, _Table]:
        tables = {}
        for metadata in self._log.read(version)["tables"] if version else []:
            metadata["key"] = metadata["key"] and Key(*metadata["key"])
            metadata["runs"] = [_Segment(*segment) for segment in metadata["runs"]]
            tables[metadata["name"]] = _Table(**metadata)
        return tables

    def _change(self, name: str, changes_df: DataFrame, key: Key) -> DataFrame:
        table = self._tables[name]
        if table.key != key:
            raise ValueError(f"{name} is keyed by {table.key}, not by {key}.")
        changes_df = changes_df.withColumn("_write", lit(table.writes + 1))
        if dict(changes_df.dtypes) != table.columns | _CHANGE_FLAG_COLUMNS:
            raise ValueError(
                f"{name} has the columns {table.columns}; the change does not fit."
            )

        new_segments = self._write(table, changes_df)
        if new_segments:
            compacted = self._merged(
                table, table.parts(segment.part for segment in new_segments)
            )
            updated = replace(
                compacted,
                runs=[*compacted.runs, *new_segments],
                writes=table.writes + 1,
            )
            self._tables[name] = self._grown(updated)
        return self._present(table, [[segment] for segment in new_segments])

    def _merged(self, table: _Table, partitions: list[list[_Segment]]) -> _Table:
        """Compact each partition, starting at the first segment that meets the size threshold.

        Newer segments must total at least 1x its row count for the oldest segment, or 3x otherwise.
        """
        minor_compactions, major_compactions = [], []
        for segments in partitions:
            for i, segment in enumerate(segments):
                if sum(newer.rows for newer in segments[i + 1 :]) >= segment.rows * (
                    3 if i else 1
                ):
                    (minor_compactions if i else major_compactions).append(segments[i:])
                    break
        if not minor_compactions and not major_compactions:
            return table
        df = self._current(table, minor_compactions).union(
            self._current(table, major_compactions).filter("_adds")
        )
        compacted = {
            segment
            for segments in minor_compactions + major_compactions
            for segment in segments
        }
        retained = [segment for segment in table.runs if segment not in compacted]
        return replace(table, runs=retained + self._write(table, df))

    def _grown(self, table: _Table) -> _Table:
        required_buckets = sum(segment.bytes for segment in table.runs) // BUCKET_BYTES
        if required_buckets <= table.buckets or table.buckets >= MAX_BUCKETS:
            return table
        rebucketed = replace(table, buckets=min(4 * required_buckets, MAX_BUCKETS))
        df = self._current(table, table.parts()).filter("_adds")
        return replace(rebucketed, runs=self._write(rebucketed, df))

    def _present(self, table: _Table, partitions: list[list[_Segment]]) -> DataFrame:
        df = self._current(table, partitions)
        return df.filter("_adds").drop(*_CHANGE_FLAG_COLUMNS) if table.key else df

    def _current(self, table: _Table, partitions: list[list[_Segment]]) -> DataFrame:
        """Return unsuperseded rows with change flags. Single-segment partitions skip the join."""
        base_only_segments = [
            segments[0] for segments in partitions if len(segments) == 1
        ]
        delta_segments = [
            segment for segments in partitions for segment in segments[1:]
        ]
        if not delta_segments:
            return self._scan(table, base_only_segments)
        deletes_df = (
            self._scan(table, delta_segments)
            .filter("_drops")
            .select(*table.key.columns, "_write")
        )
        deletes_df = _broadcast_if_small(
            deletes_df, sum(segment.key_bytes for segment in delta_segments)
        )
        key_conditions = (
            f"old.{column} <=> new.{column}" for column in table.key.columns
        )
        is_superseded = expr(" AND ".join([*key_conditions, "old._write < new._write"]))
        df = self._scan(
            table,
            [
                segment
                for segments in partitions
                if len(segments) > 1
                for segment in segments
            ],
        )
        current_df = df.alias("old").join(
            deletes_df.alias("new"), is_superseded, "left_anti"
        )
        return union_all(
            [current_df, self._scan(table, base_only_segments)]
            if base_only_segments
            else [current_df]
        )

    def _scan(self, table: _Table, runs: Sequence[_Segment]) -> DataFrame:
        columns = table.columns | _CHANGE_FLAG_COLUMNS if table.key else table.columns
        schema = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in columns.items()
        )
        if not runs:
            return literal_rows(self.spark, [], schema)
        paths = sorted(f"{self.root}/{segment.folder}" for segment in runs)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, table: _Table, flagged_df: DataFrame) -> list[_Segment]:
        """Write one segment per non-empty partition and collect its size statistics.

        With a single bucket, one partition may hold the whole table, so tasks write without a
        shuffle. With several, that would create many small files, so rows are rebalanced first.
        """
        path = self._new_folder(table)
        partitioned_df = flagged_df.withColumn("part", expr(table.part_of_row))
        if table.buckets > 1:
            rebalanced_df = partitioned_df.hint("rebalance", "part")
            partitioned_df = rebalanced_df.sortWithinPartitions(
                "part", *table.key.columns
            )
        partitioned_df.write.parquet(f"{self.root}/{path}", partitionBy="part")

        file_stats_df = aggregate(
            self.spark.read.schema(partitioned_df.schema).parquet(
                f"{self.root}/{path}"
            ),
            ["part", "_metadata.file_name"],
            "count(*)",
            "max(_metadata.file_size)",
            f"sum(if(_drops, {_key_size_expr(table.key.columns)}, 0))",
        )
        stats = defaultdict(list)
        for partition, _, *file_stats in file_stats_df.collect():
            stats[partition].append(file_stats)
        return [
            _Segment(
                f"{path}/part={partition}", partition, *map(sum, zip(*stats[partition]))
            )
            for partition in stats
        ]

    def _new_folder(self, table: _Table) -> str:
        return f"{table.name}/{self.version + 1:010d}-{uuid4().hex[:12]}"


def publish(root: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one table in the store at ``root``, commit, and return the stored rows."""
    store = TableStore(df.sparkSession, root)
    stored_df = store.replace(name, df)
    store.commit()
    return stored_df


def _change_flag_exprs(is_insert: bool, is_delete: bool) -> tuple[str, str]:
    return f"{is_insert} AS _adds", f"{is_delete} AS _drops"


def _key_size_expr(key: Sequence[str]) -> str:
    return f"octet_length(string(struct({', '.join(key)}))) + {KEY_OVERHEAD_BYTES}"


def _broadcast_if_small(keys: DataFrame, key_bytes: int) -> DataFrame:
    return broadcast(keys) if key_bytes <= MAX_BROADCAST_BYTES else keys
