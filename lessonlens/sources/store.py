"""Keyed result table interfaces and their Parquet-backed implementation."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain
from typing import Protocol
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.frames import (
    conform_to_schema,
    empty_frame,
    join_null_safe,
    single_row,
)
from lessonlens.operators.merge import (
    keep_stored_columns,
    merge_layers,
    get_updated_rows,
    upserted,
)
from lessonlens.operators.skew import join_lookup
from lessonlens.sources.commits import (
    Commit,
    list_commit_folders,
    list_finished_commits,
    write_commit,
    write_small_commit,
)
from lessonlens.sources.files import (
    OwnedFolders,
    fits_broadcast,
    list_paths,
    total_bytes,
)
from lessonlens.sources.schemas import LEARNER_LESSON, TableSpec
from lessonlens.sources.scratch import scratch_folder, write_table

# Deltas are merged into the base layer once a read would have to combine more layers than this.
MAX_LIVE_COMMITS = 12

PARTITION_BYTES_SETTING = "spark.lessonlens.partBytes"
DEFAULT_PARTITION_BYTES = 128 << 20
_MAX_PARTITIONS = 4096

# Tags for non-delta commits: a snapshot of the table, of some partitions, or of one job's rows.
_WHOLE = "whole"
_MERGED = "merged"
_WHOLE_JOB = "own"


class Table(Protocol):
    """Table interface used by the lane jobs. Every write is atomic."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace by key. Matching is null-safe, and nulls overwrite stored values."""

    def put(self, row: Mapping[str, object]) -> None:
        """Upsert one row for the job ``job_name``. Different jobs may call this concurrently."""

    def update(self, updates_df: DataFrame) -> None:
        """Update existing rows with the columns of ``updates_df``, ignoring null or unknown keys."""

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns. Nulls never match."""


class Store(Protocol):
    """Storage backend for tables."""

    spark: SparkSession

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, which is created on first use."""


class _FolderTable:
    def __init__(self, store: "ParquetStore", spec: TableSpec):
        self.spark = store.spark
        self.folder = store.path(spec.name)
        self.spec = spec
        self._own_folders = store.own_folders

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch ID is already committed, so that a retry can skip it."""
        [tag] = _batch_tags(batch)
        return bool(list_paths(self.spark, f"{self.folder}/[0-9]*.{tag}/_SUCCESS"))

    def _commits(self) -> list[Commit]:
        return list_finished_commits(self.spark, self.folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(*folders)


class ParquetTable(_FolderTable):
    """Merge-on-read table: writes store only changed rows, and reads use each key's latest commit.

    A table that outgrows ``spark.lessonlens.partBytes`` is hash-partitioned by learner and lesson
    into partitions of about that size. A batch reads only the affected partitions, and only those
    are rewritten when deltas are merged. If upserts change nearly all rows (``upserted_whole``),
    each writes a full snapshot instead. Only ``put`` supports concurrent writers.
    """

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._combine(self._layers(self._live_commits()))

    def read_for(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose key occurs in ``batch``, for use in a join.

        If the table is too large to broadcast, partitions without those keys are pruned. If the
        keys can be broadcast, a semi join also filters the rows so that only matches are shuffled.
        """
        key_cols = self.spec.key
        commits = self._live_commits()
        num_partitions = _partition_count(commits)
        folders = [commit.path for commit in commits]
        if not commits or (
            num_partitions == 1 and fits_broadcast(self.spark, *folders)
        ):
            return self._combine(self._layers(commits))
        keys_folder = scratch_folder(self.spark, "keys")
        keys_df = write_table(batch.select(*key_cols).distinct(), keys_folder)
        partition_rows = (
            keys_df.select(self._part(num_partitions)).distinct().collect()
            if num_partitions > 1
            else ()
        )
        layers = [
            self._scan(paths)
            for paths in self._layers(commits, {n for (n,) in partition_rows})
        ]
        if fits_broadcast(self.spark, keys_folder):
            layers = [
                join_null_safe(layer, keys_df, key_cols, "left_semi")
                for layer in layers
            ]
        return merge_layers(layers, key_cols)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace the rows for each key in ``df``, recording ``batch`` atomically."""
        spec = self.spec
        df = conform_to_schema(df, spec.schema)
        if spec.upserted_whole:
            snapshot_df = upserted(self.read(), df, spec.key, spec.insert_only)
            self._write(snapshot_df, 1, [_WHOLE, *_batch_tags(batch)])
            return
        if spec.insert_only:
            df = keep_stored_columns(df, self.read_for(df), spec.key, spec.insert_only)
        self._write_changes(df, batch)

    def put(self, row: Mapping[str, object]) -> None:
        """Upsert one row for the job ``job_name``. Different jobs may call this concurrently.

        Each job writes folders under its own tag and compacts only its own commits.
        """
        commits = self._live_commits()
        job_hash = f"{crc32(row['job_name'].encode()):08x}"
        new_row = single_row(self.spec.schema, row)
        tag = f"job-{job_hash}"
        num_job_commits = sum(commit.value("job") == job_hash for commit in commits)
        if num_job_commits < MAX_LIVE_COMMITS and _partition_count(commits) == 1:
            write_small_commit(self.spark, new_row, self.folder, [tag])
            return
        existing_df = self.read().filter(F.col("job_name") == row["job_name"])
        merged_df = merge_layers(
            [existing_df, self.spark.createDataFrame(new_row)], self.spec.key
        )
        self._write(
            merged_df.hint("rebalance"), _partition_count(commits), [tag, _WHOLE_JOB]
        )

    def update(self, updates_df: DataFrame) -> None:
        """Update existing rows with the columns of ``updates_df``, ignoring null or unknown keys."""
        self._write_changes(
            get_updated_rows(self.read(), updates_df, self.spec.key), None
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns. Nulls never match."""
        if self._commits():
            self.overwrite(
                join_lookup(self.read(), keys_df, keys_df.columns, "left_anti")
            )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``, superseding all earlier commits."""
        num_partitions = self._fitting_parts(chain(*self._layers(self._live_commits())))
        self._write(conform_to_schema(df, self.spec.schema), num_partitions, [_WHOLE])

    def compact(self) -> None:
        """Rewrite the current rows as a single commit."""
        self.overwrite(self.read().hint("rebalance"))

    def retired_folders(self) -> list[str]:
        """Return the folders that predate the latest full snapshot and are no longer read."""
        snapshot_path = max(
            (c.path for c in self._commits() if _WHOLE in c.tags), default=""
        )
        return [
            path
            for path in list_commit_folders(self.spark, self.folder)
            if path < snapshot_path
        ]

    def _write_changes(self, df: DataFrame, batch: int | None) -> None:
        self._write(df, _partition_count(self._live_commits()), _batch_tags(batch))
        commits = self._live_commits()
        unmerged = [c for c in commits if _MERGED not in c.tags and not c.value("job")]
        if self._fitting_parts(
            commit.path for commit in commits
        ) > 2 * _partition_count(commits):
            self.compact()
        elif len(unmerged) > MAX_LIVE_COMMITS:
            self._merge_changes(commits)

    def _merge_changes(self, commits: Sequence[Commit]) -> None:
        """Compact the changed partitions, or all if most changed or base commits exceed the limit."""
        num_partitions, (_, *deltas) = _partition_count(commits), self._layers(commits)
        changed_partitions = (
            set(map(_parse_partition_id, chain(*deltas))) if num_partitions > 1 else {0}
        )
        if (
            2 * len(changed_partitions) > num_partitions
            or sum(map(_is_bulk, commits)) > MAX_LIVE_COMMITS
        ):
            self.compact()
        else:
            self._write(
                self._combine(self._layers(commits, changed_partitions)),
                num_partitions,
                [_MERGED],
            )

    def _write(self, df: DataFrame, parts: int, tags: Sequence[str]) -> None:
        partition_by = ["part"] if parts > 1 else []
        if partition_by:
            df = df.withColumn("part", self._part(parts)).hint("rebalance", "part")
            tags = [f"parts-{parts}", *tags]
        self._own_folders.add(write_commit(df, self.folder, tags, partition_by))

    def _part(self, parts: int) -> Column:
        hash_cols = [
            name for name in self.spec.key if name in LEARNER_LESSON
        ] or self.spec.key
        values = (
            F.col(name).cast(self.spec.schema[name].dataType) for name in hash_cols
        )
        return F.pmod(F.xxhash64(*values), F.lit(parts))

    def _fitting_parts(self, folders: Iterable[str]) -> int:
        if self.spec.upserted_whole:
            return 1
        target_bytes = int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        return min(
            max(1, math.ceil(total_bytes(self.spark, *folders) / target_bytes)),
            _MAX_PARTITIONS,
        )

    def _live_commits(self) -> list[Commit]:
        """Return the completed commits that have not been superseded."""
        live = []
        for commit in self._commits():
            if _WHOLE in commit.tags:
                live = []
            elif _MERGED in commit.tags:
                live = [earlier for earlier in live if _is_bulk(earlier)]
            elif _WHOLE_JOB in commit.tags:
                live = [
                    earlier
                    for earlier in live
                    if earlier.value("job") != commit.value("job")
                ]
            live.append(commit)
        return live

    def _layers(
        self, commits: Sequence[Commit], parts: Collection[int] | None = None
    ) -> list[list[str]]:
        """Return each layer's folders, oldest first, optionally limited to the given partitions."""
        if _partition_count(commits) == 1:
            return [[commit.path] for commit in commits] or [[]]
        base_paths, deltas = {}, []
        for commit in commits:
            partition_paths = list_paths(self.spark, f"{commit.path}/part=*")
            folders = [
                path
                for path in partition_paths
                if parts is None or _parse_partition_id(path) in parts
            ]
            if _is_bulk(commit):
                base_paths |= {_parse_partition_id(path): path for path in folders}
            else:
                deltas.append(folders)
        return [list(base_paths.values()), *deltas]

    def _combine(self, layers: Sequence[Sequence[str]]) -> DataFrame:
        return merge_layers([self._scan(folders) for folders in layers], self.spec.key)


class AppendOnlyTable(_FolderTable):
    """A table of immutable rows, read with a plain scan."""

    def read(self) -> DataFrame:
        """Return the rows of all committed appends."""
        return self._scan([commit.path for commit in self._commits()])

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` atomically, recording ``batch`` in the same commit."""
        write_commit(
            conform_to_schema(df, self.spec.schema), self.folder, _batch_tags(batch)
        )


class ParquetStore:
    """Parquet tables stored under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.own_folders = OwnedFolders(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the store."""
        return f"{self.folder}/{name}"

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the keyed table for ``spec``."""
        return ParquetTable(self, spec)

    def append_only(self, spec: TableSpec) -> AppendOnlyTable:
        """Return the append-only table for ``spec``."""
        return AppendOnlyTable(self, spec)


def create_scratch_store(spark: SparkSession, label: str) -> ParquetStore:
    """Create an empty store in the shared scratch directory."""
    return ParquetStore(spark, scratch_folder(spark, label))


def _partition_count(commits: Sequence[Commit]) -> int:
    """Return the partition count, which changes only when a full snapshot is written."""
    return int(commits[0].value("parts") or 1) if commits else 1


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _is_bulk(commit: Commit) -> bool:
    return _WHOLE in commit.tags or _MERGED in commit.tags


def _batch_tags(batch: int | None) -> list[str]:
    """Return the batch tag, if any. It must come last in the commit folder name."""
    return [] if batch is None else [f"batch-{batch}"]
