"""Parquet table storage with overwrite and upsert support."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.joins import MAX_BROADCAST_ROWS
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.sources import storage

_MANIFEST = "_MANIFEST"
_COMMITTED = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")

# Maps each partition to its data folders: the base snapshot, then its change sets, oldest first.
Layers = dict[str, list[str]]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    return spark.sql(
        f"SELECT entry.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS entry) WHERE false"
    )


class UpsertTable:
    """A keyed, single-writer, merge-on-read Parquet table. Each partition is a base snapshot plus change sets.

    An upsert writes only the incoming rows. Affected partitions that then exceed `max_change_sets` are compacted
    into a new snapshot; no other partitions are read. An upsert becomes visible only once its commit marker exists,
    so an interrupted write leaves the table unchanged. Files are never modified or deleted: a DataFrame from `read`
    stays valid, and `obsolete_folders` lists what can be cleaned up.

    `partition` is an integer expression over the keys with bounded cardinality. For duplicate keys, the row with
    the highest `order` values is kept, with ties going to the most recent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str,
        order: Sequence[str] = (),
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition
        self.order = list(order)
        self.max_change_sets = max_change_sets

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return self._last_commit()[0] + 1

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in `df`."""
        return {
            row[0]
            for row in df.selectExpr(f"string({self.partition})").distinct().collect()
        }

    def read(
        self,
        partitions: Collection[str] | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of `partitions` (default: all). `only` filters by key before changes are merged."""
        layers = self._last_commit()[1]
        return self._merged(
            [
                layers[name]
                for name in layers
                if partitions is None or name in partitions
            ],
            only,
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, clustered: bool = False
    ) -> None:
        """Insert or replace the rows in `df`, which must have at most one row per key.

        Streaming jobs pass their batch ID as `version`. If it equals the last committed version, the batch is a
        replay and is skipped. An older version means the stream has lost its checkpoint, and raises `ValueError`.
        Set `clustered` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        current_version, layers = self._last_commit()
        version = current_version + 1 if version is None else version
        if version < current_version:
            raise ValueError(
                f"{self.path} is at version {current_version} and cannot take version {version}."
            )
        if version == current_version:
            return
        folder = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        typed_df = df.to(create_empty_table(self.spark, self.schema).schema)
        new_layers = self._write(typed_df, version, f"{folder}/changes", clustered)
        layers |= {
            name: layers.get(name, []) + paths for name, paths in new_layers.items()
        }
        if to_compact := [
            layers[name]
            for name in new_layers
            if len(layers[name]) > 1 + self.max_change_sets
        ]:
            layers |= self._write(self._merged(to_compact), version, f"{folder}/full")
        manifest = json.dumps({"partition": self.partition, "layers": layers})
        storage.write_text(self.spark, self._inside(f"{folder}/{_MANIFEST}"), manifest)
        storage.write_text(self.spark, self._inside(f"{folder}/{_COMMITTED}"))

    def obsolete_folders(self) -> list[str]:
        """List the folders of older versions that the latest commit no longer references."""
        latest, layers = self._last_commit()
        in_use = {path.partition("/")[0] for paths in layers.values() for path in paths}
        return [
            self._inside(name)
            for version, name in self._versions()
            if version < latest and name not in in_use
        ]

    def _inside(self, relative_path: str) -> str:
        return storage.join_path(self.path, relative_path)

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [(int(match[1]), match[0]) for match in matches if match]

    def _last_commit(self) -> tuple[int, Layers]:
        for version, name in reversed(self._versions()):
            if storage.exists(self.spark, self._inside(f"{name}/{_COMMITTED}")):
                manifest = json.loads(
                    storage.read_text(self.spark, self._inside(f"{name}/{_MANIFEST}"))
                )
                if manifest["partition"] != self.partition:
                    raise ValueError(
                        f"{self.path} is partitioned by {manifest['partition']}."
                    )
                return version, manifest["layers"]
        return -1, {}

    def _write(
        self, df: DataFrame, version: int, folder: str, clustered: bool = False
    ) -> Layers:
        """Write partitioned Parquet, sorted by key so that key filters can skip most of a large partition."""
        versioned_df = df.selectExpr(
            "*", f"{version}L AS _version", f"{self.partition} AS partition"
        )
        clustered_df = (
            versioned_df if clustered else versioned_df.hint("rebalance", "partition")
        )
        sorted_df = clustered_df.sortWithinPartitions("partition", *self.keys)
        sorted_df.write.partitionBy("partition").parquet(
            self._inside(folder), compression="zstd"
        )
        partition_dirs = (
            name
            for name in storage.list_names(self.spark, self._inside(folder))
            if "=" in name
        )
        return {name.partition("=")[2]: [f"{folder}/{name}"] for name in partition_dirs}

    def _merged(
        self,
        partition_layers: list[list[str]],
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge change sets into base snapshots, deduplicating only the keys that changed."""
        base_df = only(self._scan([paths[0] for paths in partition_layers]))
        if not (
            change_paths := [path for paths in partition_layers for path in paths[1:]]
        ):
            return base_df.drop("_version")
        changes_df = only(self._scan(change_paths))
        # Force a sort-merge join: sorted keys compress so well that Spark would otherwise broadcast millions of them.
        changed_keys_df = changes_df.select(*self.keys).hint("merge")
        candidate_df, unchanged_df = self._split_by_first_key(base_df, changes_df)
        if self.order:
            changes_df = changes_df.unionByName(
                candidate_df.join(changed_keys_df, self.keys, "left_semi")
            )
        latest_df = deduplicate_keep_last(
            changes_df, self.keys, [*self.order, "_version"]
        )
        df = unchanged_df.unionByName(
            candidate_df.join(changed_keys_df, self.keys, "left_anti")
        ).unionByName(latest_df)
        return df.drop("_version")

    def _split_by_first_key(
        self, base_df: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `base_df` into rows whose first key may match a change, and the rest, which need no shuffle."""
        key_hash = F.xxhash64(self.keys[0])
        hashes_df = changes_df.select(key_hash.alias("_changed")).distinct()
        if hashes_df.count() > MAX_BROADCAST_ROWS:
            return base_df, base_df.where("false")
        hashes_df = hashes_df.hint("broadcast")
        join_condition = key_hash == F.col("_changed")
        return base_df.join(hashes_df, join_condition, "left_semi"), base_df.join(
            hashes_df, join_condition, "left_anti"
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = (storage.escape_glob(self._inside(folder)) for folder in folders)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if folders
            else create_empty_table(self.spark, schema)
        )
