"""Parquet tables with atomic commits, for jobs that may be interrupted and rerun.

Plain Parquet has no transactions, so every write goes to a new folder under `data/` and becomes
visible only when a numbered commit file in `commits/` references it. An interrupted job leaves the
previous version intact. Files are never deleted; `unused_folders` lists what a retention job can
remove. Concurrent writers to the same table are not supported.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json
from pyspark.sql.types import StructType

from cohortkit.operators.skew import filter_by_keys, lookup_join
from cohortkit.operators.snapshots import Calendar, Snapshots
from cohortkit.sources.files import Location
from cohortkit.sources.scratch import materialize, scratch_scope

MAX_BROADCAST_BYTES = 16 << 20
MAX_LAYERS = 32
_LAYERS_BEFORE_COMPACTION = 8
# Matches rows not superseded by a later upsert. Tombstones are kept only to preserve `_order`.
_STILL_COUNTS = (
    "_version >= coalesce(_changed_in, 0) AND (NOT _deleted OR _order IS NOT NULL)"
)


def normalize_settings(settings: Mapping | None) -> dict | None:
    """Round-trip settings through JSON so they can be compared with committed settings."""
    serialized = json.dumps(
        settings, default=lambda v: asdict(v) if is_dataclass(v) else str(v)
    )
    return json.loads(serialized)


class CommitLog:
    """A versioned log of table state for one folder. Version 0 is the empty state."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def _entry(self, version: int) -> Location:
        return self.root / f"commits/{version:010d}.json"

    def latest(self) -> dict:
        """Return the latest state. Versions are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda v: not self._entry(v).exists(),
        )
        return (
            json.loads(self._entry(version).read_text()) if version else {"version": 0}
        )

    def require_latest(self, description: str) -> dict:
        state = self.latest()
        if not state["version"]:
            raise FileNotFoundError(
                f"No {description} has been committed at {self.root.path}"
            )
        return state

    def new_folder(self, previous_state: dict) -> str:
        return f"{previous_state['version'] + 1:010d}-{uuid4().hex[:12]}"

    def folder(self, name: str) -> Location:
        return self.root / f"data/{name}"

    def commit(self, previous_state: dict, **changes) -> dict:
        state = {**previous_state, **changes, "version": previous_state["version"] + 1}
        self._entry(state["version"]).create_text(json.dumps(state))
        return state

    def folders_except(self, active_folders: Iterable[str]) -> list[str]:
        unused = set((self.root / "data").names()) - set(active_folders)
        return [self.folder(name).path for name in sorted(unused)]


class StoredTable:
    """A table that supports appends and, given `keys`, upserts and deletes on non-null keys.

    Upserts are merge-on-read: only changed rows are written, as a layer that supersedes older rows
    with the same keys. Those keys always fit in a broadcast, so reads never shuffle the table. An
    upsert that would exceed the broadcast limit compacts the upsert layers instead, rewriting only
    the files that contain a changed key.

    A streaming `batch_id` is recorded in the same commit as its data, so replayed batches can be
    detected. Keys and partitioning are stored in the table metadata and can be omitted when
    reopening the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)
        state = self._log.latest()
        self.keys = state.get("keys") or list(keys)
        self.partition_by = state.get("partition_by", partition_by)
        if keys and list(keys) != self.keys:
            raise ValueError(
                f"The table at {path} is keyed by {self.keys}, not {list(keys)}"
            )

    def exists(self) -> bool:
        return self._log.latest()["version"] > 0

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._log.latest().get("batch_id", -1)

    def ensure(self, schema: StructType) -> "StoredTable":
        """Create an empty table if none exists, so it can be read before the first write."""
        state = self._log.latest()
        if not state["version"]:
            self._log.commit(state, schema=schema.toNullable().jsonValue(), layers=[])
        return self

    def replace(self, df: DataFrame) -> "StoredTable":
        return self._write(
            {**self._log.latest(), "layers": [], "is_ordered": False}, df
        )

    @scratch_scope()
    def append(self, df: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Append rows, skipping keys that an ordered upsert has already written or deleted."""
        state = self._log.latest()
        if state.get("is_ordered"):
            df = filter_by_keys(df, self._ordered_rows(state), self.keys, "left_anti")
        return self._write(state, df, batch_id=batch_id)

    @scratch_scope()
    def upsert(
        self,
        df: DataFrame,
        delete: Column | None = None,
        batch_id: int | None = None,
        order_col: str | None = None,
    ) -> "StoredTable":
        """Replace all stored rows for each key in `df` with its rows where `delete` is false.

        `order_col` names an integer sequence column tracked per key, even after a delete. A row is
        applied only if its value exceeds the stored one, so changes can arrive out of order.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.path} has no keys to upsert by")
        state = self._log.latest()
        if order_col and state.get("is_ordered"):
            df = materialize(df)
            applied_df = filter_by_keys(self._ordered_rows(state), df, self.keys)
            max_order_df = applied_df.groupBy(*self.keys).agg(
                F.max("_order").alias("_order")
            )
            is_newer = col("_order").isNull() | (col(order_col) > col("_order"))
            df = df.join(max_order_df, self.keys, "left").filter(is_newer)
        if order_col:
            state["is_ordered"] = True
        return self._write(
            state, df, lit(False) if delete is None else delete, batch_id, order_col
        )

    def compact(self) -> "StoredTable":
        """Rewrite the whole table as one layer."""
        state = self._log.require_latest("table")
        self._log.commit(
            state, layers=[self._write_layer(state, self._current(state), False)]
        )
        return self

    def read(self, *partitions: str | int) -> DataFrame:
        """Return the current rows, optionally limited to the given `partition_by` values."""
        state = self._log.require_latest("table")
        df = self._current(state, partitions).filter("NOT _deleted")
        return df.select(*StructType.fromJson(state["schema"]).names)

    def unused_folders(self) -> list[str]:
        layers = self._log.require_latest("table")["layers"]
        return self._log.folders_except(layer["folder"] for layer in layers)

    def _scan(
        self, state: dict, layers: list[dict], partitions: Sequence = ()
    ) -> DataFrame:
        """Read the active files of the given layers, adding each row's file name as `_file`."""
        schema = (
            StructType.fromJson(state["schema"])
            .add("_version", "long")
            .add("_order", "long")
        )
        folders = [self._log.folder(layer["folder"]) for layer in layers]
        if partitions:
            partition_folders = (
                folder / f"part={value}" for folder in folders for value in partitions
            )
            folders = filter(Location.exists, partition_folders)
        reader = self.spark.read.schema(schema.add("_deleted", "boolean"))
        df = reader.parquet(
            *[folder.path for folder in folders], recursiveFileLookup=True
        )
        df = df.withColumn("_file", col("_metadata.file_name"))
        retired_files = ", ".join(
            f"'{name}'" for layer in layers for name in layer.get("retired", ())
        )
        return df.filter(f"_file NOT IN ({retired_files})") if retired_files else df

    def _ordered_rows(self, state: dict) -> DataFrame:
        return self._scan(state, state["layers"]).filter(col("_order").isNotNull())

    def _changed_keys(self, state: dict) -> DataFrame:
        upserts_df = self._scan(
            state, [layer for layer in state["layers"] if layer["hides"]]
        )
        return upserts_df.groupBy(*state["keys"]).agg(
            F.max("_version").alias("_changed_in")
        )

    def _current(self, state: dict, partitions: Sequence = ()) -> DataFrame:
        df = self._scan(state, state["layers"], partitions)
        if not any(layer["hides"] for layer in state["layers"]):
            return df
        changed_keys_df = broadcast(self._changed_keys(state))
        return df.join(changed_keys_df, state["keys"], "left").filter(_STILL_COUNTS)

    def _write(
        self,
        state: dict,
        df: DataFrame,
        delete: Column | None = None,
        batch_id: int | None = None,
        order_col: str | None = None,
    ) -> "StoredTable":
        layers = state.get("layers", [])
        schema = (
            StructType.fromJson(state["schema"]) if layers else df.schema.toNullable()
        )
        versioned_df = df.select(
            *[col(f"`{field.name}`").cast(field.dataType) for field in schema],
            lit(state["version"] + 1).cast("long").alias("_version"),
            (col(order_col) if order_col else lit(None)).cast("long").alias("_order"),
            (lit(False) if delete is None else delete).alias("_deleted"),
        )
        hides = delete is not None and bool(layers)
        new_layer = self._write_layer(state, versioned_df, hides)
        state = state | {
            "schema": schema.jsonValue(),
            "keys": self.keys,
            "partition_by": self.partition_by,
            "layers": [*self._merge_small_layers(state, layers, hides), new_layer],
            **({} if batch_id is None else {"batch_id": batch_id}),
        }
        if hides and self._must_fold(state):
            state["layers"] = self._merge_small_layers(state, self._fold(state), False)
        self._log.commit(state)
        return self

    def _must_fold(self, state: dict) -> bool:
        """Check whether upsert layers dominate the table or their keys are too big to broadcast."""
        upsert_sizes = [layer["bytes"] for layer in state["layers"] if layer["hides"]]
        total_bytes = sum(layer["bytes"] for layer in state["layers"])
        if (
            len(upsert_sizes) >= _LAYERS_BEFORE_COMPACTION
            and 2 * sum(upsert_sizes) > total_bytes
        ):
            return True
        if sum(upsert_sizes) <= MAX_BROADCAST_BYTES:
            return False
        key_bytes = F.sum(octet_length(to_json(struct(*self.keys))))
        return (
            self._changed_keys(state).agg(key_bytes).first()[0] or 0
        ) > MAX_BROADCAST_BYTES

    def _fold(self, state: dict) -> list[dict]:
        """Compact upserts into base layers. Files without a changed key are not rewritten."""
        base_layers = [layer for layer in state["layers"] if not layer["hides"]]
        changed_keys_df = materialize(self._changed_keys(state))
        join_keys = partial(
            lookup_join,
            lookup=changed_keys_df,
            keys=self.keys,
            lookup_rows=changed_keys_df.count(),
        )
        affected_files_df = (
            join_keys(self._scan(state, base_layers), how="left_semi")
            .select("_file")
            .distinct()
        )
        affected_files = {name for (name,) in affected_files_df.collect()}

        retained_layers = []
        layers_to_rewrite = [layer for layer in state["layers"] if layer["hides"]]
        for layer in base_layers:
            file_names = {
                path.rpartition("/")[2]
                for path in self._scan(state, [layer]).inputFiles()
            }
            retired_files = file_names & {*affected_files, *layer.get("retired", ())}
            layers_to_rewrite.append(
                layer | {"retired": sorted(file_names - affected_files)}
            )
            if retired_files != file_names:
                retained_layers.append(layer | {"retired": sorted(retired_files)})
        compacted_df = join_keys(
            self._scan(state, layers_to_rewrite), how="left"
        ).filter(_STILL_COUNTS)
        return [*retained_layers, self._write_layer(state, compacted_df, False)]

    def _write_layer(self, state: dict, df: DataFrame, hides: bool) -> dict:
        df = df.drop("_file", "_changed_in")
        writer = df.write
        if self.partition_by:
            writer = df.withColumn("part", col(self.partition_by)).write.partitionBy(
                "part"
            )
        name = self._log.new_folder(state)
        writer.parquet(self._log.folder(name).path)
        return {
            "folder": name,
            "hides": hides,
            "bytes": self._log.folder(name).size_in_bytes(),
        }

    def _merge_small_layers(
        self, state: dict, layers: list[dict], hides: bool
    ) -> list[dict]:
        """Merge the smallest layers to limit the folder count of a long-running stream.

        Each row stores its own version, so the merged layers need not be consecutive.
        """
        candidates = [layer for layer in layers if layer["hides"] == hides]
        if len(candidates) < MAX_LAYERS:
            return layers
        smallest = sorted(candidates, key=lambda layer: layer["bytes"])[
            : MAX_LAYERS // 2
        ]
        merged = self._write_layer(state, self._scan(state, smallest), hides)
        return [layer for layer in layers if layer not in smallest] + [merged]


class SnapshotTable:
    """A table partitioned by `snapshot_date`, in which whole snapshots are added or replaced."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)

    def snapshots(self) -> list[date]:
        """Return the committed snapshot dates, including those with no rows."""
        return sorted(map(date.fromisoformat, self._log.latest().get("snapshots", {})))

    def settings(self) -> dict | None:
        """Return the settings used to build the stored snapshots."""
        return self._log.require_latest("table").get("settings")

    def require_settings(
        self, settings: Mapping | None, replacing: Iterable[date] = ()
    ) -> None:
        """Raise `ValueError` if `settings` differ from those of any snapshot not being replaced."""
        if set(self.snapshots()) - set(
            replacing
        ) and self.settings() != normalize_settings(settings):
            raise ValueError(
                f"The table at {self.path} was built with {self.settings()}, not {settings}"
            )

    def write(
        self, df: DataFrame, snapshots: Snapshots, settings: Mapping | None = None
    ) -> "SnapshotTable":
        """Overwrite the given snapshots with `df`, leaving the other snapshots unchanged.

        The write does not shuffle: each task writes one file per snapshot in its partition.
        """
        calendar = Calendar(snapshots)
        state = self._log.latest()
        self.require_settings(settings, replacing=calendar)
        name = self._log.new_folder(state)
        df.write.partitionBy("snapshot_date").parquet(self._log.folder(name).path)
        self._log.commit(
            state,
            schema=df.schema.jsonValue(),
            snapshots=state.get("snapshots", {})
            | {day.isoformat(): name for day in calendar},
            settings=normalize_settings(settings),
        )
        return self

    def read(self, snapshots: Snapshots | None = None) -> DataFrame:
        """Read the given snapshots, or all by default. Other partitions are pruned."""
        state = self._log.require_latest("table")
        folder_by_day = state["snapshots"]
        requested_days = (
            folder_by_day
            if snapshots is None
            else [day.isoformat() for day in Calendar(snapshots)]
        )
        days_by_folder = defaultdict(list)
        for day in requested_days:
            if day not in folder_by_day:
                raise KeyError(f"Snapshot {day} has not been written to {self.path}")
            days_by_folder[folder_by_day[day]].append(f"DATE '{day}'")

        schema = StructType.fromJson(state["schema"])
        folder_dfs = [
            self.spark.read.schema(schema)
            .parquet(self._log.folder(name).path)
            .filter(f"snapshot_date IN ({', '.join(days)})")
            for name, days in days_by_folder.items()
        ]
        return reduce(DataFrame.unionByName, folder_dfs).select(*schema.names)

    def unused_folders(self) -> list[str]:
        return self._log.folders_except(
            self._log.require_latest("table")["snapshots"].values()
        )
