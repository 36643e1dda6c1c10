"""The serving table: a day-partitioned Parquet rollup that changes in one step.

Rows are written once, into folders that are never changed, and a small snapshot
file tells which of them count. Every change, be it a new batch, a withdrawal or a
repair, writes its rows first and then adds the next snapshot under its final name.
Stopped at any moment, it leaves the table as it was, and days that a change does
not touch keep their files. Layout under the store's folder::

    snapshots/000000012.json                 which folders count, for each day and batch
    serving/version=<v>/day=.../             the rows that users read
    base/version=<v>/day=.../                rows that belong to no stored batch
    batches/version=<v>/day=.../             the rollups of one or more batches, with their ids

The merge rule (greatest depth, summed counts) adds counts, so applying a batch twice
would double count. Instead each batch's rollup is stored once under its id, and the
serving rows of the days it touches are computed anew from the base and all batches of
those days. That also allows taking a batch out again, which subtracting could not do
for the depth. A null ``max_position`` becomes 0 only in the serving rows, after
merging, so batch boundaries never change the result.

When many batches are applied in a row, each is committed by a snapshot of its own that
names the touched days as stale. Readers compute stale days from the base and the
batches, until the last batch is in and their rows are written once for all.

An existing Parquet table is taken over where it lies. Superseded folders stay until
the storage's own retention removes them, so running readers are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.functions.logtime import LOCAL_ZONE
from impressa.functions.tones import standardize_tones
from impressa.operators.rollup import merge_rollups, serving_rows, with_day
from impressa.schema import KEY, ROLLUP_COLUMNS, SERVING_COLUMNS, SERVING_SCHEMA
from impressa.sinks.snapshots import Snapshots

_IN_PLACE = "in place"
_EMPTY = {"existing": None, "keys_merged": False, "serving": {}, "base": {}, "batches": {}, "folded": [], "stale": []}


def day_key(day: date | None) -> str:
    """A day as snapshots name it; the null day is ''."""
    return "" if day is None else day.isoformat()


def on_days(keys: Iterable[str]) -> Column:
    """Whether ``day`` is one of the days with these names."""
    keys = set(keys)
    known = F.col("day").isin([date.fromisoformat(k) for k in sorted(keys) if k]) if keys - {""} else F.lit(False)
    return F.coalesce(known, F.lit(False)) | F.col("day").isNull() if "" in keys else known


class ServingStore:
    def __init__(self, spark: SparkSession, path: str, zone: str = LOCAL_ZONE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.zone = zone
        self.snapshots = Snapshots(spark, f"{self.path}/snapshots", _EMPTY)

    # -------------------------------------------------------------- table

    def exists(self) -> bool:
        return self.snapshots.exist()

    def create(self) -> bool:
        """Create an empty table unless there is one; returns whether it was created."""
        if self.exists():
            return False
        self.snapshots.add(self.snapshots.latest())
        return True

    def take_over(self, table: str) -> bool:
        """Make the Parquet table at this path the content of a new store, without copying it.

        The table has the columns of a rollup; nobody else may change it from then on.
        """
        if self.exists():
            return False
        state = self.snapshots.latest()
        state["existing"] = table
        days = [day_key(r.day) for r in self._existing(state).select("day").distinct().collect()]
        state["base"] = dict.fromkeys(days, _IN_PLACE)
        state["serving"] = dict(state["base"])
        self.snapshots.add(state)
        return True

    def read(self) -> DataFrame:
        """The serving table as the latest snapshot has it."""
        state = self.snapshots.latest()
        stale = set(state.get("stale", []))
        rows = self._rows(state, "serving", _of(state["serving"], state["serving"].keys() - stale)).select(*SERVING_COLUMNS)
        return rows.unionByName(self._merged(state, stale)) if stale else rows

    def contents(self) -> DataFrame:
        """All that the store keeps: the base's rows, with a null ``batch_id``, and those of every stored batch."""
        state = self.snapshots.latest()
        base = self._rows(state, "base", state["base"]).select(F.lit(None).cast("string").alias("batch_id"), *SERVING_COLUMNS)
        return base.unionByName(self._batch_rows(state["batches"]).select("batch_id", *SERVING_COLUMNS))

    # ------------------------------------------------------------ batches

    def is_loaded(self, batch_id: str) -> bool:
        state = self.snapshots.latest()
        return batch_id in state["folded"] or state["batches"].get(batch_id, {}).get("loaded", False)

    def apply(self, batch_id: str, rollup: DataFrame, stored: Callable[[], None] = lambda: None) -> bool:
        """Merge a batch's rollup into the table; a batch that is loaded already changes nothing.

        ``stored`` is called once the rollup is written but not yet part of the
        table. Returns whether the batch was applied.
        """
        if self.is_loaded(batch_id):
            return False
        added = self._store_batches(rollup.select(*ROLLUP_COLUMNS, F.lit(batch_id).alias("batch_id")))
        stored()
        state = self.snapshots.latest()
        state["batches"] |= added or {batch_id: {"version": None, "days": [], "loaded": True}}
        self._refresh(state, added[batch_id]["days"] if added else [])
        self.snapshots.add(state)
        return True

    def apply_each(self, rollups: DataFrame, order: list[str], stored: Callable[[], None] = lambda: None) -> None:
        """Merge many batches' rollups, told apart by ``batch_id``, into the table: one after the other, each with a commit.

        Batches that are loaded already change nothing.
        """
        state = self.snapshots.latest()
        known = {*state["folded"], *(b for b, batch in state["batches"].items() if batch["loaded"])}
        missing = [b for b in order if b not in known]
        added = self._store_batches(rollups.select(*ROLLUP_COLUMNS, "batch_id")) if missing else {}
        stored()
        for batch_id in missing:
            state["batches"][batch_id] = added.get(batch_id, {"version": None, "days": [], "loaded": True})
            state["stale"] = sorted({*state.get("stale", []), *state["batches"][batch_id]["days"]})
            self.snapshots.add(state)
        if missing or state.get("stale"):
            self._refresh(state, [])
            self.snapshots.add(state)

    def import_batches(self, rollups: DataFrame, loaded: DataFrame) -> None:
        """Add the stored rollups of many batches, by ``batch_id``, at once; those named in ``loaded`` count in the table."""
        added = self._store_batches(rollups.select(*ROLLUP_COLUMNS, F.col("batch_id").cast("string")))
        known = {r.batch_id for r in loaded.select(F.col("batch_id").cast("string")).distinct().collect()}
        state = self.snapshots.latest()
        for batch_id, batch in added.items():
            batch["loaded"] = batch_id in known
        state["batches"] |= added
        self._refresh(state, {day for batch in added.values() if batch["loaded"] for day in batch["days"]})
        self.snapshots.add(state)

    def withdraw(self, batch_id: str) -> bool:
        """Take a batch out of the table again; the days it touched get what the other loads give.

        Returns whether it was loaded. It may be loaded again later. A batch that
        was folded into the base can't be told apart from it any more.
        """
        state = self.snapshots.latest()
        if batch_id in state["folded"]:
            raise ValueError(f"batch {batch_id} was folded into the base; rebuild its days instead")
        batch = state["batches"].pop(batch_id, None)
        if batch is None or not batch["loaded"]:
            return False
        self._refresh(state, batch["days"])
        self.snapshots.add(state)
        return True

    def fold(self, batch_ids: Iterable[str]) -> list[str]:
        """Merge stored batches into the base, so that later changes read less; returns those folded.

        The serving table stays as it is, as do all days that these batches don't
        touch. Their ids are remembered, so that they are never loaded again.
        """
        state = self.snapshots.latest()
        chosen = {b: state["batches"][b] for b in batch_ids if state["batches"].get(b, {}).get("loaded")}
        if not chosen:
            return []
        days = {day for batch in chosen.values() for day in batch["days"]}
        base = self._rows(state, "base", _of(state["base"], days)).select(*ROLLUP_COLUMNS)
        merged = merge_rollups(base.unionByName(self._batch_rows(chosen).select(*ROLLUP_COLUMNS)))
        self._replace(state, "base", days, with_day(merged, self.zone))
        for batch_id in chosen:
            del state["batches"][batch_id]
        state["folded"] += sorted(chosen)
        self.snapshots.add(state)
        return sorted(chosen)

    # ------------------------------------------------------------- repairs

    def replace_days(self, days: Iterable[date | None], rollup: DataFrame) -> None:
        """Put the rows that ``rollup`` has for these days in the place of all that was loaded for them.

        Batches loaded before count no more on these days; later ones add to them.
        """
        keys = {day_key(day) for day in days}
        state = self.snapshots.latest()
        rows = with_day(rollup.select(*ROLLUP_COLUMNS), self.zone).where(on_days(keys))
        self._replace(state, "base", keys, rows)
        for batch in state["batches"].values():
            batch["days"] = [day for day in batch["days"] if day not in keys]
        self._refresh(state, keys, merge_keys=False)
        self.snapshots.add(state)

    def merge_repeated_keys(self) -> None:
        """Merge keys that the table taken over has more than once, unless a batch has led to that already."""
        state = self.snapshots.latest()
        if not state["keys_merged"]:
            self._refresh(state, [])
            self.snapshots.add(state)

    def standardize_terms(self) -> list[date | None]:
        """Standardise the search terms of the base; returns the days that had others and were rewritten."""
        state = self.snapshots.latest()
        rows = self._rows(state, "base", state["base"]).withColumn("standard", standardize_tones(F.col("search_term")))
        days = [r.day for r in rows.where(~F.col("standard").eqNullSafe(F.col("search_term"))).select("day").distinct().collect()]
        keys = [day_key(day) for day in days]
        if keys:
            self._replace(state, "base", keys, rows.where(on_days(keys)).withColumn("search_term", F.col("standard")).drop("standard"))
        if keys or not state["keys_merged"]:
            self._refresh(state, keys)
            self.snapshots.add(state)
        return days

    # ------------------------------------------------------------- folders

    def _refresh(self, state: dict, days: Iterable[str], merge_keys: bool = True) -> None:
        """Compute the serving rows of ``days`` anew, and once those of all days where a key of the base repeats."""
        days = {*days, *state.get("stale", [])}
        state["stale"] = []
        if merge_keys and not state["keys_merged"]:
            days |= self._repeated_key_days(state)
            state["keys_merged"] = True
        if days:
            self._replace(state, "serving", days, self._merged(state, days))

    def _merged(self, state: dict, days: set[str]) -> DataFrame:
        """The serving rows of ``days`` from the base and all batches that count."""
        loaded = {b: batch | {"days": [d for d in batch["days"] if d in days]} for b, batch in state["batches"].items() if batch["loaded"]}
        parts = self._rows(state, "base", _of(state["base"], days)).select(*ROLLUP_COLUMNS).unionByName(self._batch_rows(loaded).select(*ROLLUP_COLUMNS))
        return serving_rows(parts, self.zone)

    def _repeated_key_days(self, state: dict) -> set[str]:
        rows = self._rows(state, "base", state["base"])
        repeated = rows.groupBy("day", *KEY).count().where("count > 1").select("day").distinct()
        return {day_key(r.day) for r in repeated.collect()}

    def _replace(self, state: dict, kind: str, days: Iterable[str], rows: DataFrame) -> None:
        """Write ``rows`` to a new folder and let the state take ``days`` from there."""
        version = uuid.uuid4().hex
        path = f"{self.path}/{kind}/version={version}"
        rows.select(*SERVING_COLUMNS).hint("rebalance", "day").write.partitionBy("day").parquet(path)
        written = self.snapshots.partitions(path)
        for day in days:
            state[kind].pop(day, None)
            if day in written:
                state[kind][day] = version

    def _store_batches(self, rollups: DataFrame) -> dict[str, dict]:
        """Write rollups under their ``batch_id`` and describe each batch that has rows."""
        version = uuid.uuid4().hex
        path = f"{self.path}/batches/version={version}"
        with_day(rollups, self.zone).hint("rebalance", "day").write.partitionBy("day").parquet(path)
        added: dict[str, dict] = {}
        for row in self._parts("batches", {version}, "batch_id").select("batch_id", "day").distinct().collect():
            added.setdefault(row.batch_id, {"version": version, "days": [], "loaded": True})["days"].append(day_key(row.day))
        return added

    def _parts(self, kind: str, versions: set[str], *keys: str) -> DataFrame:
        """The rows of some folders, with their version and day as partition columns."""
        schema = T.StructType([*SERVING_SCHEMA.fields, *(T.StructField(key, T.StringType()) for key in ("version", *keys))])
        root = f"{self.path}/{kind}"
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/version={v}" for v in sorted(versions)))

    def _existing(self, state: dict) -> DataFrame:
        return with_day(self.spark.read.parquet(state["existing"]).select(*ROLLUP_COLUMNS), self.zone)

    def _rows(self, state: dict, kind: str, folders: dict[str, str]) -> DataFrame:
        """The rows of each day from the folder that counts for it."""
        versions: dict[str, list[str]] = {}
        for day, version in folders.items():
            versions.setdefault(version, []).append(day)
        in_place = versions.pop(_IN_PLACE, None)
        chosen = reduce(lambda a, b: a | b, ((F.col("version") == v) & on_days(days) for v, days in versions.items()), F.lit(False))
        rows = self._parts(kind, set(versions)).where(chosen).drop("version")
        if in_place is None:
            return rows
        return rows.unionByName(self._existing(state).where(_near(in_place)).where(on_days(in_place)))

    def _batch_rows(self, batches: dict[str, dict]) -> DataFrame:
        """The rows of these batches on the days on which they count, by a join, since there may be thousands of batches."""
        counting = [(batch["version"], b, day) for b, batch in batches.items() for day in batch["days"]]
        rows = self._parts("batches", {version for version, _, _ in counting}, "batch_id")
        if not counting:
            return rows.drop("version")
        named = rows.where(on_days(day for _, _, day in counting)).withColumn("day_key", F.coalesce(F.col("day").cast("string"), F.lit("")))
        chosen = self.spark.createDataFrame(counting, "version string, batch_id string, day_key string")
        return named.join(F.broadcast(chosen), chosen.columns, "left_semi").drop("version", "day_key")


def _of(folders: dict[str, str], days: Iterable[str]) -> dict[str, str]:
    return {day: folders[day] for day in days if day in folders}


def _near(days: Iterable[str]) -> Column:
    """A bound on ``date`` that holds for these days in any zone, and that Parquet readers can use to skip rows."""
    known = sorted(date.fromisoformat(day) for day in days if day)
    margin = timedelta(days=2)
    inside = F.col("date").between(F.lit(known[0] - margin).cast("timestamp"), F.lit(known[-1] + margin).cast("timestamp")) if known else F.lit(False)
    return inside | F.col("date").isNull() if "" in days else inside
