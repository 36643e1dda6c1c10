"""The serving store against a plain replay of what was loaded; all rows are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from impressa.schema import ROLLUP_COLUMNS, ROLLUP_SCHEMA
from impressa.sinks.serving import ServingStore

DAYS = [None, *(datetime(2024, 8, d, 17, tzinfo=timezone.utc) for d in (1, 2, 3, 30))]  # local midnights of UTC+7


def rollup(seed: int, days: list) -> list[tuple]:
    pick = random.Random(seed)
    rows = {(pick.choice(days), pick.choice(["t1", None]), "p", pick.choice(["phở", "", None]), "b", pick.choice([1, None]), "ios") for _ in range(12)}
    return [(*key, pick.choice([None, 3, 9]), pick.randint(1, 5)) for key in sorted(rows, key=str)]


def merged(*parts: list[tuple], zero: bool = True) -> set[tuple]:
    depth, count = {}, defaultdict(int)
    for *key, position, n in (row for part in parts for row in part):
        key = tuple(key)
        depth[key] = max((p for p in (depth.get(key), position) if p is not None), default=None)
        count[key] += n
    return {(*key, (depth[key] or 0) if zero else depth[key], n) for key, n in count.items()}


def found(rows) -> set[tuple]:
    listed = [tuple(None if v is None else v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows.select(*ROLLUP_COLUMNS).collect()]
    assert len(listed) == len(set(listed))
    return set(listed)


def local_day(row: tuple):
    return row[0] and (row[0] + timedelta(hours=7)).date()


@pytest.fixture()
def parts():
    return {"base": rollup(1, DAYS), "1": rollup(2, DAYS[:2]), "2": rollup(3, DAYS[1:4]), "3": rollup(4, DAYS[3:])}


@pytest.fixture()
def store(spark, scratch_dir, parts):
    make = lambda rows: spark.createDataFrame(rows, ROLLUP_SCHEMA)
    make(parts["base"]).write.parquet(f"{scratch_dir}/existing")
    store = ServingStore(spark, f"{scratch_dir}/table")
    store.take_over(f"{scratch_dir}/existing")
    for batch_id in "123":
        store.apply(batch_id, make(parts[batch_id]))
    assert found(store.read()) == merged(*parts.values())
    return store


def test_a_withdrawn_batch_stays_out_until_it_is_loaded_again(spark, store, parts):
    assert store.withdraw("2") and not store.withdraw("2") and not store.is_loaded("2")
    assert found(store.read()) == merged(parts["base"], parts["1"], parts["3"])
    more = rollup(5, DAYS)
    store.apply("4", spark.createDataFrame(more, ROLLUP_SCHEMA))
    assert found(store.read()) == merged(parts["base"], parts["1"], parts["3"], more)
    store.apply("2", spark.createDataFrame(parts["2"], ROLLUP_SCHEMA))
    assert found(store.read()) == merged(*parts.values(), more)


def test_folded_batches_change_no_total_and_are_not_loaded_twice(spark, store, parts):
    before = store.snapshots.latest()["serving"]
    assert store.fold(["1", "3", "unknown"]) == ["1", "3"] and store.fold(["1", "3"]) == []
    assert store.snapshots.latest()["serving"] == before
    assert {r.batch_id for r in store.contents().select("batch_id").distinct().collect()} == {None, "2"}
    assert not store.apply("1", spark.createDataFrame(parts["1"], ROLLUP_SCHEMA))
    assert found(store.contents().where("batch_id is null")) == merged(parts["base"], parts["1"], parts["3"], zero=False)
    with pytest.raises(ValueError, match="folded"):
        store.withdraw("1")
    store.withdraw("2")
    assert found(store.read()) == merged(parts["base"], parts["1"], parts["3"])


def test_rebuilt_days_outrank_earlier_loads_but_not_later_ones(spark, store, parts):
    days = [None, local_day((DAYS[2],))]
    outside = [r for part in parts.values() for r in part if local_day(r) not in days]
    fresh = rollup(6, DAYS)
    chosen = [r for r in fresh if local_day(r) in days]
    store.replace_days(days, spark.createDataFrame(fresh, ROLLUP_SCHEMA))
    assert found(store.read()) == merged(outside, chosen)
    more = rollup(7, DAYS)
    store.apply("4", spark.createDataFrame(more, ROLLUP_SCHEMA))
    assert found(store.read()) == merged(outside, chosen, more)
    store.replace_days([local_day((DAYS[1],))], spark.createDataFrame([], ROLLUP_SCHEMA))
    assert found(store.read()) == {r for r in merged(outside, chosen, more) if local_day(r) != local_day((DAYS[1],))}


@pytest.mark.parametrize("change", ["apply", "withdraw", "fold", "replace_days", "standardize_terms"])
def test_a_change_that_stops_before_its_snapshot_leaves_the_table(spark, store, parts, change, monkeypatch):
    rows = spark.createDataFrame(rollup(8, DAYS), ROLLUP_SCHEMA).withColumn("search_term", F.lit("hoà"))
    store.apply("4", rows)
    store.fold(["4"])
    before, kept = found(store.read()), found(store.contents().where("batch_id is null"))
    steps = {"apply": ("5", rows), "withdraw": ("2",), "fold": (["1"],), "replace_days": ([None], rows), "standardize_terms": ()}

    def stopped(state):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(store.snapshots, "add", stopped)
        with pytest.raises(OSError):
            getattr(store, change)(*steps[change])
    assert found(store.read()) == before and found(store.contents().where("batch_id is null")) == kept
    getattr(store, change)(*steps[change])
    assert (found(store.read()), found(store.contents().where("batch_id is null"))) != (before, kept)


def test_untouched_days_keep_their_files(spark, store):
    state = store.snapshots.latest()["serving"]
    files = {f: os.path.getmtime(f) for f in (uri.removeprefix("file://") for uri in store.read().inputFiles())}
    store.apply("4", spark.createDataFrame(rollup(9, DAYS[4:]), ROLLUP_SCHEMA))
    after = store.snapshots.latest()["serving"]
    assert {day for day in state if state[day] != after[day]} == {"2024-08-31"}
    assert all(os.path.getmtime(f) == t for f, t in files.items())


def test_thousands_of_batches_can_be_imported_withdrawn_and_folded(spark, scratch_dir):
    n, key = 3000, (DAYS[1], "t1", "p", "phở", "b", 1, "ios")
    spark.createDataFrame([(*key, 3, 1)], ROLLUP_SCHEMA).write.parquet(f"{scratch_dir}/existing")
    store = ServingStore(spark, f"{scratch_dir}/table")
    store.take_over(f"{scratch_dir}/existing")
    one = spark.createDataFrame([(*key, 9, 2), (None, *key[1:], 9, 1)], ROLLUP_SCHEMA)
    ids = spark.range(n).select(F.col("id").alias("batch_id"))
    store.import_batches(one.crossJoin(ids), ids)
    assert store.withdraw("7")
    assert found(store.read()) == {(*key, 9, 2 * n - 1), (None, *key[1:], 9, n - 1)}
    assert len(store.fold(str(i) for i in range(n - 1))) == n - 2
    assert {r.batch_id: r["count"] for r in store.contents().groupBy("batch_id").count().collect()} == {None: 2, str(n - 1): 2}


def test_a_second_writer_is_refused(spark, store):
    other = ServingStore(spark, store.path)
    state = other.snapshots.latest()
    store.withdraw("1")
    with pytest.raises(RuntimeError, match="another writer"):
        other.snapshots.add(state)
