"""Time-bucketed operators equal a brute-force search on random, tie-heavy data.

One key is made hot (most of the rows), and buckets are as narrow as the
window, so nearly every window crosses a bucket boundary.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardlake.operators import temporal

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _events(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        sec = rnd.randint(0, 3 * 3600) if rnd.random() < 0.9 else rnd.choice([0, 600, 1200, 3600])
        terminal = rnd.choice([None, 1, 2, 3, 4])
        rows.append((i, key, T0 + dt.timedelta(seconds=sec, microseconds=rnd.choice([0, 500000])), terminal))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split,win", [(None, 300), (300, 300), (450, 300), (None, 2000)])
def test_forward_counts_match_brute_force(spark, seed, split, win):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, terminal long")
    counts = {"n": temporal.InWindow(win), "nt": temporal.InWindow(win, distinct=F.col("terminal")),
              "half": temporal.InWindow(win // 2, F.col("terminal") > 2), "half_nt": temporal.InWindow(win // 2, F.col("id") % 2 == 0, F.col("terminal"))}
    found = temporal.forward_counts(df, "k", "ts", counts, split)
    assert found.columns == [*df.columns, *counts]
    got = {r["id"]: (r["n"], r["nt"], r["half"], r["half_nt"]) for r in found.collect()}
    expected = {}
    for i, k, ts, _ in rows:
        t = int(ts.timestamp())
        inside = [r for r in rows if r[1] == k and t <= int(r[2].timestamp()) <= t + win]
        near = [r for r in inside if int(r[2].timestamp()) <= t + win // 2 and r[3] is not None]
        expected[i] = (len(inside), len({r[3] for r in inside if r[3] is not None}), sum(r[3] > 2 for r in near), len({r[3] for r in near if r[0] % 2 == 0}))
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_first_hit_is_earliest_qualifying_row(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, terminal long")
    got = {r["k"]: r["id"] for r in temporal.first_hit(df, "k", ("ts", "id"), F.col("terminal") == 2, ()).collect()}
    expected = {}
    for i, k, ts, terminal in sorted(rows, key=lambda r: (r[2], r[0])):
        if terminal == 2 and k not in expected:
            expected[k] = i
    assert got == expected


def _changes(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for off in range(n):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 5)
        ms = rnd.choice([0, 0, rnd.randint(0, 10 * 3600 * 1000)])
        rows.append((key, T0 + dt.timedelta(milliseconds=ms), rnd.randint(0, 1), off, rnd.choice(["active", "blocked"])))
    return rows


@pytest.mark.parametrize("seed", [6, 7])
@pytest.mark.parametrize("split", [60, 3600])
def test_scd2_and_as_of_match_brute_force(spark, seed, split):
    changes = _changes(seed)
    cdf = spark.createDataFrame(changes, "card_id long, src_ts timestamp, p int, o long, status string")
    versions = temporal.scd2(cdf, "card_id", "src_ts", ("p", "o"), NOW, split_seconds=split)
    got = {(r["p"], r["o"]): (r["valid_from"], r["valid_to"], r["is_current"]) for r in versions.collect()}
    # Brute force: sort each key's changes and pair each with its successor.
    open_end = dt.datetime(2999, 12, 31)
    expected = {}
    for key in {c[0] for c in changes}:
        mine = sorted((c for c in changes if c[0] == key), key=lambda c: (c[1], c[2], c[3]))
        for a, b in zip(mine, mine[1:] + [None]):
            start = a[1].replace(tzinfo=None)
            expected[(a[2], a[3])] = (start, b[1].replace(tzinfo=None) if b else open_end, 0 if b else 1)
    assert got == expected
    # Laws: one current version per key, and versions tile without overlap.
    assert sum(v[2] for v in got.values()) == len({c[0] for c in changes})

    rnd = random.Random(seed)
    events = [(i, rnd.randint(1, 6), T0 + dt.timedelta(seconds=rnd.randint(-600, 11 * 3600))) for i in range(300)]
    edf = spark.createDataFrame(events, "id long, card_id long, ts timestamp")
    vcols = versions.select("card_id", "valid_from", "valid_to", "p", "o", F.col("status").alias("st"))
    joined = temporal.point_in_time(edf, vcols, "card_id", "ts", ["st"], tiebreak=("p", "o"), split_seconds=split)
    got_pit = {r["id"]: r["st"] for r in joined.collect()}
    vrows = vcols.collect()
    expected_pit = {}
    for i, key, ts in events:
        t = ts.replace(tzinfo=None)
        match = [v for v in vrows if v["card_id"] == key and v["valid_from"] <= t < v["valid_to"]]
        assert len(match) <= 1
        expected_pit[i] = match[0]["st"] if match else None
    assert got_pit == expected_pit
    assert joined.count() == len(events)


def test_a_hot_key_is_spread_even_when_dealt_out_by_key(spark):
    """Rows that come from a join on the key are all in one task; their windows are not."""
    df = spark.range(5000).select("id", F.lit(1).alias("k"), F.timestamp_seconds(7 * F.col("id")).alias("ts")).repartition(8, "k")
    windows = temporal.forward_counts(df, "k", "ts", {"n": temporal.InWindow(600)}, 600)
    assert windows.select(F.spark_partition_id()).distinct().count() > 1


def test_a_hot_key_is_spread_over_many_tasks(spark):
    """One key with all rows over ten hours lands in several tasks, not one."""
    rows = [(i, 1, T0 + dt.timedelta(seconds=7 * i), i % 5) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, terminal long")
    windows = temporal.forward_counts(df, "k", "ts", {"n": temporal.InWindow(600)}, 600)
    assert windows.select(F.spark_partition_id()).distinct().count() > 1
    changes = df.select(F.col("k").alias("card_id"), F.col("ts").alias("src_ts"), F.lit(0).alias("p"),
                        F.col("id").alias("o"), F.lit("active").alias("status"))
    versions = temporal.scd2(changes, "card_id", "src_ts", ("p", "o"), NOW, split_seconds=600)
    local = versions.select("card_id", "valid_from", F.spark_partition_id().alias("task"))
    assert local.select("task").distinct().count() > 1
    assert versions.where(F.col("is_current") == 1).count() == 1
    keyed = versions.select(F.col("card_id").alias("k"), "valid_from", "valid_to", "p", "o", "status")
    joined = temporal.point_in_time(df, keyed, "k", "ts", ["status"], tiebreak=("p", "o"), split_seconds=600)
    assert joined.select(F.spark_partition_id()).distinct().count() > 1
    assert joined.where(F.col("status").isNull()).count() == 0
