"""Continuous alerts equal a brute-force search, in any order, with repeats, late arrivals and restarts.

The transactions are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cardlake.streaming import alerts
from cardlake.streaming.alerts import AT_TERMINAL, BIG, OWN, PROBE, RAPID, SMALL, SUCCESSFUL, Thresholds, add_withdrawals, alert_stream, fraud_alerts_of

SCHEMA = "txn_id long, card_id long, terminal_id long, txn_ts timestamp, amount int, txn_type string, status string"
T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def brute_force(rows, rules=Thresholds()):
    """Every withdrawal against all of its card's."""
    found = set()
    events = [r for r in rows if r[1] is not None and r[3] is not None and r[5] == "CASH_OUT"]
    for txn_id, card, _, ts, _, _, status in events:
        def window(seconds):
            return [r for r in events if r[1] == card and ts - dt.timedelta(seconds=seconds) <= r[3] <= ts]
        good = [r for r in window(rules.rapid_win_sec) if r[6] == "approved"]
        if status == "approved" and len({r[0] for r in good}) >= 4 and len({r[2] for r in good} - {None}) >= 3:
            found.add(("rapid_withdrawals", card, txn_id, ts))
        near = window(rules.probe_win_sec)
        if len({r[0] for r in near if r[4] <= 10}) >= 3 and any(r[4] >= 5000 and r[6] == "approved" for r in near):
            found.add(("amount_probe", card, txn_id, ts))
    return found


def transactions(seed, n, span):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, 1, 2, 3, 4]), T0 + dt.timedelta(seconds=60 * rng.randrange(span)),
             rng.choice([5, 10, 20, 5000]), rng.choice(["CASH_OUT"] * 5 + ["deposit"]), rng.choice(["approved", "approved", "declined", None])) for _ in range(n)]
    return rows + rng.sample(rows, n // 5)


def test_each_alert_comes_once_whatever_the_batches():
    rules = Thresholds()
    for seed in range(30):
        rows = [r for r in transactions(seed, 60, 90) if r[1] == 1 and r[5] == "CASH_OUT"]
        packed = np.array([(int(r[3].timestamp()), r[0], r[2] or 0, OWN + AT_TERMINAL * (r[2] is not None) + SUCCESSFUL * (r[6] == "approved")
                            + SMALL * (r[4] <= 10) + BIG * (r[4] >= 5000 and r[6] == "approved")) for r in rows], dtype=alerts.WITHDRAWAL)
        known, told = packed[:0], []
        for batch in np.array_split(packed, 1 + seed % 9):
            known, new = add_withdrawals(known, batch, rules)
            told += [(alerts.FRAUD_TYPES[k], 1, txn_id, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for k, t, txn_id in new.tolist()]
        assert len(told) == len(set(told))
        assert set(told) == brute_force(rows)
    assert alerts.FRAUD_TYPES.keys() == {RAPID, PROBE}


def test_many_cards_share_a_state(spark):
    """A batch with a withdrawal of each of 3,000 cards updates a state per group of cards, not per card."""
    burst = [(4 * card + k, card, k, T0 + dt.timedelta(seconds=k), 100, "CASH_OUT", "approved") for card in range(3000) for k in range(4)]
    work = tempfile.mkdtemp(prefix="cardlake-alerts-")
    spark.createDataFrame(burst, SCHEMA).write.parquet(f"{work}/in")
    query = (fraud_alerts_of(spark.readStream.schema(SCHEMA).parquet(f"{work}/in"), card_groups=8).writeStream.format("parquet").option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert {r["card_id"] for r in spark.read.parquet(f"{work}/out").collect()} == set(range(3000))
    # The end of a stretch may also be kept with the next one.
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) <= 16


def test_stream_with_late_and_repeated_transactions_and_a_restart(spark):
    rows = transactions(7, 400, 700)
    work = tempfile.mkdtemp(prefix="cardlake-alerts-")

    def consume(part):
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(f"{work}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{work}/in")
        (fraud_alerts_of(stream, stretch_seconds=3600).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start().awaitTermination())

    consume(rows[200:])
    consume(rows[:200])
    got = [(r[0], r[1], r[2], r[3].astimezone(dt.timezone.utc)) for r in spark.read.parquet(f"{work}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_messages_become_alerts(spark):
    work = tempfile.mkdtemp(prefix="cardlake-alerts-")
    value = F.to_json(F.struct(F.lit("c").alias("op"), F.struct(
        F.col("id").alias("txn_id"), F.lit(9).alias("card_id"), F.col("id").alias("terminal_id"), F.concat(F.lit("2026-10-01T10:0"), F.col("id"), F.lit(":00Z")).alias("txn_ts"),
        F.lit(100).alias("amount"), F.lit("atm_withdrawal").alias("txn_type"), F.lit("approved").alias("status")).alias("after")))
    spark.range(5).select(F.lit("bank.transaction").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), value.alias("value")).write.parquet(f"{work}/in")
    stream = spark.readStream.schema("topic string, partition int, offset long, value string").parquet(f"{work}/in")
    alert_stream(stream, f"{work}/out", f"{work}/state").awaitTermination()
    assert sorted(r["txn_id"] for r in spark.read.parquet(f"{work}/out").collect()) == [3, 4]
