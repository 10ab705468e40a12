"""Hand-made boundary cases for the three fraud detectors.

Every event is a withdrawal at ``T0 + seconds``; ``txn_id`` is card * 100 +
position. Each case is run with the default time buckets and with buckets as
narrow as the window, so windows that cross a bucket boundary are exercised.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.operators import fraud, temporal
from cardlake.plans import jobs

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
FACT_SCHEMA = ("txn_id long, txn_ts timestamp, amount double, currency_code string, card_id long, "
               "card_number string, account_id long, account_number string, customer_id long, "
               "customer_city string, terminal_id long, terminal_city string, txn_type string, status string, "
               "loaded_at timestamp")

# card -> events as (seconds, terminal, amount, status); A approved, D declined.
CASES = {
    1: [(0, 1, 100, "A"), (400, 2, 100, "A"), (800, 3, 100, "A"), (1200, 1, 100, "A")],
    2: [(0, 1, 100, "A"), (400, 2, 100, "A"), (800, 3, 100, "A"), (1201, 1, 100, "A")],
    3: [(0, 1, 100, "A"), (60, 2, 100, "A"), (120, 1, 100, "A"), (180, 2, 100, "A")],
    4: [(0, 1, 100, "A"), (60, 2, 100, "A"), (120, 3, 100, "A"), (180, 4, 100, "D")],
    5: [(0, 1, 100, "A"), (0, 2, 100, "A"), (0, 3, 100, "A"), (0, 4, 100, "A"),
        (86400, 1, 100, "A"), (86401, 2, 100, "A"), (86402, 3, 100, "A"), (86403, 4, 100, "A")],
    6: [(0, 1, 10, "D"), (60, 1, 5, "D"), (120, 1, 1, "D"), (600, 1, 5000, "A")],
    7: [(0, 1, 100, "D"), (10, 1, 6000, "A"), (20, 1, 1, "D"), (30, 1, 1, "D"), (40, 1, 1, "D")],
    8: [(0, 1, 10.01, "D"), (60, 1, 5, "D"), (120, 1, 1, "D"), (180, 1, 5000, "A")],
    9: [(0, 1, 1, "D"), (60, 1, 1, "D"), (120, 1, 1, "D"), (180, 1, 5000, "D")],
    10: [(0, 1, 40000, "D"), (60, 1, 35000, "D"), (120, 1, 30000, "A")],
    11: [(99, 1, 100, "D"), (100, 1, 100, "D"), (400, 1, 100, "D"), (700, 1, 100, "D")],
    12: [(100, 1, 100, "D"), (200, 1, 100, "D"), (300, 1, 100, "D")],
    13: [(100, 1, 100, "D"), (200, 1, 100, "A"), (300, 1, 100, "D")],
    14: [(100, 1, 100, "D"), (200, 1, 100, "D"), (300, 1, 100, "D")],
}
# Card changes as (card, seconds, status): card 11 blocked from 100; card 12 blocked from 100
# and active again from 300; card 13 blocked from 100; card 14 has no history.
CHANGES = [(11, 100, "blocked"), (12, 100, "blocked"), (12, 300, "active"), (13, 100, "blocked")]

EXPECTED = {
    "rapid_withdrawals": {1: 101, 5: 501},
    "amount_probe": {6: 601, 7: 701},
    "blocked_card_attempts": {11: 1102},
}


def _at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    for card, events in CASES.items():
        for i, (sec, terminal, amount, status) in enumerate(events, start=1):
            rows.append((card * 100 + i, _at(sec), float(amount), "RUB", card, f"card-{card}", card, f"acct-{card}",
                         card, "City", terminal, "City", "atm_withdrawal",
                         "approved" if status == "A" else "declined", NOW))
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture(scope="module")
def versions(spark):
    changes = spark.createDataFrame(
        [(card, _at(sec), 0, i, status, 0) for i, (card, sec, status) in enumerate(CHANGES)],
        "card_id long, src_ts timestamp, kafka_partition int, kafka_offset long, status string, is_deleted int")
    return temporal.scd2(changes, "card_id", "src_ts", ("kafka_partition", "kafka_offset"), NOW)


def _hits(df):
    return {r["card_id"]: r["fraud_txn_id"] for r in df.collect()}


@pytest.mark.parametrize("split", [None, 1200])
def test_rapid_withdrawals(fact, split):
    assert _hits(fraud.fraud_rapid_withdrawals(fact, NOW, split_seconds=split)) == EXPECTED["rapid_withdrawals"]


@pytest.mark.parametrize("split", [None, 600])
def test_amount_probe(fact, split):
    assert _hits(fraud.fraud_amount_probe(fact, NOW, split_seconds=split)) == EXPECTED["amount_probe"]


@pytest.mark.parametrize("split", [None, 600])
def test_blocked_card_attempts(fact, versions, split):
    with_state = jobs.card_state_at_txn(fact, versions)
    got = fraud.fraud_blocked_card_attempts(with_state, NOW, split_seconds=split)
    assert _hits(got) == EXPECTED["blocked_card_attempts"]
    assert [r["card_status_at_txn"] for r in got.collect()] == ["blocked"]


def test_literal_success_status_finds_nothing(fact):
    """With only 'SUCCESS' counting as success, as the statuses never say, no burst is found."""
    assert _hits(fraud.fraud_rapid_withdrawals(fact, NOW, success_statuses=("SUCCESS",))) == {}


def test_card_status_before_first_version_is_unknown(fact, versions):
    state = {r["txn_id"]: r["card_status_at_txn"] for r in jobs.card_state_at_txn(fact, versions).collect()}
    assert state[1101] == "UNKNOWN" and state[1102] == "blocked"
    assert state[1201] == "blocked" and state[1203] == "active"
    assert all(state[1400 + i] == "UNKNOWN" for i in (1, 2, 3))


def test_alert_columns_and_mart(fact, versions):
    rapid = fraud.fraud_rapid_withdrawals(fact, NOW)
    probe = fraud.fraud_amount_probe(fact, NOW)
    blocked = fraud.fraud_blocked_card_attempts(jobs.card_state_at_txn(fact, versions), NOW)
    assert rapid.columns == list(fraud.ALERT_COLUMNS)
    assert blocked.columns == list(fraud.MART_ALERT_COLUMNS)
    mart = fraud.fraud_daily(rapid, probe, blocked).collect()
    assert sum(r["fraud_cnt"] for r in mart) == 5
    assert [(r["fraud_dt"], r["fraud_type"]) for r in mart] == sorted((r["fraud_dt"], r["fraud_type"]) for r in mart)
    first = rapid.where(F.col("card_id") == 5).first()
    assert first["fraud_dt"] == dt.date(2026, 10, 1) and first["loaded_at"] == NOW.replace(tzinfo=None)


@pytest.mark.parametrize("split", [None, 1200])
def test_one_pass_equals_the_three_detectors(fact, versions, split):
    state = jobs.card_state_at_txn(fact, versions)
    combined = fraud.fraud_alerts(state, NOW, split_seconds=split)
    separate = fraud.all_alerts(fraud.fraud_rapid_withdrawals(fact, NOW), fraud.fraud_amount_probe(fact, NOW),
                                fraud.fraud_blocked_card_attempts(state, NOW))
    assert combined.columns == separate.columns
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, separate.collect()))


def test_a_null_status_counts_as_unsuccessful(spark, versions):
    rows = [(1100 + i, T0 + dt.timedelta(seconds=100 * i), 100.0, "RUB", 11, "card-11", 11, "a", 11, "C", 1, "C",
             "atm_withdrawal", None, NOW) for i in range(1, 5)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = fraud.fraud_blocked_card_attempts(jobs.card_state_at_txn(fact, versions), NOW).collect()
    assert [r["fraud_txn_id"] for r in got] == [1101]
    assert _hits(fraud.fraud_rapid_withdrawals(fact, NOW)) == {}


def test_alert_dates_are_utc_in_any_session_time_zone(spark):
    late = dt.datetime(2026, 10, 1, 20, 0, tzinfo=dt.timezone.utc)
    rows = [(900 + i, late + dt.timedelta(seconds=60 * i), 100.0, "RUB", 9, "card-9", 9, "a", 9, "C", i, "C",
             "atm_withdrawal", "approved", NOW) for i in range(1, 5)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        fact = spark.createDataFrame(rows, FACT_SCHEMA)
        got = fraud.fraud_rapid_withdrawals(fact, NOW).select("fraud_dt", F.unix_seconds("fraud_ts").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got["fraud_dt"] == dt.date(2026, 10, 1)
    assert got["s"] == int((late + dt.timedelta(seconds=60)).timestamp())
