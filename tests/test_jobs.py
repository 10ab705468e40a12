"""Scheduled jobs are idempotent: a second run on the same inputs stores the same rows and appends nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cardlake.context import shared_folder
from cardlake.operators import incremental, lifecycle, warehouse
from cardlake.plans import jobs, queries
from cardlake.sources import ParquetSource, schemas
from cardlake.sources.store import write_monthly
from cardlake.sources.tables import read_table

from .conftest import data_dir

NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _rows(df, drop=("loaded_at",)):
    return sorted(map(tuple, df.drop(*drop).collect()))


def _warehouse(spark, root, *seed):
    wh = jobs.Warehouse(tempfile.mkdtemp(prefix="cardlake-wh-"))
    for table, name in seed:
        wh.replace(table, read_table(spark, root, name))
    return wh


def test_snapshot_refresh_twice(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root, ("raw_transaction", "dwh_raw_transaction"), ("ctl_load_ledger", "load_ledger"))
    first = _rows(jobs.snapshot_refresh(spark, ParquetSource(root), wh, NOW))
    ledger = spark.read.parquet(wh.path("ctl_load_ledger")).count()
    raw = spark.read.parquet(wh.path("raw_transaction")).count()
    second = _rows(jobs.snapshot_refresh(spark, ParquetSource(root), wh, NOW + dt.timedelta(minutes=15)))
    assert first == second
    assert spark.read.parquet(wh.path("ctl_load_ledger")).count() == ledger
    assert spark.read.parquet(wh.path("raw_transaction")).count() == raw
    cursor = incremental.cursor_of(spark.read.parquet(wh.path("ctl_load_ledger")), jobs.SNAPSHOT_PROCESS,
                                   "transaction")
    assert cursor == read_table(spark, root, "bank_transaction").agg(F.max("txn_id")).first()[0]


def test_incremental_refresh_twice(spark):
    root = data_dir("odd")
    wh = _warehouse(spark, root, ("raw_card", "dwh_raw_card"), ("raw_transaction", "dwh_raw_transaction"))
    messages = read_table(spark, root, "cdc_messages")
    first = _rows(jobs.incremental_refresh(spark, ParquetSource(root), messages, wh, NOW), drop=())
    raw_cards = _rows(spark.read.parquet(wh.path("raw_card")))
    second = _rows(jobs.incremental_refresh(spark, ParquetSource(root), messages, wh, NOW), drop=())
    assert first == second and first
    assert _rows(spark.read.parquet(wh.path("raw_card"))) == raw_cards


def test_cdc_refresh_twice(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root)
    messages = read_table(spark, root, "cdc_messages")
    first = _rows(jobs.cdc_refresh(spark, messages, ParquetSource(root), wh, NOW))
    second = _rows(jobs.cdc_refresh(spark, messages, ParquetSource(root), wh, NOW + dt.timedelta(minutes=10)))
    assert first == second
    stored = spark.read.parquet(wh.path("raw_transaction_cdc"))
    assert stored.count() == stored.select("txn_id").distinct().count()


def test_merges_change_nothing_the_second_time(spark):
    root = data_dir("odd")
    stg = jobs.warehouse.conform_source(
        read_table(spark, root, "bank_card", schemas.CARD), NOW)
    target = read_table(spark, root, "dwh_raw_card")
    shared_folder(spark)
    once = incremental.merge_changed(stg, target, "card_id", NOW).checkpoint()
    twice = incremental.merge_changed(stg, once, "card_id", NOW)
    assert _rows(once, drop=()) == _rows(twice, drop=())


def test_cascade_twice_changes_only_timestamps(spark):
    root = data_dir("odd")
    account, card, customer = (read_table(spark, root, n) for n in ("bank_account", "bank_card", "bank_customer"))
    acc1, card1 = lifecycle.close_accounts_cascade(account, card, customer, NOW)
    acc2, card2 = lifecycle.close_accounts_cascade(acc1, card1, customer, NOW + dt.timedelta(hours=1))
    stamps = ("closed_at", "updated_at")
    assert _rows(acc1, stamps) == _rows(acc2, stamps) and _rows(card1, stamps) == _rows(card2, stamps)


def test_command_line_runs_a_job(spark):
    from cardlake.__main__ import main

    root = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="cardlake-cli-")
    code = main(["cdc", "--source", root, "--messages", f"{root}/cdc_messages.parquet", "--warehouse", wh,
                 "--now", "2026-11-02T00:00:00+00:00"])
    assert code == 0
    assert spark.read.parquet(f"{wh}/fact_atm_transaction_cdc").count() == spark.read.parquet(
        f"{wh}/raw_transaction_cdc").count()


def test_incremental_card_versions_equal_a_full_rebuild(spark):
    from cardlake.operators import cdc

    root = data_dir("odd")
    messages = read_table(spark, root, "cdc_messages")
    wh = jobs.Warehouse(tempfile.mkdtemp(prefix="cardlake-scd2-"))

    def log(msgs, now):
        return cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(msgs, now)), now)

    cut = dt.datetime(2026, 10, 10, tzinfo=dt.timezone.utc)
    first = jobs.refresh_card_versions(spark, log(messages.where(F.col("msg_ts") < F.lit(cut)), cut), wh, cut)
    assert first.count() > 0
    second = jobs.refresh_card_versions(spark, log(messages, NOW), wh, NOW)
    full = jobs.versions_from_card_log(log(messages, NOW), NOW)
    assert _rows(second) == _rows(full)
    again = jobs.refresh_card_versions(spark, log(messages, NOW), wh, NOW)
    assert _rows(again, drop=()) == _rows(second, drop=())


def test_cdc_refresh_from_landed_logs_equals_the_message_job(spark):
    from cardlake.operators import cdc

    root = data_dir("sf0.001")
    messages = read_table(spark, root, "cdc_messages")
    routed = cdc.cdc_route(cdc.cdc_unwrap(messages, NOW))
    txn_log, card_log = cdc.cdc_transaction_log(routed, NOW), cdc.cdc_card_log(routed, NOW)
    from_logs = jobs.cdc_refresh_from_logs(spark, txn_log, card_log, ParquetSource(root),
                                           jobs.Warehouse(tempfile.mkdtemp(prefix="cardlake-logs-")), NOW)
    from_messages = jobs.cdc_refresh(spark, messages, ParquetSource(root),
                                     jobs.Warehouse(tempfile.mkdtemp(prefix="cardlake-msgs-")), NOW)
    assert _rows(from_logs) == _rows(from_messages)


def test_a_repeated_card_is_its_last_updated_row(spark):
    rows = [(1, "old", 1, 3), (1, "new", 2, 1), (2, "only", 1, 1)]
    cards = spark.createDataFrame(rows, "card_id long, status string, updated_at long, loaded_at long")
    assert {r.card_id: r.status for r in warehouse.latest_per_key(cards, "card_id").collect()} == {1: "new", 2: "only"}


def test_jobs_over_landed_logs_load_each_transaction_once(spark):
    fact = queries.cdc_refresh_from_logs(spark, data_dir("sf0.001"))
    assert fact.count() == fact.select("txn_id").distinct().count() > 0


def test_a_fact_without_transactions_is_stored_by_month(spark, tmp_path):
    empty = queries.fact_atm_transaction(spark, data_dir("sf0.001")).where("false")
    assert write_monthly(empty, str(tmp_path / "fact")).count() == 0
