"""Alerts and counts kept up to date run by run, and the repair of the raw cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators import cdc, incremental, warehouse
from cardlake.plans import jobs, queries, upkeep
from cardlake.sources import ParquetSource
from cardlake.sources.tables import read_table, snapshot_extract

from .conftest import data_dir

NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_repeated_run_stores_the_same_and_one_without_news_changes_nothing(spark, tmp_path):
    root, wh = data_dir("sf0.001"), jobs.Warehouse(str(tmp_path))
    dims = {e: snapshot_extract(spark, ParquetSource(root), e) for e in jobs.ENTITIES}
    transactions = warehouse.conform_source(snapshot_extract(spark, ParquetSource(root), "transaction"), NOW)
    log = wh.replace("log", cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(read_table(spark, root, "cdc_messages"), NOW)), NOW))

    first = _rows(upkeep.update_fraud_mart(spark, transactions, log, dims, wh, NOW, 1))
    alerts = _rows(spark.read.parquet(wh.path("cdm_fraud_card")))
    assert first

    # As after a failure before the new rows were loaded.
    wh.replace("raw_transaction", spark.createDataFrame([], spark.read.parquet(wh.path("raw_transaction")).schema))
    assert _rows(upkeep.update_fraud_mart(spark, transactions, log, dims, wh, NOW, 1)) == first
    assert _rows(spark.read.parquet(wh.path("cdm_fraud_card"))) == alerts
    assert _rows(upkeep.update_fraud_mart(spark, transactions, log, dims, wh, NOW, 2)) == first


def test_each_message_is_decoded_once_over_successive_loads(spark, monkeypatch):
    decoded, logs, unwrap = [], [], cdc.cdc_unwrap
    monkeypatch.setattr(cdc, "cdc_unwrap", lambda messages, now: decoded.append(messages.count()) or unwrap(messages, now))
    monkeypatch.setattr(upkeep, "update_fraud_mart", lambda spark, known, log, *_: logs.append(_rows(log)))
    root = data_dir("sf0.001")
    queries.fraud_mart_incremental(spark, root)
    messages = read_table(spark, root, "cdc_messages")
    assert len(decoded) == 3 and sum(decoded) == messages.count()
    assert logs[-1] == _rows(cdc.cdc_card_log(cdc.cdc_route(unwrap(messages, queries.AS_OF)), queries.AS_OF))
    assert len(logs[0]) < len(logs[1]) < len(logs[2])


def test_a_second_audit_of_repaired_cards_finds_nothing(spark, tmp_path):
    root, wh = data_dir("odd"), jobs.Warehouse(str(tmp_path))
    source = warehouse.conform_source(read_table(spark, root, "bank_card"), NOW)
    raw = read_table(spark, root, "dwh_raw_card")
    lacking = source.agg(F.min("card_id")).first()[0]
    wh.merge("raw_card", raw.where(F.col("card_id") != lacking), "card_id")
    # The warehouse stores no versions yet: every source card is missing there.
    versions = source.select("*", F.col("created_at").alias("valid_from"), F.col("created_at").alias("valid_to")).where("false")
    findings = jobs.reconcile_cards(source, versions, wh, NOW)
    assert findings.where(f"copy = 'raw' and card_id = {lacking} and issue = 'missing'").count() == 1
    repaired = spark.read.parquet(wh.path("raw_card"))
    assert incremental.compare_copy(source, repaired, "card_id", jobs.CARD_AUDIT_COLUMNS).count() == 0
