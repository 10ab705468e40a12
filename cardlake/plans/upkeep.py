"""Keep the fraud alerts and the daily mart current at the cost of what changed.

A full rebuild judges every card in every run. Here a run judges only the cards
with new transactions or new changes, each over its whole history, so that a late
transaction or a late card change can add, move or withdraw an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fraud, incremental, warehouse
from ..sources import schemas
from . import jobs
from .jobs import Warehouse


def update_fraud_mart(spark: SparkSession, transactions: DataFrame, card_log: DataFrame, dims: dict[str, DataFrame],
                      wh: Warehouse, now: dt.datetime, run: int) -> DataFrame:
    """One run over staged ``transactions`` and the landed ``card_log``; returns the count corrections of all runs.

    New are transactions with ids above the highest loaded one, and log positions
    without a card version. ``run`` numbers the runs upwards. Each of its corrections
    is a day and fraud type whose count it changed.

    The new rows are loaded last. A run that fails before that finds them again when it is
    repeated under its number, and then stores the same alerts and corrections.
    """
    loaded = wh.read(spark, "raw_transaction", schemas.RAW_TRANSACTION)
    above = incremental.highest(loaded, "txn_id") or 0
    new = wh.replace("stg_new_transaction",
                     warehouse.raw_snapshot(transactions.where(F.col("txn_id") > above), now).select(*loaded.columns))

    position = ["kafka_partition", "kafka_offset"]
    versions = wh.read(spark, "dim_card_scd2", jobs.versions_from_card_log(card_log, now).schema)
    changed = wh.replace("stg_changed_card",
                         card_log.join(versions.select(*position), position, "left_anti").select("card_id").distinct())
    recomputed = wh.replace("stg_card_version",
                            jobs.versions_from_card_log(card_log.join(changed, "card_id", "left_semi"), now))

    judged = wh.replace("stg_judged_card",
                        new.select("card_id").unionByName(changed).where(F.col("card_id").isNotNull()).distinct())
    if not judged.isEmpty():
        history = loaded.unionByName(new).join(judged, "card_id", "left_semi").dropDuplicates(["txn_id"])
        in_force = incremental.upsert_by_key(versions, recomputed, "card_id").join(judged, "card_id", "left_semi")
        # Stored, because looking up the card's state reads them twice.
        events = wh.replace("stg_judged_withdrawal", fraud.card_withdrawals(warehouse.fact_atm_transaction(
            history, dims["card"], dims["account"], dims["customer"], dims["terminal"], now)))
        _replace_alerts(wh, judged, fraud.fraud_alerts(jobs.card_state_at_txn(events, in_force), now))
    corrections = _correct_counts(spark, wh, run)

    wh.merge("dim_card_scd2", recomputed, "card_id")
    new.write.mode("append").parquet(wh.path("raw_transaction"))
    return corrections


def _replace_alerts(wh: Warehouse, judged: DataFrame, alerts: DataFrame) -> None:
    """Put the judged cards' alerts in place of their earlier ones, and cut the three detectors' tables anew.

    The alerts are kept as one row per card, with an empty list for a card without any. So a
    withdrawn alert is a merge like any other, which writes only key ranges with judged cards.
    """
    found = alerts.groupBy("card_id").agg(F.collect_list(F.struct(*[c for c in alerts.columns if c != "card_id"])).alias("alerts"))
    rows = judged.join(found, "card_id", "left").withColumn("alerts", F.coalesce("alerts", F.array().cast(found.schema["alerts"].dataType)))
    by_card = wh.merge("cdm_fraud_card", wh.replace("stg_fraud_card", rows), "card_id")
    jobs.store_alert_tables(by_card.select("card_id", F.inline("alerts")), wh)


def _correct_counts(spark: SparkSession, wh: Warehouse, run: int) -> DataFrame:
    """Bring the daily mart in line with the stored alerts; records and returns what each run changed."""
    key, path = ["fraud_dt", "fraud_type"], wh.path("dm_fraud_correction")
    earlier = wh.read(spark, "dm_fraud_correction", schemas.FRAUD_CORRECTION).where(F.col("run") < run)
    before = earlier.groupBy(*key).agg(F.max_by("cnt_after", "run").alias("cnt_before"))
    tables = [wh.read(spark, table, schemas.DAILY_ALERT) for table in jobs.ALERT_TABLES.values()]
    after = wh.replace("dm_fraud_daily", fraud.fraud_daily(*tables)).withColumnRenamed("fraud_cnt", "cnt_after")
    changes = before.join(after, key, "full_outer").na.fill(0).where("cnt_before != cnt_after").withColumn("run", F.lit(run))
    (changes.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))
    return wh.read(spark, "dm_fraud_correction", schemas.FRAUD_CORRECTION)
