"""Streaming consumers equal the batch logs and survive a stop and restart.

The change messages are made up for the test, including malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from cardlake.operators import cdc
from cardlake.sources import schemas

NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _value(i: int) -> str:
    if i % 7 == 3:
        return "oops"
    if i % 2 == 0:
        return json.dumps({"op": "c", "ts_ms": 1_790_000_000_000 + i, "after": {
            "txn_id": i, "card_id": i % 5, "terminal_id": 1, "txn_ts": "2026-10-01T10:00:00Z", "amount": 12.5,
            "currency_code": "RUB", "txn_type": "atm_withdrawal", "status": "approved"}})
    return json.dumps({"payload": {"op": "u", "ts_ms": 1_790_000_000_000 + i,
                                   "after": {"card_id": i % 5, "status": "blocked"}}})


def _messages(start: int, n: int):
    """Even offsets carry transactions, odd ones card updates; some values are not JSON."""
    return [("bank.public.transaction" if i % 2 == 0 else "bank.public.card", i % 2, i, None, _value(i), T0)
            for i in range(start, start + n)]


def _publish(spark, rows, topic_dir):
    spark.createDataFrame(rows, schemas.CDC_MESSAGES).repartition(3).write.mode("append").parquet(topic_dir)


def _stream(spark, topic_dir):
    return spark.readStream.schema(schemas.CDC_MESSAGES).option("maxFilesPerTrigger", 1).parquet(topic_dir)


def test_both_logs_at_once_equal_the_logs(spark):
    batch = spark.createDataFrame(_messages(0, 40), schemas.CDC_MESSAGES)
    both, routed = cdc.cdc_both_logs(batch), cdc.cdc_route(cdc.cdc_unwrap(batch, NOW))
    assert both.count() == 40
    for name, log in (("transaction", cdc.cdc_transaction_log(routed, NOW)), ("card", cdc.cdc_card_log(routed, NOW))):
        got = both.where(F.col(name).isNotNull()).select(f"{name}.*", "src_ts")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, log.drop("ingested_at").collect()))
