"""Reading sources: Parquet with declared schemas, JDBC split on the key, cursor pushdown, writers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cardlake.plans import queries
from cardlake.sources import JdbcSource, ParquetSource, incremental_extract, snapshot_extract
from cardlake.sources import append_increment, full_refresh, write_monthly

from .conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _pushed_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    start = plan.index("PushedFilters: [")
    return plan[start:plan.index("]", start)]


def test_jdbc_snapshot_is_split_and_equals_parquet(spark):
    """An embedded Derby database, private to this process, stands in for the source database."""
    root = data_dir("sf0.001")
    parquet = snapshot_extract(spark, ParquetSource(root), "transaction")
    db = os.path.join(tempfile.mkdtemp(prefix="cardlake-derby-"), "bank")
    url = f"jdbc:derby:{db};create=true"
    parquet.write.jdbc(url, "APP.BANK_TRANSACTION", mode="overwrite",
                       properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    hi = parquet.agg(F.max("txn_id")).first()[0]
    source = JdbcSource(url=f"jdbc:derby:{db}", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                        partitions=4, bounds={"transaction": (0, hi)},
                        tables={"transaction": "APP.BANK_TRANSACTION"})
    jdbc = snapshot_extract(spark, source, "transaction")
    assert jdbc.rdd.getNumPartitions() == 4
    assert jdbc.columns == parquet.columns and jdbc.schema == parquet.schema
    assert _rows(jdbc) == _rows(parquet)
    above = incremental_extract(jdbc, hi // 2)
    assert "*GreaterThan(txn_id," in _pushed_filters(above)
    assert _rows(above) == _rows(incremental_extract(parquet, hi // 2))
    unbounded = JdbcSource(url=f"jdbc:derby:{db}", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                           partitions=3, tables={"transaction": "APP.BANK_TRANSACTION"})
    found = snapshot_extract(spark, unbounded, "transaction")
    assert found.rdd.getNumPartitions() == 3 and _rows(found) == _rows(parquet)


def test_cursor_filter_reaches_the_parquet_scan(spark):
    df = queries.incremental_extract(spark, data_dir("sf0.001"))
    assert "GreaterThan(txn_id," in _pushed_filters(df)


def test_writers_replace_append_and_lay_out_by_month(spark):
    folder = tempfile.mkdtemp(prefix="cardlake-store-")
    t = dt.datetime(2026, 9, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(i, t + dt.timedelta(seconds=i)) for i in range(4)]
    df = spark.createDataFrame(rows, "txn_id long, txn_ts timestamp")
    assert full_refresh(df, f"{folder}/t").count() == 4
    assert full_refresh(df.limit(0), f"{folder}/t").count() == 0
    assert append_increment(df, f"{folder}/a", "txn_id").count() == 4
    assert append_increment(df, f"{folder}/a", "txn_id").count() == 4
    monthly = write_monthly(df, f"{folder}/m")
    assert sorted(r["txn_month"] for r in monthly.collect()) == [202609, 202610, 202610, 202610]
    one = monthly.where(F.col("txn_month") == 202609)
    assert "PartitionFilters: [isnotnull(txn_month" in one._jdf.queryExecution().executedPlan().toString()
    assert [r["txn_id"] for r in one.collect()] == [0]
