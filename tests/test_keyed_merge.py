"""Keyed merges write only what they change, and a failed one changes nothing."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.plans.jobs import Warehouse

SCHEMA = "id long, v string"


def _files(wh):
    return {p.split("key_range=")[1].split("/")[0]: p for p in glob.glob(f"{wh.path('t')}/key_range=*/*.parquet")}


def _rows(spark, wh):
    return sorted(map(tuple, wh.read(spark, "t", spark.createDataFrame([], SCHEMA).schema).collect()), key=repr)


@pytest.mark.parametrize("in_one_piece", [False, True])
def test_a_small_change_writes_one_range(spark, in_one_piece):
    wh = Warehouse(tempfile.mkdtemp(prefix="cardlake-merge-"))
    whole = spark.createDataFrame([(i, "old") for i in range(30)] + [(5, "old"), (None, "old")], SCHEMA)
    if in_one_piece:
        wh.replace("t", whole)
        wh.merge("t", whole.where("id = 0"), "id", 10)
    else:
        wh.merge("t", whole, "id", 10)
    before = _files(wh)
    assert before.keys() == {"-1", "0", "1", "2"} and len(_rows(spark, wh)) == 32

    merged = wh.merge("t", spark.createDataFrame([(15, "new"), (35, "new")], SCHEMA), "id", 10)
    after = _files(wh)
    assert {k for k in after if after[k] != before.get(k)} == {"1", "3"}
    assert merged.columns == ["id", "v"] and merged.count() == 33
    assert {r["id"] for r in merged.where("v = 'new'").collect()} == {15, 35}

    broken = spark.createDataFrame([(1, "x"), (11, "x")], SCHEMA).withColumn("v", F.when(F.col("id") > 10, F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    rows = _rows(spark, wh)
    with pytest.raises(Exception, match="stop"):
        wh.merge("t", broken, "id", 10)
    assert _rows(spark, wh) == rows and _files(wh) == after
