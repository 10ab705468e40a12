"""Hard negatives of made-up vectors, compared with scoring every pair."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from cardlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, id string, anchor string"


def plain(rows, is_anchor):
    kept = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            scaled = [math.floor(256 * x) for x in v]
            kept[i] = min(kept.get(i, (label, scaled)), (label, scaled))
    kept = {i: r for i, r in kept.items() if sum(x * x for x in r[1]) < 2 ** 56}
    found = []
    for a in filter(is_anchor, kept):
        label, v = kept[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in kept.items() if i != a and len(w) == len(v))
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, n) for s, n, other in scores if other != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            found += [(a, p, k, n, -ps, -s) for k, (s, n) in enumerate(fits[:5], 1)]
    return sorted(found)


def mined(spark, rows, anchors):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(map(tuple, mining.hard_negatives(df.repartition(3), anchors).collect()))


@pytest.mark.parametrize("block_values", [1 << 20, 100])
def test_equals_scoring_every_pair(spark, monkeypatch, block_values):
    monkeypatch.setattr(mining, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(mining, "CELLS", 2000)
    rng = random.Random(3)
    centres = [[rng.gauss(0, .3) for _ in range(19)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [round(c + rng.gauss(0, .05), 3) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, i % 4, [0.25] * 19) for i in range(400, 600)]
    rows = [(i, label, [as_float(x) for x in v]) for i, label, v in rows]
    assert mined(spark, rows, F.col("vec_id") % 20 == 0) == plain(rows, lambda i: i % 20 == 0)


def as_float(x):
    """``x`` as a 32-bit float holds it."""
    return struct.unpack("f", struct.pack("f", x))[0]


def test_odd_rows(spark):
    rows = [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 2.5]), (3, 1, [1.0, 2.0]), (4, 1, [1.0, 2.25]), (4, 1, [1.0, 2.25]), (5, None, [9.0, 9.0]), (None, 1, [1.0, 2.0]),
            (6, 1, None), (7, 1, []), (8, 1, [None, 2.0]), (9, 1, [math.nan, 2.0]), (10, 1, [math.inf, 2.0]), (11, 1, [1.0, 2.0, 0.0]), (12, 0, [1.0, 2.0, 0.0]),
            (13, 1, [3e38, 1.0]), (14, 1, [9e5, 9e4]), (15, 0, [9e5, 9e4]), (16, 0, [9e5, 9e4]), (17, 2, [0.0, 0.0]), (18, 2, [0.0, 0.0]), (19, 2, [-1.0, 0.0])]
    assert mined(spark, rows, F.lit(True)) == plain(rows, lambda i: True)
    assert mined(spark, [], F.lit(True)) == [] == mined(spark, rows, F.lit(False))
