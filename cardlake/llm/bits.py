"""A set of hashes as a table of bits: bounded in size, never missing a member, sometimes holding a stranger."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_bits(rows: DataFrame, bit: Column, bits: int) -> Broadcast:
    """A table of ``2**bits`` bits for all tasks, 64 in a number, with ``bit`` of every row set."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    found = rows.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(max(1, (1 << bits) // 64), dtype=np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(table)


def is_set(table: Broadcast, bit: np.ndarray) -> np.ndarray:
    """Whether each bit is set."""
    return (table.value[bit >> 6] >> (bit & 63)) & 1 == 1
