"""What several corpus operations share: stored intermediate tables and random numbers from hashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.context import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and ids given to rows stay as they are.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fingerprint(value: Column) -> Column:
    """Two 64-bit hashes with different seeds, as one 128-bit fingerprint."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def uniform(*values: Column) -> Column:
    """A number between 0 and 1 (both excluded) that depends only on the hashed values."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) * F.lit(2.0 ** -52)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this, jobs hand at most ``rows`` rows at a time to Python, which bounds their memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
