"""Writing warehouse tables: replace, keyed append, and monthly layout.

Every writer returns the table as read back from storage. That cuts the
lineage (a lost executor recomputes from the stored files, not from the
sources) and lets downstream steps read what was actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_month
from .tables import read_if_exists

# The partition column of tables stored by ranges of their key, and how many keys a range spans.
KEY_RANGE = "key_range"
KEYS_PER_RANGE = 1_000_000


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``; an empty ``df`` leaves it empty."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_increment(df: DataFrame, path: str, key: str, above: int | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the stored table lacks.

    When all keys of ``df`` are known to be ``above`` a value, only stored keys
    above it are read.

    A retry after a partial failure, or a second run with the same increment,
    appends nothing: keys already stored are skipped by an anti join. Rows
    already stored, repeats included, are left untouched.
    """
    spark = df.sparkSession
    stored = read_if_exists(spark, path, df.schema)
    if above is not None:
        stored = stored.where(F.col(key) > above)
    new_rows = df.join(stored.select(key), key, "left_anti")
    new_rows.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_monthly(df: DataFrame, path: str, ts_col: str = "txn_ts",
                  sort_cols: tuple[str, ...] = ("txn_ts", "txn_id"),
                  month_col: str = "txn_month") -> DataFrame:
    """Store ``df`` in one folder per UTC calendar month of ``ts_col``, sorted within it.

    Rows are range-partitioned on (month, sort columns), so files are balanced
    and each file holds a contiguous, sorted run; the writer then needs no
    extra sort. A filter on ``month_col`` reads only that month's folder, and
    Parquet min/max statistics on the sort columns prune row groups.
    """
    spark = df.sparkSession
    with_month = df.withColumn(month_col, utc_month(F.col(ts_col)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (with_month.repartitionByRange(n, month_col, *sort_cols)
                .sortWithinPartitions(month_col, *sort_cols))
    laid_out.write.mode("overwrite").partitionBy(month_col).parquet(path)
    return spark.read.schema(with_month.schema).parquet(path).select(*with_month.columns)


def with_key_range(df: DataFrame, key: str, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Add the range that each row's integer ``key`` falls into; rows without a key share one."""
    return df.withColumn(KEY_RANGE, F.coalesce(F.call_function("div", F.col(key), F.lit(keys_per_range)), F.lit(-1)))


def replace_ranges(df: DataFrame, path: str) -> None:
    """Replace the key ranges that ``df`` has rows of; the other ranges keep their files.

    ``df`` may be computed from the table itself. New files are put in place only
    after all of them are written, so a failed write leaves the old rows as they were.
    """
    (df.repartition(KEY_RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(KEY_RANGE).parquet(path))
