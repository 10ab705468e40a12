"""Incremental loading: change cursors, keyed merges and the load ledger.

A load cursor is one scalar (the target's highest ``updated_at`` or id). It is
computed by an aggregate and handed back as a literal, so the filter on the
source is pushed into its scan instead of joined against every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import stamp


def highest(df: DataFrame, col: str):
    """The greatest value of ``col`` in ``df``, or None when it has no non-NULL value."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def changed_since(source: DataFrame, target: DataFrame, cursor: str) -> DataFrame:
    """Source rows whose ``cursor`` is strictly above the target's highest; all on a first run.

    ``cursor`` is a timestamp column. A row updated in the same instant as the
    target's maximum is not selected. The maximum is fetched as microseconds,
    which, unlike local time, are unambiguous when clocks are put back.
    """
    m = target.agg(F.unix_micros(F.max(cursor)).alias("m")).first()["m"]
    if m is None:
        return source
    return source.where(F.col(cursor) > F.timestamp_micros(F.lit(m)))


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Incoming rows replace stored rows with the same key; other stored rows stay.

    Stored rows whose key is absent from the delta are kept unchanged, repeats
    included. Merging the same delta again changes nothing.
    """
    kept = target.join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def merge_changed(stg: DataFrame, target: DataFrame, key: str, now: dt.datetime,
                  cursor: str = "updated_at") -> DataFrame:
    """Merge staged rows changed since the target's latest ``cursor`` into the target by key.

    The delta carries ``loaded_at = now``; untouched target rows keep theirs.
    Rows deleted at the source stay in the target.
    """
    staged = stg.drop("extracted_at")
    delta = changed_since(staged, target, cursor).withColumn("loaded_at", stamp(now))
    return upsert_by_key(target, delta, key)


def append_above_max_id(stg: DataFrame, target: DataFrame, now: dt.datetime, key: str = "txn_id") -> DataFrame:
    """Add staged rows with ids above the target's highest id (0 when empty).

    Target rows stay as they are, repeats included; lower ids the target lacks
    stay missing.
    """
    m = highest(target, key) or 0
    delta = stg.drop("extracted_at").where(F.col(key) > F.lit(m)).withColumn("loaded_at", stamp(now))
    return target.unionByName(delta.select(*target.columns))


def latest_watermark(ledger: DataFrame) -> DataFrame:
    """Current cursor per (process_name, src_table): ``last_id`` of its latest row.

    Ties on ``updated_at`` go to the largest ``last_id``. Names compare exactly.
    An aggregate, so repeated rows collapse map-side.
    """
    return (ledger.groupBy("process_name", "src_table")
            .agg(F.max_by("last_id", F.struct("updated_at", "last_id")).alias("last_id")))


def cursor_of(ledger: DataFrame, process: str, table: str) -> int:
    """The ledger's cursor for one (process, table), 0 when it has no row."""
    row = (latest_watermark(ledger.where((F.col("process_name") == process) & (F.col("src_table") == table)))
           .first())
    return int(row["last_id"]) if row is not None and row["last_id"] is not None else 0


def advance_watermark(ledger: DataFrame, batch: DataFrame, process: str, table: str,
                      now: dt.datetime, id_col: str = "txn_id") -> DataFrame:
    """The ledger plus one row with the batch's highest id, when the batch has rows.

    An empty batch adds nothing. Callers append this row only after the
    batch's data is written.
    """
    return ledger.unionByName(ledger_entry(batch, process, table, now, id_col))


def ledger_entry(batch: DataFrame, process: str, table: str, now: dt.datetime,
                 id_col: str = "txn_id") -> DataFrame:
    """The single ledger row a load of ``batch`` appends, or no row for an empty batch."""
    return (batch.agg(F.max(id_col).alias("last_id"))
            .where(F.col("last_id").isNotNull())
            .select(F.lit(process).alias("process_name"), F.lit(table).alias("src_table"),
                    F.col("last_id").cast("long").alias("last_id"), stamp(now).alias("updated_at")))


def reconcile(source: DataFrame, target: DataFrame, key: str, compared: tuple[str, ...]) -> DataFrame:
    """Keys on which a loaded table and its source disagree: ``key``, issue and raw_rows, the rows loaded.

    ``issue`` is the first that applies: missing (in the source only), unknown
    (loaded only), different (a loaded row differs in a ``compared`` column) or
    repeated (loaded more than once). NULL equals NULL. Source rows above the
    target's highest key await the next load and are left out.
    """
    source = source.where(F.col(key) <= F.lit(highest(target, key) or 0))
    loaded = target.select(key, F.struct(*compared).alias("loaded"))
    given = source.select(key, F.struct(*compared).alias("given"))
    differs = F.col("given").isNotNull() & F.col("loaded").isNotNull() & ~F.col("given").eqNullSafe(F.col("loaded"))
    rows = F.count("loaded")
    issue = (F.when(rows == 0, "missing").when(F.count("given") == 0, "unknown")
             .when(F.bool_or(differs), "different").when(rows > 1, "repeated"))
    return (given.join(loaded, key, "full_outer").groupBy(key).agg(issue.alias("issue"), rows.alias("raw_rows"))
            .where(F.col("issue").isNotNull()))


def compare_copy(source: DataFrame, copy: DataFrame, key: str, compared: tuple[str, ...]) -> DataFrame:
    """Keys on which a copy of a table that marks deletions disagrees with its source: ``key``, issue and diff_columns.

    ``issue`` is missing (only the source has the key), unknown (only the copy has it,
    not marked deleted) or different, and then ``diff_columns`` names the ``compared``
    columns that differ in any of the copy's rows, alphabetically. NULL equals NULL.
    Repeated rows are no finding.
    """
    given = source.select(key, F.struct(*compared).alias("given"))
    held = copy.select(key, F.struct(*compared).alias("held"), (F.col("is_deleted") == 0).alias("alive"))
    both = F.col("given").isNotNull() & F.col("held").isNotNull()
    names = sorted(compared)
    found = given.join(held, key, "full_outer").groupBy(key).agg(
        F.count("given").alias("given"), F.count("held").alias("held"), F.bool_or("alive").alias("alive"),
        *[F.bool_or(both & ~F.col(f"given.{c}").eqNullSafe(F.col(f"held.{c}"))).alias(f"differs_{c}") for c in names])
    columns = F.array_compact(F.array(*[F.when(F.col(f"differs_{c}"), F.lit(c)) for c in names]))
    issue = (F.when(F.col("held") == 0, "missing").when((F.col("given") == 0) & F.col("alive"), "unknown")
             .when(F.size(columns) > 0, "different"))
    return found.select(key, issue.alias("issue"), columns.alias("diff_columns")).where(F.col("issue").isNotNull())
