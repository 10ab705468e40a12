"""The warehouse's scheduled jobs, composed from the operators.

* ``load_dimension``      -- snapshot task: stage, raw copy and dimension of one entity.
* ``snapshot_refresh``    -- four dimensions, transactions above the ledger's cursor, the fact.
* ``incremental_refresh`` -- restage, merge raw tables, dimensions, card history, fact, fraud mart.
* ``cdc_refresh``         -- captured transactions, card history and the fact from change messages.
* ``fraud_mart_refresh``  -- the three detectors and the daily mart from a fact and card history.

Each job writes its tables under a :class:`Warehouse` root and returns its
main table as read back from storage. Jobs are idempotent: a second run on the
same inputs stores the same tables and appends nothing. A table that is
rebuilt from its own previous contents is checkpointed first, so it is never
overwritten while being read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..context import shared_folder
from ..functions.columns import UNKNOWN_STATUS
from ..operators import cdc, fraud, incremental, monitoring, temporal, warehouse
from ..sources import schemas
from ..sources.store import KEY_RANGE, KEYS_PER_RANGE, append_increment, full_refresh, replace_ranges, with_key_range, write_monthly
from ..sources.tables import incremental_extract, read_if_exists, snapshot_extract, table_exists

ENTITIES = ("customer", "account", "card", "terminal")
SCD2_COLUMNS = ("card_sk", "card_id", "card_number", "account_id", "status", "opened_at", "closed_at",
                "is_deleted", "valid_from", "valid_to", "is_current", "src_ts", "kafka_partition",
                "kafka_offset", "loaded_at")
SNAPSHOT_PROCESS = "pg_snapshot_load"
# The table of each detector's alerts.
ALERT_TABLES = {"rapid_withdrawals": "cdm_fraud_rapid_withdrawals", "amount_probe": "cdm_fraud_amount_probe",
                "blocked_card_attempts": "cdm_fraud_blocked_card_attempts"}


@dataclass(frozen=True)
class Warehouse:
    """The folder holding the warehouse's stored tables, one sub-folder per table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """The stored table, or an empty one of ``schema`` before its first load."""
        return read_if_exists(spark, self.path(table), schema)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and return it as stored."""
        return full_refresh(df, self.path(table))

    def rebuild(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` computed from the table itself.

        ``df`` is checkpointed to the session's shared folder first, which cuts
        its dependence on the stored files before they are overwritten. Before
        the table's first load there is nothing to protect, so it is written
        directly.
        """
        spark = df.sparkSession
        if not table_exists(spark, self.path(table)):
            return full_refresh(df, self.path(table))
        shared_folder(spark)
        return full_refresh(df.checkpoint(eager=True), self.path(table))

    def merge(self, table: str, delta: DataFrame, key: str, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
        """Put the rows of ``delta`` in place of those with the same ``key``; returns the table as stored.

        The table is stored by ranges of its key, and only ranges with a changed
        key are read and written, so a small change costs little however large
        the table is. A table that was stored in one piece is laid out by ranges
        in its first merge.
        """
        spark, path = delta.sparkSession, self.path(table)
        changed = with_key_range(delta, key, keys_per_range)
        if not table_exists(spark, path):
            replace_ranges(changed, path)
        elif KEY_RANGE not in spark.read.parquet(path).columns:
            merged = incremental.upsert_by_key(self.read(spark, table, delta.schema), delta, key)
            shared_folder(spark)
            with_key_range(merged, key, keys_per_range).checkpoint(eager=True).write.mode("overwrite").partitionBy(KEY_RANGE).parquet(path)
        else:
            ranges = [r[0] for r in changed.select(KEY_RANGE).distinct().collect()]
            stored = spark.read.schema(changed.schema).parquet(path).where(F.col(KEY_RANGE).isin(ranges))
            replace_ranges(incremental.upsert_by_key(stored, changed, key), path)
        return self.read(spark, table, delta.schema)


def load_dimension(spark: SparkSession, source, entity: str, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Snapshot task for one entity: replace its staged, raw and dimension tables.

    An empty source leaves all three empty; a rerun stores the same rows.
    """
    stg = wh.replace(f"stg_{entity}", warehouse.conform_source(snapshot_extract(spark, source, entity), now))
    raw = wh.replace(f"raw_{entity}", warehouse.raw_snapshot(stg, now))
    return wh.replace(f"dim_{entity}", warehouse.dimension(raw, entity, now))


def _fact(txn: DataFrame, d: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    return warehouse.fact_atm_transaction(txn, d["card"], d["account"], d["customer"], d["terminal"], now)


def snapshot_refresh(spark: SparkSession, source, wh: Warehouse, now: dt.datetime,
                     process: str = SNAPSHOT_PROCESS, table: str = "transaction") -> DataFrame:
    """Scheduled snapshot load; returns the rebuilt fact.

    Replaces the four dimensions; appends source transactions above the
    ledger's cursor to the staged and raw transaction tables (idempotent by
    ``txn_id``); appends one ledger row with the increment's highest id after
    the data is written; rebuilds the fact over all loaded transactions, stored
    by month. The raw transaction table and the ledger carry over from earlier
    runs under ``wh``.
    """
    dims = {e: load_dimension(spark, source, e, wh, now) for e in ENTITIES}
    ledger_path = wh.path("ctl_load_ledger")
    cursor = incremental.cursor_of(wh.read(spark, "ctl_load_ledger", schemas.LOAD_LEDGER), process, table)
    increment = warehouse.conform_source(
        incremental_extract(snapshot_extract(spark, source, "transaction"), cursor), now)
    # The source is read once: what was staged decides what is loaded and how far the cursor moves.
    staged = append_increment(increment, wh.path("stg_transaction"), "txn_id", cursor).where(F.col("txn_id") > cursor)
    raw = append_increment(warehouse.raw_snapshot(staged, now), wh.path("raw_transaction"), "txn_id", cursor)
    entry = incremental.ledger_entry(staged, process, table, now)
    entry.write.mode("append").parquet(ledger_path)
    loaded = raw.dropDuplicates(["txn_id"])
    fact = _fact(loaded, dims, now)
    return write_monthly(fact, wh.path("fact_atm_transaction")).drop("txn_month")


def versions_from_card_log(card_log: DataFrame, now: dt.datetime) -> DataFrame:
    """Card versions (SCD2) from a landed card log, one per distinct log position.

    Copies landed twice at the same position (a consumer restarted before
    committing) collapse first, so they never add a version.
    """
    decoded = cdc.cdc_decode_cards(cdc.cdc_dedup(card_log))
    return temporal.scd2(decoded, "card_id", "src_ts", ("kafka_partition", "kafka_offset"), now).select(
        *SCD2_COLUMNS)


def refresh_card_versions(spark: SparkSession, card_log: DataFrame, wh: Warehouse, now: dt.datetime,
                          table: str = "dim_card_scd2") -> DataFrame:
    """Bring the stored card versions up to date with a landed card log; returns them as stored.

    Only cards with log positions not yet versioned are recomputed, each from
    its whole log, so a late change with an older time still lands in the
    right place; every other card keeps its stored versions (and their
    ``loaded_at``). The result equals a full rebuild apart from ``loaded_at``,
    at the cost of the changed cards' history instead of the whole log. With
    no stored versions it is a full build.
    """
    position = ["kafka_partition", "kafka_offset"]
    if not table_exists(spark, wh.path(table)):
        return wh.replace(table, versions_from_card_log(card_log, now))
    stored = spark.read.parquet(wh.path(table))
    fresh = card_log.join(stored.select(*position), position, "left_anti")
    changed = fresh.select("card_id").distinct()
    if changed.isEmpty():
        return stored
    recomputed = versions_from_card_log(card_log.join(changed, "card_id", "left_semi"), now)
    kept = stored.join(changed, "card_id", "left_anti").select(*stored.columns)
    return wh.rebuild(table, kept.unionByName(recomputed.select(*stored.columns)))


def card_history(spark: SparkSession, messages: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Rebuild the versioned card table from the card change log; returns it as stored."""
    log = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(messages, now)), now)
    return wh.replace("dim_card_scd2", versions_from_card_log(log, now))


def card_state_at_txn(fact: DataFrame, scd2: DataFrame) -> DataFrame:
    """The fact with the card's status and deletion flag in force at each transaction's time.

    ``card_status_at_txn`` keeps the version's case, or is 'UNKNOWN' without a
    matching version, a NULL card or a NULL status; ``card_is_deleted`` is the
    version's flag, else 0.
    """
    versions = scd2.select("card_id", "valid_from", "valid_to", "kafka_partition", "kafka_offset",
                           F.col("status").alias("_card_status"), F.col("is_deleted").alias("_card_deleted"))
    joined = temporal.point_in_time(fact, versions, "card_id", "txn_ts", ["_card_status", "_card_deleted"],
                                    tiebreak=("kafka_partition", "kafka_offset"))
    return (joined.withColumn("card_status_at_txn", F.coalesce(F.col("_card_status"), F.lit(UNKNOWN_STATUS)))
            .withColumn("card_is_deleted", F.coalesce(F.col("_card_deleted"), F.lit(0)).cast("int"))
            .drop("_card_status", "_card_deleted"))


def store_alert_tables(alerts: DataFrame, wh: Warehouse) -> None:
    """Replace each detector's table by its rows of ``alerts``."""
    for fraud_type, table in ALERT_TABLES.items():
        columns = fraud.MART_ALERT_COLUMNS if fraud_type == "blocked_card_attempts" else fraud.ALERT_COLUMNS
        wh.replace(table, alerts.where(F.col("fraud_type") == fraud_type).select(*columns))


def fraud_mart_refresh(fact: DataFrame, scd2: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Rebuild the three alert tables and the daily mart; returns all alerts in one table.

    The card's state at each transaction is looked up only for withdrawals of
    known cards (the detectors' events), the three detectors run in one pass,
    and the combined alerts are stored once; each detector's table and the
    mart are then cut from the stored alerts.
    """
    events = fraud.card_withdrawals(fact.select(*warehouse.FACT_COLUMNS))
    alerts = wh.replace("cdm_fraud_alerts", fraud.fraud_alerts(card_state_at_txn(events, scd2), now))
    store_alert_tables(alerts, wh)
    wh.replace("dm_fraud_daily", fraud.fraud_daily(alerts))
    return alerts


def incremental_refresh(spark: SparkSession, source, messages: DataFrame, wh: Warehouse,
                        now: dt.datetime) -> DataFrame:
    """Scheduled incremental refresh; returns the daily fraud mart as stored.

    Stages the five source tables; merges each into its raw table, loading
    only rows above the target's cursor (``updated_at`` for entities, the
    highest ``txn_id`` for transactions); rebuilds the four dimensions, the
    card history and the fact; runs the three detectors and the mart.
    """
    raw = {}
    for entity, (schema, key) in schemas.SOURCES.items():
        stg = wh.replace(f"stg_{entity}", warehouse.conform_source(snapshot_extract(spark, source, entity), now))
        if entity == "transaction":
            raw[entity] = append_above_highest_id(spark, stg, wh, "raw_transaction", now)
        else:
            raw[entity] = merge_into(spark, wh, f"raw_{entity}", stg, key, now)
    for e in ENTITIES:
        wh.replace(f"dim_{e}", warehouse.dimension(raw[e], e, now))
    current = {e: warehouse.latest_per_key(raw[e], schemas.SOURCES[e][1]) for e in ENTITIES}
    scd2 = card_history(spark, messages, wh, now)
    fact = _fact(raw["transaction"].dropDuplicates(["txn_id"]), current, now)
    stored_fact = write_monthly(fact, wh.path("fact_atm_transaction")).drop("txn_month")
    fraud_mart_refresh(stored_fact, scd2, wh, now)
    return spark.read.parquet(wh.path("dm_fraud_daily")).orderBy("fraud_dt", "fraud_type")


def merge_into(spark: SparkSession, wh: Warehouse, table: str, stg: DataFrame, key: str,
               now: dt.datetime, cursor: str = "updated_at") -> DataFrame:
    """Merge staged rows changed since the stored table's latest ``cursor`` into it by ``key``.

    When nothing changed, the stored table already is the result; otherwise
    only the key ranges with a changed row are written.
    """
    target = wh.read(spark, table, raw_schema(stg))
    delta = incremental.changed_since(stg.drop("extracted_at"), target, cursor)
    if table_exists(spark, wh.path(table)) and delta.isEmpty():
        return target
    stamped = delta.withColumn("loaded_at", F.lit(now).cast("timestamp"))
    return wh.merge(table, stamped.select(*target.columns), key)


def append_above_highest_id(spark: SparkSession, stg: DataFrame, wh: Warehouse, table: str,
                            now: dt.datetime, key: str = "txn_id") -> DataFrame:
    """Append staged rows with ids above the stored table's highest id; returns the table as stored.

    Only the new rows are written, so the large raw transaction table is never
    rewritten. A re-run after a failure finds the higher id and appends nothing.
    """
    target = wh.read(spark, table, schemas.RAW_TRANSACTION)
    m = incremental.highest(target, key) or 0
    delta = stg.drop("extracted_at").where(F.col(key) > F.lit(m)).withColumn("loaded_at", F.lit(now).cast("timestamp"))
    delta.select(*target.columns).write.mode("append").parquet(wh.path(table))
    return spark.read.schema(target.schema).parquet(wh.path(table))


def raw_schema(stg: DataFrame) -> StructType:
    """The schema of the raw table a staged table loads into: its columns without extracted_at, plus loaded_at."""
    return warehouse.raw_snapshot(stg, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).schema


LOG_ORDER = ("kafka_partition", "kafka_offset", "ingested_at", "payload_after")


def captured_from_log(transaction_log: DataFrame, above: int | None = None) -> DataFrame:
    """Decoded transactions of a transaction log, one per ``txn_id``, at its highest log position.

    Only ids ``above`` the given one are read; the filter reaches the log's scan,
    so a load costs what is new, not the whole log.
    """
    fresh = transaction_log if above is None else transaction_log.where(F.col("txn_id") > above)
    return cdc.cdc_decode_transactions(warehouse.latest_per_key(fresh, "txn_id", LOG_ORDER))


RAW_TRANSACTION_COLUMNS = ("txn_id", "card_id", "terminal_id", "txn_ts", "amount", "currency_code", "txn_type",
                           "status", "loaded_at")


def load_captured_transactions(spark: SparkSession, messages: DataFrame, wh: Warehouse,
                               now: dt.datetime) -> DataFrame:
    """Load captured transactions above the raw CDC table's highest id; returns the table as stored.

    Each ``txn_id`` is taken once, at its highest log position. Only ids above
    the stored maximum load, so no stored row can be replaced and the new rows
    are appended: the table is never rewritten, and a re-run after a failure
    finds the higher id and appends nothing.
    """
    log = cdc.cdc_transaction_log(cdc.cdc_route(cdc.cdc_unwrap(messages, now)), now)
    return append_captured(spark, log, wh, now)


def append_captured(spark: SparkSession, log: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Append a log's transactions with ids above the raw CDC table's highest id; returns the table as stored."""
    path = wh.path("raw_transaction_cdc")
    target = wh.read(spark, "raw_transaction_cdc", schemas.RAW_TRANSACTION)
    rows = captured_from_log(log, incremental.highest(target, "txn_id"))
    rows = rows.withColumn("loaded_at", F.lit(now).cast("timestamp")).select(*RAW_TRANSACTION_COLUMNS)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schemas.RAW_TRANSACTION).parquet(path)


def cdc_refresh(spark: SparkSession, messages: DataFrame, source, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Scheduled change-data job; returns the fact built from the captured transactions.

    Loads captured transactions into ``raw_transaction_cdc``, rebuilds the card
    history from the card log, and rebuilds the fact from the captured
    transactions with the source snapshot's entities as dimensions.
    """
    captured = load_captured_transactions(spark, messages, wh, now)
    card_history(spark, messages, wh, now)
    dims = {e: snapshot_extract(spark, source, e) for e in ENTITIES}
    fact = _fact(captured, dims, now)
    return wh.replace("fact_atm_transaction_cdc", fact)


def cdc_refresh_from_logs(spark: SparkSession, transaction_log: DataFrame, card_log: DataFrame, source,
                          wh: Warehouse, now: dt.datetime) -> DataFrame:
    """The change-data job over logs landed by the streaming consumer; returns the fact.

    Loads captured transactions above the raw CDC table's highest id, brings
    the card history up to date incrementally (only cards with new log
    positions are recomputed), and rebuilds the fact from the captured
    transactions with the source snapshot's entities as dimensions.
    """
    captured = append_captured(spark, transaction_log, wh, now)
    refresh_card_versions(spark, card_log, wh, now)
    dims = {e: snapshot_extract(spark, source, e) for e in ENTITIES}
    return wh.replace("fact_atm_transaction_cdc", _fact(captured, dims, now))


CARD_AUDIT_COLUMNS = ("account_id", "card_number", "closed_at", "is_deleted", "opened_at", "status")


def reconcile_cards(source: DataFrame, versions: DataFrame, wh: Warehouse, at: dt.datetime) -> DataFrame:
    """Audit the stored raw cards and the card versions in force ``at`` a time against the source; returns the findings as stored.

    The raw table is repaired: missing cards are added, unknown ones marked deleted,
    and differing ones replaced. Only key ranges with a finding are written. The
    card versions follow from the change log and stay as they are.
    """
    raw = wh.read(source.sparkSession, "raw_card", schemas.RAW_CARD)
    now = F.lit(at).cast("timestamp")
    in_force = versions.where((F.col("valid_from") <= now) & (now < F.col("valid_to")))
    findings = wh.replace("card_audit", incremental.compare_copy(source, raw, "card_id", CARD_AUDIT_COLUMNS)
                          .withColumn("copy", F.lit("raw")).unionByName(
        incremental.compare_copy(source, in_force, "card_id", CARD_AUDIT_COLUMNS).withColumn("copy", F.lit("history")))
        .select("copy", "card_id", "issue", "diff_columns"))
    wrong = findings.where("copy = 'raw'")
    deleted = raw.join(wrong.where("issue = 'unknown'"), "card_id", "left_semi").withColumn("is_deleted", F.lit(1))
    taken = warehouse.raw_snapshot(source, at).join(wrong.where("issue != 'unknown'"), "card_id", "left_semi")
    repair = wh.replace("stg_card_repair", deleted.unionByName(taken.select(*raw.columns)))
    wh.merge("raw_card", repair, "card_id")
    return findings


def lag_monitor(metrics: DataFrame, wh: Warehouse) -> DataFrame:
    """One monitoring run: append ``metrics`` to the metrics table, then fail on a breach.

    Returns the metrics table as stored. When the rows carry a breach,
    :class:`~cardlake.operators.monitoring.LagThresholdExceeded` is raised
    after they are appended.
    """
    path = wh.path("dwh_metrics")
    shared_folder(metrics.sparkSession)
    computed = metrics.checkpoint(eager=True)
    computed.select("ts", "metric", "value", "labels").write.mode("append").parquet(path)
    if computed.where(F.col("breached")).limit(1).count() > 0:
        total = computed.where(F.col("metric") == "kafka_total_lag").first()["value"]
        raise monitoring.LagThresholdExceeded(f"total consumer lag {total:.0f} is above the threshold")
    return metrics.sparkSession.read.parquet(path)
