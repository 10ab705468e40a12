"""Registered queries: each runs one job or operator over a folder of bank tables.

Every function takes ``(spark, root)``, where ``root`` holds the source tables
(``bank_customer``, ``bank_account``, ``bank_card``, ``bank_terminal``,
``bank_transaction``), the change topic as landed (``cdc_messages``), consumer
commits (``consumer_commits``) and the warehouse's state as of its last load
(``load_ledger``, ``dwh_raw_card``, ``dwh_raw_transaction``), one Parquet
table each. Functions that store tables write them below a new folder under
the session's shared folder and return what was stored.

All of them replay the warehouse's run of 2026-11-02 00:00 UTC (``AS_OF``),
the first midnight after the source extract, so every stamp is reproducible.
The jobs themselves (``cardlake.plans.jobs``) take ``now`` as an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import UTC, run_folder, use_utc
from ..functions.columns import stamp
from ..operators import cdc, fraud, incremental, lifecycle, temporal, warehouse
from ..sources import schemas
from ..sources.store import append_increment as store_append_increment
from ..sources.store import full_refresh as store_full_refresh
from ..sources.store import write_monthly as store_write_monthly
from ..sources.tables import ParquetSource
from ..sources.tables import incremental_extract as extract_above
from ..sources.tables import read_table
from ..sources.tables import snapshot_extract as extract_snapshot
from . import jobs, upkeep
from .jobs import Warehouse

# The run every registered query replays.
AS_OF = dt.datetime(2026, 11, 2, tzinfo=UTC)
# Run time of the earlier of two successive change-data loads.
FIRST_CDC_RUN = dt.datetime(2026, 10, 25, tzinfo=UTC)
# Run time of the earlier of two successive loads from the landed logs.
FIRST_LOG_RUN = dt.datetime(2026, 10, 20, tzinfo=UTC)
# Parameters of the sampling query: how many active cards, and the seed.
SAMPLE_K, SAMPLE_SEED = 10, 7


def _wh(spark: SparkSession, job: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(run_folder(spark, job))


def _src(root: str) -> ParquetSource:
    return ParquetSource(root)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _conformed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    use_utc(spark)
    return warehouse.conform_source(extract_snapshot(spark, _src(root), entity), AS_OF)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    txn, card, account, customer, terminal = _entities(spark, root, "transaction", "card", "account", "customer",
                                                       "terminal")
    return warehouse.fact_atm_transaction(txn, card, account, customer, terminal, AS_OF)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "cdc_messages")


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return cdc.cdc_route(cdc.cdc_unwrap(_messages(spark, root), AS_OF))


def _card_versions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.versions_from_card_log(cdc.cdc_card_log(_routed(spark, root), AS_OF), AS_OF)


# ---------------------------------------------------------------- sources and sinks

def snapshot_extract(spark: SparkSession, root: str) -> DataFrame:
    """The source transaction table with its declared columns and types."""
    use_utc(spark)
    return extract_snapshot(spark, _src(root), "transaction")


def _snapshot_cursor(spark: SparkSession, root: str) -> int:
    return incremental.cursor_of(_table(spark, root, "load_ledger"), jobs.SNAPSHOT_PROCESS, "transaction")


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Source transactions above the snapshot load's cursor in the ledger."""
    return extract_above(snapshot_extract(spark, root), _snapshot_cursor(spark, root))


def _raw_increment(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.raw_snapshot(warehouse.conform_source(incremental_extract(spark, root), AS_OF), AS_OF)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored card table (holding the warehouse's raw cards) with today's conformed cards."""
    wh = _wh(spark, "full_refresh")
    path = wh.path("raw_card")
    store_full_refresh(_table(spark, root, "dwh_raw_card"), path)
    fresh = warehouse.raw_snapshot(_conformed(spark, root, "card"), AS_OF)
    return store_full_refresh(fresh, path)


def append_increment(spark: SparkSession, root: str) -> DataFrame:
    """Append the transactions above the ledger's cursor to the raw table, skipping stored keys."""
    wh = _wh(spark, "append_increment")
    path = wh.path("raw_transaction")
    store_full_refresh(_table(spark, root, "dwh_raw_transaction"), path)
    return store_append_increment(_raw_increment(spark, root), path, "txn_id")


def write_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact stored by month of transaction time, read back with ``txn_month``."""
    wh = _wh(spark, "write_monthly")
    return store_write_monthly(_fact(spark, root), wh.path("fact_atm_transaction"))


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Today's conformed cards merged into the warehouse's raw cards by ``card_id``."""
    delta = warehouse.raw_snapshot(_conformed(spark, root, "card"), AS_OF)
    return incremental.upsert_by_key(_table(spark, root, "dwh_raw_card"), delta, "card_id")


def advance_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after a load of the increment above its cursor: one new row when the load had rows."""
    wh = _wh(spark, "advance_watermark")
    ledger_path = wh.path("ctl_load_ledger")
    store_full_refresh(_table(spark, root, "load_ledger"), ledger_path)
    batch = incremental_extract(spark, root)
    store_append_increment(_raw_increment(spark, root), wh.path("raw_transaction"), "txn_id")
    incremental.ledger_entry(batch, jobs.SNAPSHOT_PROCESS, "transaction", AS_OF).write.mode("append").parquet(
        ledger_path)
    return spark.read.schema(schemas.LOAD_LEDGER).parquet(ledger_path)


def latest_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Current load cursor per process and source table."""
    return incremental.latest_watermark(_table(spark, root, "load_ledger"))


# ---------------------------------------------------------------- staging and raw

def _stage(spark: SparkSession, root: str, entity: str) -> DataFrame:
    wh = _wh(spark, f"conform_{entity}")
    return wh.replace(f"stg_{entity}", _conformed(spark, root, entity))


def conform_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customers staged in warehouse types."""
    return _stage(spark, root, "customer")


def conform_account(spark: SparkSession, root: str) -> DataFrame:
    """Accounts staged in warehouse types."""
    return _stage(spark, root, "account")


def conform_card(spark: SparkSession, root: str) -> DataFrame:
    """Cards staged in warehouse types."""
    return _stage(spark, root, "card")


def conform_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Terminals staged in warehouse types."""
    return _stage(spark, root, "terminal")


def conform_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Transactions staged in warehouse types."""
    return _stage(spark, root, "transaction")


def stg_view(spark: SparkSession, root: str) -> DataFrame:
    """Business columns of the staged transactions."""
    return warehouse.stg_view(_conformed(spark, root, "transaction"))


def raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Staged terminals copied in full, stamped with the load time."""
    return warehouse.raw_snapshot(_conformed(spark, root, "terminal"), AS_OF)


def changed_since(spark: SparkSession, root: str) -> DataFrame:
    """Staged cards updated after the warehouse's raw cards' latest update."""
    return incremental.changed_since(_conformed(spark, root, "card"), _table(spark, root, "dwh_raw_card"),
                                     "updated_at")


def _first_raw_load(spark: SparkSession, root: str, entity: str) -> DataFrame:
    wh = _wh(spark, f"raw_{entity}")
    stg = _conformed(spark, root, entity)
    key = schemas.SOURCES[entity][1]
    return jobs.merge_into(spark, wh, f"raw_{entity}", stg, key, AS_OF)


def raw_customer(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers merged into an empty raw customer table (a first run)."""
    return _first_raw_load(spark, root, "customer")


def raw_account(spark: SparkSession, root: str) -> DataFrame:
    """Staged accounts merged into an empty raw account table (a first run)."""
    return _first_raw_load(spark, root, "account")


def raw_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Staged terminals merged into an empty raw terminal table (a first run)."""
    return _first_raw_load(spark, root, "terminal")


def raw_card(spark: SparkSession, root: str) -> DataFrame:
    """Staged cards changed since the warehouse's last card load, merged into its raw cards."""
    wh = _wh(spark, "raw_card")
    merged = incremental.merge_changed(_conformed(spark, root, "card"), _table(spark, root, "dwh_raw_card"),
                                       "card_id", AS_OF)
    return wh.replace("raw_card", merged)


def raw_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions above the raw table's highest id, added to the warehouse's raw transactions."""
    wh = _wh(spark, "raw_transaction")
    merged = incremental.append_above_max_id(_conformed(spark, root, "transaction"),
                                             _table(spark, root, "dwh_raw_transaction"), AS_OF)
    return wh.replace("raw_transaction", merged)


# ---------------------------------------------------------------- dimensions and fact

def _dim(spark: SparkSession, root: str, entity: str) -> DataFrame:
    wh = _wh(spark, f"dim_{entity}")
    raw = warehouse.raw_snapshot(_conformed(spark, root, entity), AS_OF)
    return wh.replace(f"dim_{entity}", warehouse.dimension(raw, entity, AS_OF))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current customer dimension."""
    return _dim(spark, root, "customer")


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Current account dimension."""
    return _dim(spark, root, "account")


def dim_card(spark: SparkSession, root: str) -> DataFrame:
    """Current card dimension."""
    return _dim(spark, root, "card")


def dim_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Current terminal dimension."""
    return _dim(spark, root, "terminal")


def fact_atm_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The wide transaction fact over the source snapshot, stored."""
    wh = _wh(spark, "fact_atm_transaction")
    return wh.replace("fact_atm_transaction", _fact(spark, root))


def withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Cash withdrawals of the fact, any status."""
    return warehouse.withdrawals(_fact(spark, root))


def working_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals in service."""
    return warehouse.working_terminals(_table(spark, root, "bank_terminal"))


# ---------------------------------------------------------------- card history and time series

def dim_card_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned card table rebuilt from the card change log, stored."""
    wh = _wh(spark, "dim_card_scd2")
    return wh.replace("dim_card_scd2", _card_versions(spark, root))


def _stored_fact_and_versions(spark: SparkSession, root: str, job: str):
    """The fact and the card versions, each computed once and stored, as the scheduled jobs do."""
    wh = _wh(spark, job)
    fact = wh.replace("fact_atm_transaction", _fact(spark, root))
    versions = wh.replace("dim_card_scd2", _card_versions(spark, root))
    return wh, fact, versions


def card_status_at_txn(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the card's status and deletion flag in force at its time."""
    _, fact, versions = _stored_fact_and_versions(spark, root, "card_status_at_txn")
    return (jobs.card_state_at_txn(fact, versions)
            .select("txn_id", "txn_ts", "card_id", "card_status_at_txn", "card_is_deleted"))


def event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per card, its whole transaction history as time-ordered parallel arrays."""
    arrays = {"txn_ids": "txn_id", "txn_ts": "txn_ts", "terminal_ids": "terminal_id", "amounts": "amount",
              "statuses": "status"}
    return temporal.event_sequences(_fact(spark, root), "card_id", ("txn_ts", "txn_id"), arrays,
                                    keep=("card_number",))


def forward_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """For every withdrawal, statistics over its card's withdrawals in the next ten minutes."""
    return fraud.forward_window_stats(_fact(spark, root))


def first_hit(spark: SparkSession, root: str) -> DataFrame:
    """Each card's earliest declined withdrawal."""
    events = fraud.card_withdrawals(_fact(spark, root))
    return temporal.first_hit(events, "card_id", ("txn_ts", "txn_id"), F.upper(F.col("status")) == "DECLINED",
                              columns=()).select("card_id", "txn_id", "txn_ts")


# ---------------------------------------------------------------- fraud

def fraud_rapid_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Each card's first burst of successful withdrawals at several terminals, stored."""
    wh = _wh(spark, "fraud_rapid_withdrawals")
    return wh.replace("cdm_fraud_rapid_withdrawals", fraud.fraud_rapid_withdrawals(_fact(spark, root), AS_OF))


def fraud_amount_probe(spark: SparkSession, root: str) -> DataFrame:
    """Each card's first amount probe, stored."""
    wh = _wh(spark, "fraud_amount_probe")
    return wh.replace("cdm_fraud_amount_probe", fraud.fraud_amount_probe(_fact(spark, root), AS_OF))


def fraud_blocked_card_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each card's first run of failed withdrawals while blocked, closed or deleted, stored."""
    wh, fact, versions = _stored_fact_and_versions(spark, root, "fraud_blocked_card_attempts")
    with_state = jobs.card_state_at_txn(fraud.card_withdrawals(fact), versions)
    return wh.replace("cdm_fraud_blocked_card_attempts", fraud.fraud_blocked_card_attempts(with_state, AS_OF))


def _all_alerts(spark: SparkSession, root: str, job: str):
    wh, fact, versions = _stored_fact_and_versions(spark, root, job)
    with_state = jobs.card_state_at_txn(fraud.card_withdrawals(fact), versions)
    return wh, fraud.fraud_alerts(with_state, AS_OF)


def union_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts of the three detectors as (date, type) pairs."""
    _, alerts = _all_alerts(spark, root, "union_alerts")
    return fraud.union_alerts(alerts)


def fraud_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fraud mart: newly flagged cards per day and fraud type, stored."""
    wh, alerts = _all_alerts(spark, root, "fraud_daily")
    return wh.replace("dm_fraud_daily", fraud.fraud_daily(alerts)).orderBy("fraud_dt", "fraud_type")


def fraud_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three alert tables and the daily mart; all alerts in one table."""
    wh, fact, versions = _stored_fact_and_versions(spark, root, "fraud_mart_refresh")
    return jobs.fraud_mart_refresh(fact, versions, wh, AS_OF)


def _withdrawals_with_state(spark: SparkSession, root: str, job: str):
    wh, fact, versions = _stored_fact_and_versions(spark, root, job)
    return wh, wh.replace("withdrawal_card_state", jobs.card_state_at_txn(fraud.card_withdrawals(fact), versions))


def fraud_mart_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The counts that each of three successive loads changed in the daily mart.

    The first load knows the transactions that the warehouse has loaded and the card
    changes before 2026-09-15, the second all transactions and changes before 2026-10-15.
    """
    wh = _wh(spark, "fraud_mart_incremental")
    dims = dict(zip(jobs.ENTITIES, _entities(spark, root, *jobs.ENTITIES)))
    transactions, messages = _conformed(spark, root, "transaction"), _messages(spark, root)
    loaded = incremental.highest(_table(spark, root, "dwh_raw_transaction"), "txn_id") or 0
    loads = [(transactions.where(F.col("txn_id") <= loaded), dt.datetime(2026, 9, 15, tzinfo=UTC)),
             (transactions, dt.datetime(2026, 10, 15, tzinfo=UTC)), (transactions, None)]
    unread = messages
    for run, (known, until) in enumerate(loads, 1):
        # Each message is decoded once, by the first load that knows it.
        arrived = unread if until is None else unread.where(F.col("msg_ts") < stamp(until))
        landed = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(arrived, AS_OF)), AS_OF)
        landed.write.mode("append").parquet(wh.path("stg_cdc_card"))
        log = wh.read(spark, "stg_cdc_card", landed.schema)
        unread = messages if until is None else messages.where(F.col("msg_ts").isNull() | (F.col("msg_ts") >= stamp(until)))
        corrections = upkeep.update_fraud_mart(spark, known, log, dims, wh, AS_OF, run)
    return corrections


def fraud_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Case list for investigators: every separate incident on a card, per fraud type, stored."""
    wh, events = _withdrawals_with_state(spark, root, "fraud_incidents")
    return wh.replace("fraud_incidents", fraud.fraud_incidents(events))


def fraud_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Cards flagged, gained and lost for a grid of window lengths and minimum counts, before thresholds are changed."""
    _, events = _withdrawals_with_state(spark, root, "fraud_threshold_sweep")
    return fraud.threshold_sweep(events)


def card_velocity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily feature table per card for the fraud detectors, stored."""
    wh = _wh(spark, "card_velocity_daily")
    return wh.replace("card_velocity_daily", fraud.card_velocity_daily(_fact(spark, root)))


def terminal_fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Fraud alerts per terminal and day, with the cards involved."""
    _, alerts = _all_alerts(spark, root, "terminal_fraud_exposure")
    return fraud.terminal_exposure(alerts)


# ---------------------------------------------------------------- change data capture

def cdc_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """Change messages decoded into envelopes."""
    return cdc.cdc_unwrap(_messages(spark, root), AS_OF)


def cdc_route(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the transaction and card topics, classified by kind."""
    return _routed(spark, root)


def cdc_transaction_log(spark: SparkSession, root: str) -> DataFrame:
    """Captured transaction inserts appended to the transaction change log."""
    wh = _wh(spark, "cdc_transaction_log")
    log = cdc.cdc_transaction_log(_routed(spark, root), AS_OF)
    log.write.mode("append").parquet(wh.path("stg_cdc_transaction"))
    return spark.read.schema(log.schema).parquet(wh.path("stg_cdc_transaction"))


def cdc_card_log(spark: SparkSession, root: str) -> DataFrame:
    """Captured card changes appended to the card change log."""
    wh = _wh(spark, "cdc_card_log")
    log = cdc.cdc_card_log(_routed(spark, root), AS_OF)
    log.write.mode("append").parquet(wh.path("stg_cdc_card"))
    return spark.read.schema(log.schema).parquet(wh.path("stg_cdc_card"))


def cdc_decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction rows of the transaction change log."""
    return cdc.cdc_decode_transactions(cdc.cdc_transaction_log(_routed(spark, root), AS_OF))


def cdc_decode_cards(spark: SparkSession, root: str) -> DataFrame:
    """Typed card states of the card change log."""
    return cdc.cdc_decode_cards(cdc.cdc_card_log(_routed(spark, root), AS_OF))


def cdc_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Change messages that land in neither log, with the first rule each failed, stored as quarantine."""
    wh = _wh(spark, "cdc_rejected_messages")
    return wh.replace("cdc_quarantine", cdc.cdc_rejected_messages(_messages(spark, root), AS_OF))


def raw_transaction_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Captured transactions loaded by two successive runs: messages before 2026-10-25, then all."""
    wh = _wh(spark, "raw_transaction_cdc")
    messages = _messages(spark, root)
    jobs.load_captured_transactions(spark, messages.where(F.col("msg_ts") < stamp(FIRST_CDC_RUN)), wh,
                                    FIRST_CDC_RUN)
    return jobs.load_captured_transactions(spark, messages, wh, AS_OF)


def cdc_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The change-data job's fact, built from captured transactions."""
    wh = _wh(spark, "cdc_refresh")
    return jobs.cdc_refresh(spark, _messages(spark, root), _src(root), wh, AS_OF)


def card_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Card versions from the landed card log, built on 2026-10-20 and then refreshed for the cards with new log positions."""
    wh = _wh(spark, "card_history")
    # Of the rows landed at one log position the first by this order counts.
    log = _table(spark, root, "dwh_cdc_card_log").where(F.col("op").isin(list(cdc.CARD_OPS))).select(
        "kafka_partition", "kafka_offset", "ingested_at", "src_ts", "op", "card_id", "payload_before", "payload_after")
    first_run = dt.datetime(2026, 10, 20, tzinfo=UTC)
    jobs.refresh_card_versions(spark, log.where(F.col("ingested_at") < F.lit(first_run).cast("timestamp")), wh, first_run)
    return jobs.refresh_card_versions(spark, log, wh, AS_OF)


def cdc_refresh_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """The change-data job over the landed logs, run on 2026-10-20 and again on all rows; the fact after the second run."""
    wh = _wh(spark, "cdc_refresh_from_logs")
    transactions, cards = _table(spark, root, "dwh_cdc_transaction_log"), _table(spark, root, "dwh_cdc_card_log")
    landed = F.col("ingested_at") < stamp(FIRST_LOG_RUN)
    jobs.cdc_refresh_from_logs(spark, transactions.where(landed), cards.where(landed), _src(root), wh, FIRST_LOG_RUN)
    return jobs.cdc_refresh_from_logs(spark, transactions, cards, _src(root), wh, AS_OF)


# ---------------------------------------------------------------- monitoring


def reconcile_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Where the raw transactions and their source disagree; the missing ones are loaded and the findings stored."""
    wh = _wh(spark, "reconcile_transactions")
    source, raw = _conformed(spark, root, "transaction"), _table(spark, root, "dwh_raw_transaction")
    compared = ("card_id", "terminal_id", "txn_ts", "amount", "currency_code", "txn_type", "status")
    findings = wh.replace("transaction_audit", incremental.reconcile(source, raw, "txn_id", compared))
    missing = source.join(findings.where("issue = 'missing'").select("txn_id"), "txn_id", "left_semi")
    wh.replace("raw_transaction", raw.unionByName(warehouse.raw_snapshot(missing, AS_OF).select(*raw.columns)))
    return findings


def reconcile_cards(spark: SparkSession, root: str) -> DataFrame:
    """Where the raw cards and the card history disagree with the source on 2026-10-30; the raw cards are repaired."""
    wh = _wh(spark, "reconcile_cards")
    source = _conformed(spark, root, "card")
    wh.merge("raw_card", incremental.merge_changed(source, _table(spark, root, "dwh_raw_card"), "card_id", AS_OF), "card_id")
    return jobs.reconcile_cards(source, _card_versions(spark, root), wh, dt.datetime(2026, 10, 30, tzinfo=UTC))


# ---------------------------------------------------------------- lifecycle

def _entities(spark: SparkSession, root: str, *names: str):
    return [extract_snapshot(spark, _src(root), n) for n in names]


def active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards that can transact."""
    use_utc(spark)
    return lifecycle.active_cards(*_entities(spark, root, "card", "account", "customer"))


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in service."""
    use_utc(spark)
    return lifecycle.active_accounts(*_entities(spark, root, "account", "customer"))


def customers_without_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Undeleted customers without an active account."""
    use_utc(spark)
    return lifecycle.customers_without_active_accounts(*_entities(spark, root, "customer", "account"))


def close_accounts_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Close deleted customers' accounts and their active cards; both tables stored."""
    wh = _wh(spark, "close_accounts_cascade")
    account, card, customer = _entities(spark, root, "account", "card", "customer")
    new_account, new_card = lifecycle.close_accounts_cascade(account, card, customer, AS_OF)
    acc = wh.replace("account", new_account)
    crd = wh.replace("card", new_card)
    cols = ("status", "is_deleted", "closed_at", "updated_at")
    return (acc.select(F.lit("account").alias("entity"), F.col("account_id").alias("id"), *cols)
            .unionByName(crd.select(F.lit("card").alias("entity"), F.col("card_id").alias("id"), *cols)))


def block_cards(spark: SparkSession, root: str) -> DataFrame:
    """Block the cards flagged for rapid withdrawals; card table stored."""
    wh = _wh(spark, "block_cards")
    flagged = fraud.fraud_rapid_withdrawals(_fact(spark, root), AS_OF).select("card_id")
    (card,) = _entities(spark, root, "card")
    return wh.replace("card", lifecycle.block_cards(card, flagged, AS_OF))


def close_cards(spark: SparkSession, root: str) -> DataFrame:
    """Close active cards left on closed or deleted accounts; card table stored."""
    wh = _wh(spark, "close_cards")
    card, account = _entities(spark, root, "card", "account")
    return wh.replace("card", lifecycle.close_cards(card, account, AS_OF))


def delete_customers(spark: SparkSession, root: str) -> DataFrame:
    """Soft-delete customers without an active account; customer table stored."""
    wh = _wh(spark, "delete_customers")
    customer, account = _entities(spark, root, "customer", "account")
    return wh.replace("customer", lifecycle.delete_customers(customer, account, AS_OF))


def retire_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Retire out-of-service terminals; terminal table stored."""
    wh = _wh(spark, "retire_terminals")
    (terminal,) = _entities(spark, root, "terminal")
    return wh.replace("terminal", lifecycle.retire_terminals(terminal, AS_OF))


def sample_active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Ten active cards drawn at random, repeatably for seed 7."""
    return lifecycle.sample_k(active_cards(spark, root), SAMPLE_K, "card_id", SAMPLE_SEED).select("card_id")


# ---------------------------------------------------------------- scheduled jobs

def _load_dim(spark: SparkSession, root: str, entity: str) -> DataFrame:
    wh = _wh(spark, f"load_{entity}_dim")
    return jobs.load_dimension(spark, _src(root), entity, wh, AS_OF)


def load_customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot task for customers: staged, raw and dimension tables replaced."""
    return _load_dim(spark, root, "customer")


def load_account_dim(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot task for accounts."""
    return _load_dim(spark, root, "account")


def load_card_dim(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot task for cards."""
    return _load_dim(spark, root, "card")


def load_terminal_dim(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot task for terminals."""
    return _load_dim(spark, root, "terminal")


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled snapshot load, continuing from the warehouse's stored raw transactions and ledger."""
    wh = _wh(spark, "snapshot_refresh")
    wh.replace("raw_transaction", _table(spark, root, "dwh_raw_transaction"))
    wh.replace("ctl_load_ledger", _table(spark, root, "load_ledger"))
    return jobs.snapshot_refresh(spark, _src(root), wh, AS_OF)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled incremental refresh, continuing from the warehouse's stored raw cards and transactions."""
    wh = _wh(spark, "incremental_refresh")
    wh.replace("raw_card", _table(spark, root, "dwh_raw_card"))
    wh.replace("raw_transaction", _table(spark, root, "dwh_raw_transaction"))
    return jobs.incremental_refresh(spark, _src(root), _messages(spark, root), wh, AS_OF)
