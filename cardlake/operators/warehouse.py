"""Staging, dimensions and the enriched transaction fact.

Layers: a source table is *conformed* to warehouse types (stg), copied or
merged into a raw table stamped with its load time, and projected into a
current-state dimension. The fact joins each transaction to its card, account,
customer and terminal as they are now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import WITHDRAWAL_TYPES, flag, is_withdrawal, not_true, stamp, whole_seconds

# Decimal source columns that the warehouse keeps as double (terminal coordinates).
DOUBLE_COLUMNS = ("latitude", "longitude")

# Business columns of each current-state dimension, in stored order.
DIMENSION_COLUMNS = {
    "customer": ("customer_id", "customer_uuid", "full_name", "birth_date", "email", "phone", "city", "is_deleted"),
    "account": ("account_id", "account_number", "customer_id", "currency_code", "opened_at", "closed_at",
                "status", "daily_transfer_limit", "is_deleted"),
    "card": ("card_id", "card_number", "account_id", "status", "opened_at", "closed_at", "is_deleted"),
    "terminal": ("terminal_id", "terminal_code", "city", "country", "latitude", "longitude", "is_working",
                 "is_deleted"),
}

FACT_COLUMNS = ("txn_id", "txn_ts", "amount", "currency_code", "card_id", "card_number", "account_id",
                "account_number", "customer_id", "customer_city", "terminal_id", "terminal_city",
                "txn_type", "status", "loaded_at")


def conform_source(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Stage a source table in warehouse types, plus ``extracted_at = now``.

    Timestamps are cut to whole seconds, booleans become int 1/0 and terminal
    coordinates become double; every other value, NULLs and text included, is
    unchanged. Column order is kept.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = whole_seconds(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = flag(c)
        elif f.name in DOUBLE_COLUMNS:
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols, stamp(now).alias("extracted_at"))


def stg_view(stg: DataFrame) -> DataFrame:
    """Business columns of a staged table, without its extraction stamp."""
    return stg.drop("extracted_at")


def raw_snapshot(stg: DataFrame, now: dt.datetime) -> DataFrame:
    """A staged table in full, stamped with ``loaded_at = now`` instead of ``extracted_at``."""
    return stg.drop("extracted_at").withColumn("loaded_at", stamp(now))


def dimension(raw: DataFrame, entity: str, now: dt.datetime) -> DataFrame:
    """Current-state dimension of ``entity`` from its raw table, restamped.

    Source timestamps and the earlier ``loaded_at`` are dropped; soft-deleted
    rows stay, flagged.
    """
    return raw.select(*DIMENSION_COLUMNS[entity], stamp(now).alias("loaded_at"))


def latest_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ("updated_at", "loaded_at")) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``, by default the last updated, then last loaded.

    Built as an aggregate (``max_by``), so repeated keys collapse map-side
    before the shuffle instead of piling into one window partition.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(key)
            .agg(F.max_by(packed, F.struct(*order, F.hash(packed))).alias("_row"))
            .select(key, *[F.col("_row." + c).alias(c) for c in others]))


def fact_atm_transaction(txn: DataFrame, card: DataFrame, account: DataFrame, customer: DataFrame,
                         terminal: DataFrame, now: dt.datetime) -> DataFrame:
    """Wide transaction fact: each transaction with its dimensions' current attributes.

    One row per transaction row. The card, account and customer are looked up
    in a chain: a miss gives NULL for its columns and for every lookup behind
    it; a NULL terminal finds nothing. Soft-deleted rows are found like others.
    The dimensions must hold one row per key (see ``latest_per_key``).

    Plan: the card chain (card -> account -> customer) is joined first, on the
    dimension side, so that the large transaction table is shuffled once on
    ``card_id``. Each task holds its share of the cards in a hash table, so
    transactions need no sort, and a hot card's take no memory. How the other
    tables are joined is left to Spark's own size estimates.
    """
    accounts = account.select("account_id", "account_number", F.col("customer_id").alias("acct_customer_id"))
    customers = customer.select(F.col("customer_id").alias("cust_id"), F.col("city").alias("customer_city"))
    card_chain = (card.select(F.col("card_id").alias("c_card_id"), "card_number",
                              F.col("account_id").alias("c_account_id"))
                  .join(accounts, F.col("c_account_id") == F.col("account_id"), "left")
                  .join(customers, F.col("acct_customer_id") == F.col("cust_id"), "left")
                  .select("c_card_id", "card_number", "account_id", "account_number",
                          F.col("cust_id").alias("customer_id"), "customer_city"))
    terminals = terminal.select(F.col("terminal_id").alias("t_terminal_id"), F.col("city").alias("terminal_city"))
    t = txn.select("txn_id", "txn_ts", "amount", "currency_code", F.col("card_id").alias("txn_card_id"),
                   F.col("terminal_id").alias("txn_terminal_id"), "txn_type", "status")
    joined = (t.join(card_chain.hint("shuffle_hash"), F.col("txn_card_id") == F.col("c_card_id"), "left")
              .join(terminals, F.col("txn_terminal_id") == F.col("t_terminal_id"), "left"))
    return joined.select(
        "txn_id", whole_seconds(F.col("txn_ts")).alias("txn_ts"), F.col("amount").cast("double").alias("amount"),
        "currency_code", F.col("c_card_id").alias("card_id"), "card_number", "account_id", "account_number",
        "customer_id", "customer_city", F.col("t_terminal_id").alias("terminal_id"), "terminal_city",
        "txn_type", "status", stamp(now).alias("loaded_at"))


def withdrawals(fact: DataFrame, types=WITHDRAWAL_TYPES) -> DataFrame:
    """Cash withdrawals, whatever the spelling case of the transaction type."""
    return fact.where(is_withdrawal(F.col("txn_type"), types))


def working_terminals(terminal: DataFrame) -> DataFrame:
    """Terminals in service: working and not deleted (a NULL flag is not deleted)."""
    return terminal.where(F.col("is_working") & not_true(F.col("is_deleted")))
