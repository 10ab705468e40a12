"""Entity lifecycle: which cards, accounts and customers are in service, and keyed status updates.

Eligibility is expressed with semi and anti joins; updates are a left join of
the table to the set of keys to change, so every row comes back, changed or
not, in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import not_true, stamp

ACTIVE = "active"


def _in_service(df: DataFrame) -> Column:
    """Status exactly 'active' and not deleted (a NULL flag is not deleted)."""
    return (F.col("status") == ACTIVE) & not_true(F.col("is_deleted"))


def active_accounts(account: DataFrame, customer: DataFrame) -> DataFrame:
    """Active, undeleted accounts whose customer exists and is not deleted."""
    live_customers = customer.where(not_true(F.col("is_deleted"))).select("customer_id")
    return (account.where(_in_service(account)).join(live_customers, "customer_id", "left_semi")
            .select("account_id", "customer_id"))


def active_cards(card: DataFrame, account: DataFrame, customer: DataFrame) -> DataFrame:
    """Active, undeleted cards on an active, undeleted account of an undeleted customer.

    Statuses compare exactly, so 'ACTIVE' does not count.
    """
    accounts = active_accounts(account, customer)
    return (card.where(_in_service(card)).select("card_id", "account_id")
            .join(accounts, "account_id", "inner")
            .select("card_id", "account_id", "customer_id"))


def customers_without_active_accounts(customer: DataFrame, account: DataFrame) -> DataFrame:
    """Undeleted customers with no active, undeleted account; customers with no accounts included."""
    holders = account.where(_in_service(account)).select("customer_id")
    return (customer.where(not_true(F.col("is_deleted"))).join(holders, "customer_id", "left_anti")
            .select("customer_id"))


def apply_status_change(df: DataFrame, ids: DataFrame, key: str, change: Mapping[str, Column]) -> DataFrame:
    """Every row of ``df``; rows whose ``key`` is in ``ids`` get the values in ``change``.

    Column order and all other values are kept. ``ids`` may repeat keys.
    """
    hits = ids.select(key).where(F.col(key).isNotNull()).dropDuplicates([key]).withColumn("_hit", F.lit(True))
    joined = df.join(hits, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        (F.when(hit, change[c].cast(df.schema[c].dataType)).otherwise(F.col(c)) if c in change else F.col(c)).alias(c)
        for c in df.columns])


def _closing(now: dt.datetime) -> dict[str, Column]:
    return {"status": F.lit("closed"), "is_deleted": F.lit(True), "closed_at": stamp(now), "updated_at": stamp(now)}


def close_accounts_cascade(account: DataFrame, card: DataFrame, customer: DataFrame,
                           now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Close the accounts of deleted customers and, with them, their active undeleted cards.

    Returns the updated (account, card) tables. Closed accounts and their
    closed cards get status 'closed', ``is_deleted`` true, ``closed_at`` and
    ``updated_at`` now; blocked cards stay as they are.
    """
    deleted_customers = customer.where(F.col("is_deleted") == F.lit(True)).select("customer_id")
    closing_accounts = account.join(deleted_customers, "customer_id", "left_semi").select("account_id")
    new_account = apply_status_change(account, closing_accounts, "account_id", _closing(now))
    closing_cards = (card.where(_in_service(card)).join(closing_accounts, "account_id", "left_semi")
                     .select("card_id"))
    new_card = apply_status_change(card, closing_cards, "card_id", _closing(now))
    return new_account, new_card


def block_cards(card: DataFrame, flagged: DataFrame, now: dt.datetime) -> DataFrame:
    """Every card; those in ``flagged`` (by card_id) get status 'blocked' and ``updated_at`` now."""
    return apply_status_change(card, flagged, "card_id", {"status": F.lit("blocked"), "updated_at": stamp(now)})


def close_cards(card: DataFrame, account: DataFrame, now: dt.datetime) -> DataFrame:
    """Every card; active undeleted cards on a closed or deleted account are closed."""
    ended = account.where((F.col("status") == "closed") | (F.col("is_deleted") == F.lit(True))).select("account_id")
    closing = card.where(_in_service(card)).join(ended, "account_id", "left_semi").select("card_id")
    return apply_status_change(card, closing, "card_id", _closing(now))


def delete_customers(customer: DataFrame, account: DataFrame, now: dt.datetime) -> DataFrame:
    """Every customer; those without an active account get ``is_deleted`` true and ``updated_at`` now."""
    leaving = customers_without_active_accounts(customer, account)
    return apply_status_change(customer, leaving, "customer_id",
                               {"is_deleted": F.lit(True), "updated_at": stamp(now)})


def retire_terminals(terminal: DataFrame, now: dt.datetime) -> DataFrame:
    """Every terminal; out-of-service ones not yet deleted become deleted and not working."""
    retiring = (F.col("is_working") == F.lit(False)) & not_true(F.col("is_deleted"))
    change = {"is_working": F.lit(False), "is_deleted": F.lit(True), "updated_at": stamp(now)}
    return terminal.select(*[
        (F.when(retiring, change[c]).otherwise(F.col(c)) if c in change else F.col(c)).alias(c)
        for c in terminal.columns])


def sample_k(df: DataFrame, k: int, key: str, seed: int) -> DataFrame:
    """``min(k, n)`` distinct rows drawn without replacement, the same for the same seed.

    Each row's rank is the MD5 of ``"<seed>-<key>"``, which is uniform and
    independent of the row's position; the plan is a distributed top-k, so no
    more than ``k`` rows per task reach the final merge.
    """
    rank = F.md5(F.concat_ws("-", F.lit(str(seed)), F.col(key).cast("string")))
    return df.dropDuplicates([key]).orderBy(rank, F.col(key)).limit(int(k))
