"""Declared schemas of the source tables, the change topic and warehouse state.

Tables are always read with these schemas, never inferred, so a wrong file
fails fast instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS, _B, _I, _D = T.LongType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.DateType()
MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = _struct(
    ("customer_id", _L), ("customer_uuid", _S), ("full_name", _S), ("birth_date", _D),
    ("email", _S), ("phone", _S), ("city", _S), ("created_at", _TS), ("updated_at", _TS),
    ("is_deleted", _B),
)
ACCOUNT = _struct(
    ("account_id", _L), ("account_number", _S), ("customer_id", _L), ("currency_code", _S),
    ("opened_at", _TS), ("closed_at", _TS), ("status", _S), ("daily_transfer_limit", MONEY),
    ("created_at", _TS), ("updated_at", _TS), ("is_deleted", _B),
)
CARD = _struct(
    ("card_id", _L), ("card_number", _S), ("account_id", _L), ("status", _S),
    ("opened_at", _TS), ("closed_at", _TS), ("created_at", _TS), ("updated_at", _TS),
    ("is_deleted", _B),
)
TERMINAL = _struct(
    ("terminal_id", _L), ("terminal_code", _S), ("city", _S), ("country", _S),
    ("latitude", COORD), ("longitude", COORD), ("created_at", _TS), ("updated_at", _TS),
    ("is_working", _B), ("is_deleted", _B),
)
TRANSACTION = _struct(
    ("txn_id", _L), ("card_id", _L), ("terminal_id", _L), ("txn_ts", _TS), ("amount", MONEY),
    ("currency_code", _S), ("txn_type", _S), ("status", _S),
)

CDC_MESSAGES = _struct(
    ("topic", _S), ("partition", _I), ("offset", _L), ("msg_key", _S), ("value", _S), ("msg_ts", _TS),
)
CONSUMER_COMMITS = _struct(
    ("group_id", _S), ("topic", _S), ("partition", _I), ("committed_offset", _L), ("commit_ts", _TS),
)
LOAD_LEDGER = _struct(("process_name", _S), ("src_table", _S), ("last_id", _L), ("updated_at", _TS))

RAW_CARD = _struct(
    ("card_id", _L), ("card_number", _S), ("account_id", _L), ("status", _S),
    ("opened_at", _TS), ("closed_at", _TS), ("created_at", _TS), ("updated_at", _TS),
    ("is_deleted", _I), ("loaded_at", _TS),
)
RAW_TRANSACTION = _struct(
    ("txn_id", _L), ("card_id", _L), ("terminal_id", _L), ("txn_ts", _TS), ("amount", MONEY),
    ("currency_code", _S), ("txn_type", _S), ("status", _S), ("loaded_at", _TS),
)
CARD_LOG = _struct(
    ("kafka_partition", _I), ("kafka_offset", _L), ("op", _S), ("card_id", _L), ("payload_before", _S), ("payload_after", _S),
    ("src_ts", _TS), ("ingested_at", _TS),
)
TRANSACTION_LOG = _struct(
    ("kafka_partition", _I), ("kafka_offset", _L), ("op", _S), ("txn_id", _L), ("payload_after", _S), ("src_ts", _TS),
    ("ingested_at", _TS),
)
DAILY_ALERT = _struct(("fraud_dt", _D), ("fraud_type", _S))
FRAUD_CORRECTION = _struct(
    ("run", _I), ("fraud_dt", _D), ("fraud_type", _S), ("cnt_before", _L), ("cnt_after", _L),
)

# Source entity name -> (table schema, key column).
SOURCES = {
    "customer": (CUSTOMER, "customer_id"),
    "account": (ACCOUNT, "account_id"),
    "card": (CARD, "card_id"),
    "terminal": (TERMINAL, "terminal_id"),
    "transaction": (TRANSACTION, "txn_id"),
}

# Stored table name -> declared schema, for the tables a bank folder holds.
TABLES = {
    "bank_customer": CUSTOMER,
    "bank_account": ACCOUNT,
    "bank_card": CARD,
    "bank_terminal": TERMINAL,
    "bank_transaction": TRANSACTION,
    "cdc_messages": CDC_MESSAGES,
    "consumer_commits": CONSUMER_COMMITS,
    "load_ledger": LOAD_LEDGER,
    "dwh_raw_card": RAW_CARD,
    "dwh_raw_transaction": RAW_TRANSACTION,
    "dwh_cdc_card_log": CARD_LOG,
    "dwh_cdc_transaction_log": TRANSACTION_LOG,
}
