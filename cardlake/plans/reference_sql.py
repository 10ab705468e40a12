"""Reference SQL (DuckDB) for the registered queries, used to test them.

Each constant states, over the same tables registered as views under their own
names, what one query in :mod:`cardlake.plans.queries` returns. The formulations
are deliberately different from the Spark plans: detectors are brute-force
self-joins rather than sliding windows, versions use a plain ``lead`` over the
whole key, and the as-of lookup is a range join. Timestamps come out as
``TIMESTAMPTZ``; JSON columns should be compared as parsed JSON.
"""

from __future__ import annotations

# The run every registered query replays, and the earlier of two change-data runs.
NOW = "TIMESTAMPTZ '2026-11-02 00:00:00+00'"
FIRST_CDC_RUN = "TIMESTAMPTZ '2026-10-25 00:00:00+00'"
# End of the validity of a card's current version.
OPEN_END = "TIMESTAMPTZ '2999-12-31 00:00:00+00'"
# Withdrawal types and successful statuses, compared upper-cased.
WITHDRAWAL = "upper(txn_type) IN ('CASH_OUT', 'ATM_WITHDRAWAL', 'CASH_WITHDRAWAL')"
SUCCESS = "coalesce(upper(status) IN ('APPROVED', 'SUCCESS'), false)"
INT_TYPES = "('UBIGINT', 'BIGINT')"


def _fact_cte(txn: str = "bank_transaction", card: str = "bank_card", account: str = "bank_account",
              customer: str = "bank_customer", terminal: str = "bank_terminal", name: str = "fact") -> str:
    return f"""{name} AS (
  SELECT t.txn_id, date_trunc('second', t.txn_ts) AS txn_ts, CAST(t.amount AS DOUBLE) AS amount, t.currency_code,
         c.card_id, c.card_number, a.account_id, a.account_number, cu.customer_id, cu.city AS customer_city,
         te.terminal_id, te.city AS terminal_city, t.txn_type, t.status, {NOW} AS loaded_at
  FROM {txn} t
  LEFT JOIN {card} c ON c.card_id = t.card_id
  LEFT JOIN {account} a ON a.account_id = c.account_id
  LEFT JOIN {customer} cu ON cu.customer_id = a.customer_id
  LEFT JOIN {terminal} te ON te.terminal_id = t.terminal_id)"""


FACT = _fact_cte()


def _envelope_ctes(messages: str = "cdc_messages", now: str = NOW) -> str:
    """Decoded envelopes of every message, with the reason it is not a change event."""
    return f"""cdc_guard AS (
  SELECT topic, "partition", "offset", msg_ts, CASE WHEN json_valid(value) THEN value END AS vj FROM {messages}),
cdc_obj AS (SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS obj FROM cdc_guard),
cdc_wrap AS (SELECT *, coalesce(list_contains(json_keys(obj), 'payload'), false) AS wrapped FROM cdc_obj),
cdc_env0 AS (SELECT *, CASE WHEN wrapped THEN json_extract(obj, '$.payload') ELSE CAST(obj AS JSON) END AS env0
             FROM cdc_wrap),
cdc_env AS (SELECT *, CASE WHEN json_type(env0) = 'OBJECT' THEN env0 END AS env FROM cdc_env0),
envelopes AS (
  SELECT topic, "partition", "offset", msg_ts,
         CASE WHEN obj IS NULL THEN 'not_json_object' WHEN wrapped AND env IS NULL THEN 'bad_payload'
              WHEN env->>'op' IS NULL THEN 'no_op' END AS env_reason,
         env->>'op' AS op,
         CASE WHEN coalesce(json_type(env, '$.before'), 'NULL') = 'NULL' THEN '{{}}'
              ELSE CAST(json_extract(env, '$.before') AS VARCHAR) END AS "before",
         CASE WHEN coalesce(json_type(env, '$.after'), 'NULL') = 'NULL' THEN '{{}}'
              ELSE CAST(json_extract(env, '$.after') AS VARCHAR) END AS "after",
         CASE WHEN json_type(env, '$.ts_ms') IN {INT_TYPES} AND TRY_CAST(env->>'ts_ms' AS BIGINT) IS NOT NULL
              THEN epoch_ms(TRY_CAST(env->>'ts_ms' AS BIGINT)) AT TIME ZONE 'UTC' ELSE {now} END AS src_ts,
         CASE WHEN ends_with(topic, '.transaction') THEN 'transaction'
              WHEN ends_with(topic, '.card') THEN 'card' END AS kind
  FROM cdc_env),
unwrapped AS (SELECT * FROM envelopes WHERE env_reason IS NULL),
routed AS (SELECT * FROM unwrapped WHERE kind IS NOT NULL)"""


def _json_long(image: str, key: str) -> str:
    return (f"CASE WHEN json_type({image}, '$.{key}') IN {INT_TYPES} "
            f"THEN TRY_CAST(json_extract_string({image}, '$.{key}') AS BIGINT) END")


def _json_time(image: str, key: str) -> str:
    return (f"date_trunc('second', CASE WHEN json_type({image}, '$.{key}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string({image}, '$.{key}') AS TIMESTAMPTZ) END)")


def _log_ctes(now: str = NOW) -> str:
    """The transaction and card change logs over ``routed``."""
    return f"""txn_log AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, op,
         coalesce({_json_long('"after"', 'txn_id')}, {_json_long('"before"', 'txn_id')}) AS txn_id,
         CASE WHEN json_type("after") = 'OBJECT' AND len(json_keys("after")) > 0 THEN "after" ELSE "before" END
           AS payload_after,
         src_ts, {now} AS ingested_at
  FROM routed WHERE kind = 'transaction' AND op IN ('r', 'c')
    AND coalesce({_json_long('"after"', 'txn_id')}, {_json_long('"before"', 'txn_id')}) IS NOT NULL),
card_log AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, op,
         coalesce({_json_long('"after"', 'card_id')}, {_json_long('"before"', 'card_id')}) AS card_id,
         "before" AS payload_before, "after" AS payload_after, src_ts, {now} AS ingested_at
  FROM routed WHERE kind = 'card' AND op IN ('r', 'c', 'u', 'd')
    AND coalesce({_json_long('"after"', 'card_id')}, {_json_long('"before"', 'card_id')}) IS NOT NULL)"""


DECODED_TRANSACTIONS = f"""decoded_txn AS (
  SELECT kafka_partition, kafka_offset, op, txn_id,
         {_json_long('payload_after', 'card_id')} AS card_id,
         {_json_long('payload_after', 'terminal_id')} AS terminal_id,
         {_json_time('payload_after', 'txn_ts')} AS txn_ts,
         CASE WHEN json_type(payload_after, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(payload_after, '$.amount') AS DECIMAL(18, 2)) END AS amount,
         json_extract_string(payload_after, '$.currency_code') AS currency_code,
         json_extract_string(payload_after, '$.txn_type') AS txn_type,
         json_extract_string(payload_after, '$.status') AS status, src_ts
  FROM txn_log WHERE op IN ('r', 'c'))"""

DECODED_CARDS = f"""card_img AS (
  SELECT *, CASE WHEN op = 'd' THEN payload_before ELSE payload_after END AS img
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM card_log)),
decoded_cards AS (
  SELECT card_id, op, json_extract_string(img, '$.card_number') AS card_number,
         {_json_long('img', 'account_id')} AS account_id, json_extract_string(img, '$.status') AS status,
         {_json_time('img', 'opened_at')} AS opened_at, {_json_time('img', 'closed_at')} AS closed_at,
         CASE WHEN op = 'd' OR coalesce(lower(trim(json_extract_string(img, '$.is_deleted'))) IN ('true', '1'), false)
              THEN 1 ELSE 0 END AS is_deleted,
         src_ts, kafka_partition, kafka_offset
  FROM card_img)"""

SCD2_CTE = f"""scd2_next AS (
  SELECT *, lead(src_ts) OVER (PARTITION BY card_id ORDER BY src_ts, kafka_partition, kafka_offset) AS nxt
  FROM decoded_cards),
scd2 AS (
  SELECT CAST(kafka_partition AS BIGINT) * 140737488355328 + kafka_offset AS card_sk,
         card_id, card_number, account_id, status, opened_at, closed_at, is_deleted,
         src_ts AS valid_from, coalesce(nxt, {OPEN_END}) AS valid_to, CASE WHEN nxt IS NULL THEN 1 ELSE 0 END AS is_current,
         src_ts, kafka_partition, kafka_offset, {NOW} AS loaded_at
  FROM scd2_next)"""

CDC_TO_SCD2 = f"{_envelope_ctes()},\n{_log_ctes()},\n{DECODED_CARDS},\n{SCD2_CTE}"

CARD_STATE = f"""card_state AS (
  SELECT f.*, coalesce(v.status, 'UNKNOWN') AS card_status_at_txn, coalesce(v.is_deleted, 0) AS card_is_deleted
  FROM fact f LEFT JOIN scd2 v
    ON v.card_id = f.card_id AND v.valid_from <= f.txn_ts AND f.txn_ts < v.valid_to)"""


def _first_hits(events: str, win: int, measures: str, condition: str, extra_cols: tuple[str, ...],
                fraud_type: str, name: str) -> str:
    """A detector as a self-join: each event against the same card's events up to ``win`` seconds later."""
    anchor_extra = "".join(f", a.{c}" for c in extra_cols)
    extra = "".join(f", {c}" for c in extra_cols)
    return f"""{name}_ev AS (SELECT * FROM {events}),
{name}_win AS (
  SELECT a.txn_id, a.txn_ts, a.card_id, a.card_number, a.terminal_id{anchor_extra}, {measures}
  FROM {name}_ev a JOIN {name}_ev b
    ON a.card_id = b.card_id AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + {win}
  GROUP BY ALL),
{name} AS (
  SELECT CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS fraud_dt, txn_ts AS fraud_ts, txn_id AS fraud_txn_id, card_id,
         card_number, terminal_id{extra}, '{fraud_type}' AS fraud_type, {NOW} AS loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY txn_ts, txn_id) AS rn
        FROM {name}_win WHERE {condition}) WHERE rn = 1)"""


RAPID_CTE = _first_hits(
    f"fact WHERE card_id IS NOT NULL AND {WITHDRAWAL} AND {SUCCESS}", 1200,
    "count(*) AS n, count(DISTINCT b.terminal_id) AS nt", "n >= 4 AND nt >= 3", (), "rapid_withdrawals", "rapid")
PROBE_CTE = _first_hits(
    f"fact WHERE card_id IS NOT NULL AND {WITHDRAWAL}", 600,
    f"count(*) FILTER (WHERE b.amount <= 10) AS n_small, "
    f"coalesce(bool_or(b.amount >= 5000 AND coalesce(upper(b.status) IN ('APPROVED', 'SUCCESS'), false)), false) AS big",
    "n_small >= 3 AND big", (), "amount_probe", "probe")
BLOCKED_CTE = _first_hits(
    f"card_state WHERE card_id IS NOT NULL AND {WITHDRAWAL} AND NOT ({SUCCESS}) "
    f"AND (upper(card_status_at_txn) IN ('BLOCKED', 'CLOSED') OR card_is_deleted = 1)", 600,
    "count(*) AS n", "n >= 3", ("card_status_at_txn",), "blocked_card_attempts", "blocked")

ALL_DETECTORS = f"{FACT},\n{CDC_TO_SCD2},\n{CARD_STATE},\n{RAPID_CTE},\n{PROBE_CTE},\n{BLOCKED_CTE}"
UNION_ALERTS_CTE = """union_alerts AS (
  SELECT fraud_dt, fraud_type FROM rapid UNION ALL SELECT fraud_dt, fraud_type FROM probe
  UNION ALL SELECT fraud_dt, fraud_type FROM blocked)"""
MART_SELECT = ("SELECT fraud_dt, fraud_type, count(*) AS fraud_cnt FROM union_alerts "
               "GROUP BY fraud_dt, fraud_type ORDER BY fraud_dt, fraud_type")


def _conformed(table: str, columns: str) -> str:
    return f"SELECT {columns}, {NOW} AS extracted_at FROM {table}"


def _ts(c: str) -> str:
    return f"date_trunc('second', {c}) AS {c}"


def _flag(c: str) -> str:
    return f"CAST({c} AS INTEGER) AS {c}"


STG_CUSTOMER_COLUMNS = (f"customer_id, customer_uuid, full_name, birth_date, email, phone, city, {_ts('created_at')}, "
                        f"{_ts('updated_at')}, {_flag('is_deleted')}")
STG_ACCOUNT_COLUMNS = (f"account_id, account_number, customer_id, currency_code, {_ts('opened_at')}, "
                       f"{_ts('closed_at')}, status, daily_transfer_limit, {_ts('created_at')}, {_ts('updated_at')}, "
                       f"{_flag('is_deleted')}")
STG_CARD_COLUMNS = (f"card_id, card_number, account_id, status, {_ts('opened_at')}, {_ts('closed_at')}, "
                    f"{_ts('created_at')}, {_ts('updated_at')}, {_flag('is_deleted')}")
STG_TERMINAL_COLUMNS = (f"terminal_id, terminal_code, city, country, CAST(latitude AS DOUBLE) AS latitude, "
                        f"CAST(longitude AS DOUBLE) AS longitude, {_ts('created_at')}, {_ts('updated_at')}, "
                        f"{_flag('is_working')}, {_flag('is_deleted')}")
STG_TRANSACTION_COLUMNS = (f"txn_id, card_id, terminal_id, {_ts('txn_ts')}, amount, currency_code, txn_type, status")

CONFORM_CUSTOMER = _conformed("bank_customer", STG_CUSTOMER_COLUMNS)
CONFORM_ACCOUNT = _conformed("bank_account", STG_ACCOUNT_COLUMNS)
CONFORM_CARD = _conformed("bank_card", STG_CARD_COLUMNS)
CONFORM_TERMINAL = _conformed("bank_terminal", STG_TERMINAL_COLUMNS)
CONFORM_TRANSACTION = _conformed("bank_transaction", STG_TRANSACTION_COLUMNS)
STG_VIEW = f"SELECT {STG_TRANSACTION_COLUMNS} FROM bank_transaction"
RAW_SNAPSHOT = f"SELECT {STG_TERMINAL_COLUMNS}, {NOW} AS loaded_at FROM bank_terminal"
RAW_CUSTOMER = f"SELECT {STG_CUSTOMER_COLUMNS}, {NOW} AS loaded_at FROM bank_customer"
RAW_ACCOUNT = f"SELECT {STG_ACCOUNT_COLUMNS}, {NOW} AS loaded_at FROM bank_account"
RAW_TERMINAL = RAW_SNAPSHOT

DIM_CUSTOMER = (f"SELECT customer_id, customer_uuid, full_name, birth_date, email, phone, city, "
                f"{_flag('is_deleted')}, {NOW} AS loaded_at FROM bank_customer")
DIM_ACCOUNT = (f"SELECT account_id, account_number, customer_id, currency_code, {_ts('opened_at')}, "
               f"{_ts('closed_at')}, status, daily_transfer_limit, {_flag('is_deleted')}, {NOW} AS loaded_at "
               f"FROM bank_account")
DIM_CARD = (f"SELECT card_id, card_number, account_id, status, {_ts('opened_at')}, {_ts('closed_at')}, "
            f"{_flag('is_deleted')}, {NOW} AS loaded_at FROM bank_card")
DIM_TERMINAL = (f"SELECT terminal_id, terminal_code, city, country, CAST(latitude AS DOUBLE) AS latitude, "
                f"CAST(longitude AS DOUBLE) AS longitude, {_flag('is_working')}, {_flag('is_deleted')}, "
                f"{NOW} AS loaded_at FROM bank_terminal")
LOAD_CUSTOMER_DIM, LOAD_ACCOUNT_DIM, LOAD_CARD_DIM, LOAD_TERMINAL_DIM = DIM_CUSTOMER, DIM_ACCOUNT, DIM_CARD, DIM_TERMINAL

RAW_CARD_DELTA = f"""staged_card AS ({CONFORM_CARD}),
card_delta AS (SELECT * EXCLUDE (extracted_at), {NOW} AS loaded_at FROM staged_card
               WHERE updated_at > coalesce((SELECT max(updated_at) FROM dwh_raw_card), TIMESTAMPTZ '0001-01-01 00:00:00+00'))"""
RAW_CARD = f"""WITH {RAW_CARD_DELTA}
SELECT * FROM dwh_raw_card WHERE card_id NOT IN (SELECT card_id FROM card_delta)
UNION ALL SELECT * FROM card_delta"""
CHANGED_SINCE = f"""WITH staged_card AS ({CONFORM_CARD})
SELECT * FROM staged_card
WHERE updated_at > coalesce((SELECT max(updated_at) FROM dwh_raw_card), TIMESTAMPTZ '0001-01-01 00:00:00+00')"""
UPSERT_BY_KEY = f"""WITH delta AS (SELECT {STG_CARD_COLUMNS}, {NOW} AS loaded_at FROM bank_card)
SELECT * FROM dwh_raw_card WHERE card_id NOT IN (SELECT card_id FROM delta)
UNION ALL SELECT * FROM delta"""
FULL_REFRESH = f"SELECT {STG_CARD_COLUMNS}, {NOW} AS loaded_at FROM bank_card"
RAW_TRANSACTION = f"""SELECT * FROM dwh_raw_transaction
UNION ALL
SELECT {STG_TRANSACTION_COLUMNS}, {NOW} AS loaded_at FROM bank_transaction
WHERE txn_id > coalesce((SELECT max(txn_id) FROM dwh_raw_transaction), 0)"""

LATEST_WATERMARK = """SELECT process_name, src_table, last_id FROM (
  SELECT *, row_number() OVER (PARTITION BY process_name, src_table ORDER BY updated_at DESC, last_id DESC) AS rn
  FROM load_ledger) WHERE rn = 1"""
SNAPSHOT_CURSOR = f"""coalesce((SELECT last_id FROM ({LATEST_WATERMARK})
                                WHERE process_name = 'pg_snapshot_load' AND src_table = 'transaction'), 0)"""
SNAPSHOT_EXTRACT = "SELECT txn_id, card_id, terminal_id, txn_ts, amount, currency_code, txn_type, status FROM bank_transaction"
INCREMENTAL_EXTRACT = f"{SNAPSHOT_EXTRACT} WHERE txn_id > {SNAPSHOT_CURSOR}"
APPEND_INCREMENT = f"""SELECT * FROM dwh_raw_transaction
UNION ALL
SELECT {STG_TRANSACTION_COLUMNS}, {NOW} AS loaded_at FROM bank_transaction
WHERE txn_id > {SNAPSHOT_CURSOR} AND txn_id NOT IN (SELECT txn_id FROM dwh_raw_transaction)"""
ADVANCE_WATERMARK = f"""SELECT * FROM load_ledger
UNION ALL
SELECT 'pg_snapshot_load', 'transaction', max(txn_id), {NOW} FROM bank_transaction
WHERE txn_id > {SNAPSHOT_CURSOR} HAVING count(*) > 0"""

FACT_ATM_TRANSACTION = f"WITH {FACT} SELECT * FROM fact"
WITHDRAWALS = f"WITH {FACT} SELECT * FROM fact WHERE {WITHDRAWAL}"
WRITE_MONTHLY = (f"WITH {FACT} SELECT *, CAST(year(txn_ts AT TIME ZONE 'UTC') * 100 + month(txn_ts AT TIME ZONE 'UTC') "
                 f"AS INTEGER) AS txn_month FROM fact")
WORKING_TERMINALS = "SELECT * FROM bank_terminal WHERE is_working AND NOT coalesce(is_deleted, false)"

FIRST_HIT = f"""WITH {FACT}
SELECT card_id, txn_id, txn_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY txn_ts, txn_id) AS rn FROM fact
  WHERE card_id IS NOT NULL AND {WITHDRAWAL} AND upper(status) = 'DECLINED') WHERE rn = 1"""
FORWARD_WINDOW_STATS = f"""WITH {FACT},
ev AS (SELECT * FROM fact WHERE card_id IS NOT NULL AND {WITHDRAWAL})
SELECT a.txn_id, a.card_id, a.txn_ts, count(*) AS n_events, count(*) FILTER (WHERE b.amount <= 10) AS n_small,
       coalesce(bool_or(b.amount >= 5000 AND coalesce(upper(b.status) IN ('APPROVED', 'SUCCESS'), false)), false)
         AS has_big_success,
       count(DISTINCT b.terminal_id) AS n_terminals
FROM ev a JOIN ev b ON a.card_id = b.card_id AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + 600
GROUP BY a.txn_id, a.card_id, a.txn_ts"""
EVENT_SEQUENCES = f"""WITH {FACT}
SELECT card_id, any_value(card_number) AS card_number,
       list(txn_id ORDER BY txn_ts, txn_id) AS txn_ids, list(txn_ts ORDER BY txn_ts, txn_id) AS txn_ts,
       list(terminal_id ORDER BY txn_ts, txn_id) AS terminal_ids, list(amount ORDER BY txn_ts, txn_id) AS amounts,
       list(status ORDER BY txn_ts, txn_id) AS statuses
FROM fact WHERE card_id IS NOT NULL GROUP BY card_id"""

FRAUD_RAPID_WITHDRAWALS = f"WITH {FACT},\n{RAPID_CTE}\nSELECT * FROM rapid"
FRAUD_AMOUNT_PROBE = f"WITH {FACT},\n{PROBE_CTE}\nSELECT * FROM probe"
FRAUD_BLOCKED_CARD_ATTEMPTS = f"WITH {FACT},\n{CDC_TO_SCD2},\n{CARD_STATE},\n{BLOCKED_CTE}\nSELECT * FROM blocked"
UNION_ALERTS = f"WITH {ALL_DETECTORS},\n{UNION_ALERTS_CTE}\nSELECT * FROM union_alerts"
FRAUD_DAILY = f"WITH {ALL_DETECTORS},\n{UNION_ALERTS_CTE}\n{MART_SELECT}"
FRAUD_MART_REFRESH = f"""WITH {ALL_DETECTORS}
SELECT fraud_dt, fraud_ts, fraud_txn_id, card_id, card_number, terminal_id, CAST(NULL AS VARCHAR) AS card_status_at_txn,
       fraud_type, loaded_at FROM rapid
UNION ALL
SELECT fraud_dt, fraud_ts, fraud_txn_id, card_id, card_number, terminal_id, CAST(NULL AS VARCHAR), fraud_type, loaded_at
FROM probe
UNION ALL
SELECT fraud_dt, fraud_ts, fraud_txn_id, card_id, card_number, terminal_id, card_status_at_txn, fraud_type, loaded_at
FROM blocked"""

DIM_CARD_SCD2 = f"WITH {CDC_TO_SCD2}\nSELECT * FROM scd2"
CARD_STATUS_AT_TXN = (f"WITH {FACT},\n{CDC_TO_SCD2},\n{CARD_STATE}\n"
                      f"SELECT txn_id, txn_ts, card_id, card_status_at_txn, card_is_deleted FROM card_state")

CDC_UNWRAP = (f"WITH {_envelope_ctes()}\n"
              f"SELECT topic, \"partition\", \"offset\", op, \"before\", \"after\", src_ts FROM unwrapped")
CDC_ROUTE = (f"WITH {_envelope_ctes()}\n"
             f"SELECT topic, \"partition\", \"offset\", kind, op, \"before\", \"after\", src_ts FROM routed")
CDC_TRANSACTION_LOG = f"WITH {_envelope_ctes()},\n{_log_ctes()}\nSELECT * FROM txn_log"
CDC_CARD_LOG = f"WITH {_envelope_ctes()},\n{_log_ctes()}\nSELECT * FROM card_log"
CDC_DECODE_TRANSACTIONS = f"WITH {_envelope_ctes()},\n{_log_ctes()},\n{DECODED_TRANSACTIONS}\nSELECT * FROM decoded_txn"
CDC_DECODE_CARDS = (f"WITH {_envelope_ctes()},\n{_log_ctes()},\n"
                    f"{DECODED_CARDS.replace('(SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM card_log)', 'card_log')}"
                    f"\nSELECT * FROM decoded_cards")
CDC_REJECTED_MESSAGES = f"""WITH {_envelope_ctes()}
SELECT topic, "partition", "offset", reason FROM (
  SELECT *, CASE
    WHEN env_reason IS NOT NULL THEN env_reason
    WHEN kind IS NULL THEN 'other_topic'
    WHEN kind = 'transaction' AND op NOT IN ('r', 'c') THEN 'op_not_allowed'
    WHEN kind = 'card' AND op NOT IN ('r', 'c', 'u', 'd') THEN 'op_not_allowed'
    WHEN kind = 'transaction' AND coalesce({_json_long('"after"', 'txn_id')}, {_json_long('"before"', 'txn_id')}) IS NULL
      THEN 'no_key'
    WHEN kind = 'card' AND coalesce({_json_long('"after"', 'card_id')}, {_json_long('"before"', 'card_id')}) IS NULL
      THEN 'no_key'
  END AS reason FROM envelopes) WHERE reason IS NOT NULL"""


def _captured(messages: str, now: str, name: str) -> str:
    return (f"{_envelope_ctes(messages, now)},\n{_log_ctes(now)},\n{DECODED_TRANSACTIONS},\n"
            f"captured AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id "
            f"ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn FROM decoded_txn) WHERE rn = 1)").replace(
        "captured AS", f"{name} AS")


RAW_TRANSACTION_CDC = f"""WITH run1_messages AS (SELECT * FROM cdc_messages WHERE msg_ts < {FIRST_CDC_RUN}),
{_captured('run1_messages', FIRST_CDC_RUN, 'run1')},
run1_loaded AS (SELECT txn_id, card_id, terminal_id, txn_ts, amount, currency_code, txn_type, status,
                       {FIRST_CDC_RUN} AS loaded_at FROM run1)
SELECT * FROM run1_loaded
UNION ALL
SELECT * FROM (
  WITH {_captured('cdc_messages', NOW, 'run2')}
  SELECT txn_id, card_id, terminal_id, txn_ts, amount, currency_code, txn_type, status, {NOW} AS loaded_at FROM run2
  WHERE txn_id > coalesce((SELECT max(txn_id) FROM run1_loaded), -9223372036854775808))"""

CDC_REFRESH = f"""WITH {_captured('cdc_messages', NOW, 'captured')},
{_fact_cte(txn='captured')}
SELECT * FROM fact"""

SNAPSHOT_REFRESH = f"""WITH loaded AS (
  SELECT * EXCLUDE (loaded_at) FROM (SELECT DISTINCT ON (txn_id) * FROM dwh_raw_transaction)
  UNION ALL
  SELECT {STG_TRANSACTION_COLUMNS} FROM bank_transaction
  WHERE txn_id > {SNAPSHOT_CURSOR} AND txn_id NOT IN (SELECT txn_id FROM dwh_raw_transaction)),
{_fact_cte(txn='loaded')}
SELECT * FROM fact"""

INCREMENTAL_REFRESH = f"""WITH {RAW_CARD_DELTA},
raw_card AS (SELECT * FROM dwh_raw_card WHERE card_id NOT IN (SELECT card_id FROM card_delta)
             UNION ALL SELECT * FROM card_delta),
dim_card AS (SELECT DISTINCT ON (card_id) * FROM raw_card ORDER BY card_id, loaded_at DESC),
raw_txn AS ({RAW_TRANSACTION}),
loaded AS (SELECT DISTINCT ON (txn_id) * FROM raw_txn),
{_fact_cte(txn='loaded', card='dim_card')},
{CDC_TO_SCD2},
{CARD_STATE},
{RAPID_CTE},
{PROBE_CTE},
{BLOCKED_CTE},
{UNION_ALERTS_CTE}
{MART_SELECT}"""

PARTITION_LAG = """WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM cdc_messages
  WHERE topic IN ('corebank.public.card', 'corebank.public.transaction') GROUP BY ALL),
commits AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_commits WHERE group_id = 'dwh_cdc_loader') WHERE rn = 1)
SELECT e.topic, e."partition", e.end_offset, c.committed_offset,
       greatest(0, e.end_offset - coalesce(c.committed_offset, 0)) AS lag
FROM ends e LEFT JOIN commits c USING (topic, "partition")"""
LAG_METRICS = f"""WITH lag AS ({PARTITION_LAG}),
rows AS (
  SELECT {NOW} AS ts, 'kafka_partition_lag' AS metric, CAST(lag AS DOUBLE) AS value,
         CAST(json_object('topic', topic, 'partition', "partition") AS VARCHAR) AS labels FROM lag
  UNION ALL
  SELECT {NOW}, 'kafka_total_lag', CAST(coalesce(sum(lag), 0) AS DOUBLE), '{{"group":"dwh_cdc_loader"}}' FROM lag)
SELECT *, (SELECT value FROM rows WHERE metric = 'kafka_total_lag') > 5000 AS breached FROM rows"""
CDC_LAG_MONITOR = f"SELECT ts, metric, value, labels FROM ({LAG_METRICS})"

ACTIVE_ACCOUNTS = """SELECT a.account_id, a.customer_id FROM bank_account a
WHERE a.status = 'active' AND NOT coalesce(a.is_deleted, false)
  AND EXISTS (SELECT 1 FROM bank_customer c WHERE c.customer_id = a.customer_id AND NOT coalesce(c.is_deleted, false))"""
ACTIVE_CARDS = f"""SELECT k.card_id, k.account_id, aa.customer_id FROM bank_card k
JOIN ({ACTIVE_ACCOUNTS}) aa ON aa.account_id = k.account_id
WHERE k.status = 'active' AND NOT coalesce(k.is_deleted, false)"""
CUSTOMERS_WITHOUT_ACTIVE_ACCOUNTS = """SELECT customer_id FROM bank_customer c
WHERE NOT coalesce(c.is_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.customer_id = c.customer_id AND a.status = 'active'
                  AND NOT coalesce(a.is_deleted, false))"""
SAMPLE_ACTIVE_CARDS = f"""SELECT card_id FROM ({ACTIVE_CARDS})
ORDER BY md5(concat_ws('-', '7', CAST(card_id AS VARCHAR))), card_id LIMIT 10"""
CLOSE_ACCOUNTS_CASCADE = f"""WITH closing AS (
  SELECT account_id FROM bank_account a
  WHERE EXISTS (SELECT 1 FROM bank_customer c WHERE c.customer_id = a.customer_id AND c.is_deleted))
SELECT 'account' AS entity, account_id AS id,
       CASE WHEN account_id IN (SELECT account_id FROM closing) THEN 'closed' ELSE status END AS status,
       CASE WHEN account_id IN (SELECT account_id FROM closing) THEN true ELSE is_deleted END AS is_deleted,
       CASE WHEN account_id IN (SELECT account_id FROM closing) THEN {NOW} ELSE closed_at END AS closed_at,
       CASE WHEN account_id IN (SELECT account_id FROM closing) THEN {NOW} ELSE updated_at END AS updated_at
FROM bank_account
UNION ALL
SELECT 'card', card_id, CASE WHEN hit THEN 'closed' ELSE status END, CASE WHEN hit THEN true ELSE is_deleted END,
       CASE WHEN hit THEN {NOW} ELSE closed_at END, CASE WHEN hit THEN {NOW} ELSE updated_at END
FROM (SELECT *, (status = 'active' AND NOT coalesce(is_deleted, false)
                 AND account_id IN (SELECT account_id FROM closing)) AS hit FROM bank_card)"""
BLOCK_CARDS = f"""WITH {FACT},
{RAPID_CTE}
SELECT card_id, card_number, account_id,
       CASE WHEN card_id IN (SELECT card_id FROM rapid) THEN 'blocked' ELSE status END AS status,
       opened_at, closed_at, created_at,
       CASE WHEN card_id IN (SELECT card_id FROM rapid) THEN {NOW} ELSE updated_at END AS updated_at, is_deleted
FROM bank_card"""
CLOSE_CARDS = f"""SELECT card_id, card_number, account_id, CASE WHEN hit THEN 'closed' ELSE status END AS status, opened_at,
       CASE WHEN hit THEN {NOW} ELSE closed_at END AS closed_at, created_at,
       CASE WHEN hit THEN {NOW} ELSE updated_at END AS updated_at, CASE WHEN hit THEN true ELSE is_deleted END AS is_deleted
FROM (SELECT k.*, (k.status = 'active' AND NOT coalesce(k.is_deleted, false) AND EXISTS (
        SELECT 1 FROM bank_account a WHERE a.account_id = k.account_id AND (a.status = 'closed' OR a.is_deleted)))
        AS hit FROM bank_card k)"""
DELETE_CUSTOMERS = f"""SELECT customer_id, customer_uuid, full_name, birth_date, email, phone, city, created_at,
       CASE WHEN hit THEN {NOW} ELSE updated_at END AS updated_at, CASE WHEN hit THEN true ELSE is_deleted END AS is_deleted
FROM (SELECT *, customer_id IN ({CUSTOMERS_WITHOUT_ACTIVE_ACCOUNTS}) AS hit FROM bank_customer)"""
RETIRE_TERMINALS = f"""SELECT terminal_id, terminal_code, city, country, latitude, longitude, created_at,
       CASE WHEN hit THEN {NOW} ELSE updated_at END AS updated_at, CASE WHEN hit THEN false ELSE is_working END AS is_working,
       CASE WHEN hit THEN true ELSE is_deleted END AS is_deleted
FROM (SELECT *, (is_working = false AND NOT coalesce(is_deleted, false)) AS hit FROM bank_terminal)"""

CARD_VELOCITY_DAILY = f"""WITH {FACT},
events AS (SELECT *, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS day, {SUCCESS} AS ok FROM fact WHERE card_id IS NOT NULL AND {WITHDRAWAL}),
bursts AS (
  SELECT a.card_id, a.day, a.txn_id, count(*) AS n FROM events a JOIN events b
    ON a.card_id = b.card_id AND b.ok AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + 1200
  WHERE a.ok GROUP BY ALL),
largest AS (SELECT card_id, day, max(n) AS n FROM bursts GROUP BY ALL)
SELECT card_id, day, count(*) AS withdrawal_cnt, count(DISTINCT terminal_id) AS terminal_cnt,
       avg(CASE WHEN lower(status) = 'declined' THEN 1.0 ELSE 0.0 END) AS declined_share, coalesce(any_value(n), 0) AS max_burst_20m
FROM events LEFT JOIN largest USING (card_id, day) GROUP BY card_id, day"""

TERMINAL_FRAUD_EXPOSURE = f"""WITH {ALL_DETECTORS},
alerts AS (SELECT terminal_id, fraud_dt, card_id FROM rapid UNION ALL SELECT terminal_id, fraud_dt, card_id FROM probe
           UNION ALL SELECT terminal_id, fraud_dt, card_id FROM blocked)
SELECT terminal_id, fraud_dt, count(*) AS alert_cnt, count(DISTINCT card_id) AS card_cnt, list_sort(list(DISTINCT card_id)) AS card_ids
FROM alerts WHERE terminal_id IS NOT NULL GROUP BY ALL"""

RECONCILE_TRANSACTIONS = f"""WITH source AS (
  SELECT {STG_TRANSACTION_COLUMNS} FROM bank_transaction WHERE txn_id <= (SELECT max(txn_id) FROM dwh_raw_transaction)),
rows AS (SELECT txn_id, count(*) AS n FROM dwh_raw_transaction GROUP BY txn_id),
different AS (
  SELECT DISTINCT r.txn_id FROM dwh_raw_transaction r JOIN source s USING (txn_id)
  WHERE (r.card_id, r.terminal_id, r.txn_ts, r.amount, r.currency_code, r.txn_type, r.status)
    IS DISTINCT FROM (s.card_id, s.terminal_id, s.txn_ts, s.amount, s.currency_code, s.txn_type, s.status))
SELECT txn_id, issue, raw_rows FROM (
  SELECT txn_id, coalesce(n, 0) AS raw_rows, CASE WHEN n IS NULL THEN 'missing'
    WHEN txn_id NOT IN (SELECT txn_id FROM source) THEN 'unknown'
    WHEN txn_id IN (SELECT txn_id FROM different) THEN 'different' WHEN n > 1 THEN 'repeated' END AS issue
  FROM (SELECT txn_id FROM source UNION SELECT txn_id FROM rows) LEFT JOIN rows USING (txn_id)) WHERE issue IS NOT NULL"""

_LANDED = """landed AS (
  SELECT 'corebank.public.card' AS topic, kafka_partition, kafka_offset FROM dwh_cdc_card_log
  UNION ALL SELECT 'corebank.public.transaction', kafka_partition, kafka_offset FROM dwh_cdc_transaction_log),
landable AS (
  SELECT 'corebank.public.card' AS topic, kafka_partition, kafka_offset FROM card_log
  UNION ALL SELECT 'corebank.public.transaction', kafka_partition, kafka_offset FROM txn_log)"""
CDC_LOG_GAPS = f"""WITH {_envelope_ctes()},\n{_log_ctes()},\n{_LANDED},
steps AS (
  SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS step
  FROM (SELECT DISTINCT * FROM landed)),
ends AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS lo, max(kafka_offset) AS hi, count(*) AS n,
         count(*) FILTER (WHERE step > 1) AS gaps FROM steps GROUP BY ALL),
all_rows AS (SELECT topic, kafka_partition, count(*) AS n_rows FROM landed GROUP BY ALL)
SELECT topic, kafka_partition AS "partition", n_rows AS landed_rows, lo AS first_offset, hi AS last_offset, gaps AS gap_cnt,
       hi - lo + 1 - n AS missing_offsets,
       (SELECT count(*) FROM landable m WHERE m.topic = e.topic AND m.kafka_partition = e.kafka_partition AND m.kafka_offset < e.hi
          AND (m.topic, m.kafka_partition, m.kafka_offset) NOT IN (SELECT topic, kafka_partition, kafka_offset FROM steps)) AS lost_messages,
       n_rows - n AS redelivered_rows
FROM ends e JOIN all_rows USING (topic, kafka_partition)"""

# Each captured withdrawal against its card's withdrawals of the minutes before it.
FRAUD_ALERT_STREAM = f"""WITH {_envelope_ctes()},
{_log_ctes()},
{DECODED_TRANSACTIONS},
captured AS (SELECT *, {SUCCESS} AS ok FROM decoded_txn WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL AND {WITHDRAWAL}),
rapid AS (
  SELECT a.card_id, a.txn_id, a.txn_ts FROM captured a JOIN captured b
    ON b.card_id = a.card_id AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 1200 SECOND AND a.txn_ts
  WHERE a.ok AND b.ok GROUP BY ALL HAVING count(DISTINCT b.txn_id) >= 4 AND count(DISTINCT b.terminal_id) >= 3),
probe AS (
  SELECT a.card_id, a.txn_id, a.txn_ts FROM captured a JOIN captured b
    ON b.card_id = a.card_id AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 600 SECOND AND a.txn_ts
  GROUP BY ALL HAVING count(DISTINCT CASE WHEN b.amount <= 10 THEN b.txn_id END) >= 3 AND bool_or(b.ok AND b.amount >= 5000))
SELECT 'rapid_withdrawals' AS fraud_type, card_id, txn_id, txn_ts FROM rapid
UNION ALL SELECT 'amount_probe', card_id, txn_id, txn_ts FROM probe"""

_FIRST_HISTORY_RUN = "TIMESTAMPTZ '2026-10-20 00:00:00+00'"
CARD_HISTORY_INCREMENTAL = f"""WITH card_log AS (
  SELECT * FROM dwh_cdc_card_log WHERE op IN ('r', 'c', 'u', 'd')
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset
                             ORDER BY ingested_at, src_ts, op, card_id, payload_before, payload_after) = 1),
{DECODED_CARDS},
{SCD2_CTE},
refreshed AS (SELECT DISTINCT card_id FROM card_log WHERE ingested_at >= {_FIRST_HISTORY_RUN})
SELECT * REPLACE (CASE WHEN card_id IN (SELECT card_id FROM refreshed) THEN {NOW} ELSE {_FIRST_HISTORY_RUN} END AS loaded_at) FROM scd2"""


# Each load by itself: the whole mart over what it knows, against the mart of the load before.
FRAUD_MART_INCREMENTAL = f"""WITH every_transaction AS (SELECT * FROM bank_transaction), every_message AS (SELECT * FROM cdc_messages),
marts AS (
  SELECT 1 AS run, * FROM (
    WITH bank_transaction AS (SELECT * FROM every_transaction WHERE txn_id <= (SELECT max(txn_id) FROM dwh_raw_transaction)),
         cdc_messages AS (SELECT * FROM every_message WHERE msg_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00')
    SELECT * FROM ({FRAUD_DAILY}))
  UNION ALL SELECT 2, * FROM (
    WITH cdc_messages AS (SELECT * FROM every_message WHERE msg_ts < TIMESTAMPTZ '2026-10-15 00:00:00+00') SELECT * FROM ({FRAUD_DAILY}))
  UNION ALL SELECT 3, * FROM ({FRAUD_DAILY})),
counts AS (
  SELECT r.run, d.fraud_dt, d.fraud_type, coalesce(m.fraud_cnt, 0) AS cnt
  FROM (SELECT unnest([0, 1, 2, 3]) AS run) r CROSS JOIN (SELECT DISTINCT fraud_dt, fraud_type FROM marts) d
  LEFT JOIN marts m ON m.run = r.run AND m.fraud_dt = d.fraud_dt AND m.fraud_type = d.fraud_type)
SELECT b.run, b.fraud_dt, b.fraud_type, a.cnt AS cnt_before, b.cnt AS cnt_after
FROM counts a JOIN counts b ON b.run = a.run + 1 AND b.fraud_dt = a.fraud_dt AND b.fraud_type = a.fraud_type WHERE a.cnt <> b.cnt"""


def _incidents(name: str, condition: str, win: int, fraud_type: str) -> str:
    """Windows of all qualifying events, joined where the next begins before the last ends, with the events inside them."""
    return f"""SELECT '{fraud_type}' AS fraud_type, e.card_id, min(e.txn_ts) AS start_ts, max(e.txn_ts) AS end_ts,
       count(DISTINCT e.txn_id) AS txn_cnt, count(DISTINCT e.terminal_id) AS terminal_cnt
FROM {name}_ev e JOIN (
  SELECT *, sum(new) OVER (PARTITION BY card_id ORDER BY txn_ts, txn_id) AS incident FROM (
    SELECT card_id, txn_ts, txn_id,
           CASE WHEN epoch(txn_ts) - epoch(lag(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts, txn_id)) <= {win} THEN 0 ELSE 1 END AS new
    FROM {name}_win WHERE {condition})) w
  ON w.card_id = e.card_id AND epoch(e.txn_ts) BETWEEN epoch(w.txn_ts) AND epoch(w.txn_ts) + {win}
GROUP BY e.card_id, w.incident"""


FRAUD_INCIDENTS = "\nUNION ALL ".join([
    f"WITH {ALL_DETECTORS}\n" + _incidents("rapid", "n >= 4 AND nt >= 3", 1200, "rapid_withdrawals"),
    _incidents("probe", "n_small >= 3 AND big", 600, "amount_probe"),
    _incidents("blocked", "n >= 3", 600, "blocked_card_attempts")])

FRAUD_THRESHOLD_SWEEP = f"""WITH {ALL_DETECTORS},
lengths AS (SELECT unnest([300, 600, 1200, 1800, 3600]) AS win_sec),
minimums AS (SELECT unnest([2, 3, 4, 5, 6]) AS min_cnt),
reached AS (
  SELECT 'rapid_withdrawals' AS fraud_type, win_sec, a.card_id, count(*) AS n
  FROM lengths, rapid_ev a JOIN rapid_ev b ON a.card_id = b.card_id AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + win_sec
  GROUP BY win_sec, a.card_id, a.txn_id HAVING count(DISTINCT b.terminal_id) >= 3
  UNION ALL
  SELECT 'amount_probe', win_sec, a.card_id, count(*) FILTER (WHERE b.amount <= 10)
  FROM lengths, probe_ev a JOIN probe_ev b ON a.card_id = b.card_id AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + win_sec
  GROUP BY win_sec, a.card_id, a.txn_id HAVING bool_or(b.amount >= 5000 AND coalesce(upper(b.status) IN ('APPROVED', 'SUCCESS'), false))
  UNION ALL
  SELECT 'blocked_card_attempts', win_sec, a.card_id, count(*)
  FROM lengths, blocked_ev a JOIN blocked_ev b ON a.card_id = b.card_id AND epoch(b.txn_ts) BETWEEN epoch(a.txn_ts) AND epoch(a.txn_ts) + win_sec
  GROUP BY win_sec, a.card_id, a.txn_id),
flagged AS (SELECT DISTINCT fraud_type, win_sec, min_cnt, card_id FROM reached, minimums WHERE n >= min_cnt),
usual AS (
  SELECT 'rapid_withdrawals' AS fraud_type, card_id FROM rapid UNION ALL SELECT 'amount_probe', card_id FROM probe
  UNION ALL SELECT 'blocked_card_attempts', card_id FROM blocked)
SELECT t.fraud_type, win_sec, min_cnt,
       (SELECT count(*) FROM flagged f WHERE (f.fraud_type, f.win_sec, f.min_cnt) = (t.fraud_type, l.win_sec, m.min_cnt)) AS flagged_cards,
       (SELECT count(*) FROM flagged f WHERE (f.fraud_type, f.win_sec, f.min_cnt) = (t.fraud_type, l.win_sec, m.min_cnt)
          AND (f.fraud_type, f.card_id) NOT IN (SELECT fraud_type, card_id FROM usual)) AS added_cards,
       (SELECT count(*) FROM usual u WHERE u.fraud_type = t.fraud_type AND NOT EXISTS (SELECT 1 FROM flagged f
          WHERE (f.fraud_type, f.win_sec, f.min_cnt, f.card_id) = (t.fraud_type, l.win_sec, m.min_cnt, u.card_id))) AS lost_cards
FROM (SELECT unnest(['rapid_withdrawals', 'amount_probe', 'blocked_card_attempts']) AS fraud_type) t, lengths l, minimums m"""

RECONCILE_CARDS = f"""WITH {CDC_TO_SCD2},
source AS (SELECT {STG_CARD_COLUMNS} FROM bank_card),
copies AS (
  SELECT 'raw' AS copy, card_id, account_id, card_number, closed_at, is_deleted, opened_at, status FROM ({RAW_CARD})
  UNION ALL SELECT 'history', card_id, account_id, card_number, closed_at, is_deleted, opened_at, status FROM scd2
  WHERE valid_from <= TIMESTAMPTZ '2026-10-30 00:00:00+00' AND valid_to > TIMESTAMPTZ '2026-10-30 00:00:00+00'),
differences AS (
  SELECT copy, card_id, unnest([
    CASE WHEN s.account_id IS DISTINCT FROM c.account_id THEN 'account_id' END,
    CASE WHEN s.card_number IS DISTINCT FROM c.card_number THEN 'card_number' END,
    CASE WHEN s.closed_at IS DISTINCT FROM c.closed_at THEN 'closed_at' END,
    CASE WHEN s.is_deleted IS DISTINCT FROM c.is_deleted THEN 'is_deleted' END,
    CASE WHEN s.opened_at IS DISTINCT FROM c.opened_at THEN 'opened_at' END,
    CASE WHEN s.status IS DISTINCT FROM c.status THEN 'status' END]) AS name
  FROM copies c JOIN source s USING (card_id))
SELECT copy, card_id, 'different' AS issue, list_sort(list(DISTINCT name)) AS diff_columns FROM differences
WHERE name IS NOT NULL GROUP BY ALL
UNION ALL SELECT DISTINCT copy, card_id, 'unknown', CAST([] AS VARCHAR[]) FROM copies
WHERE is_deleted = 0 AND card_id NOT IN (SELECT card_id FROM source)
UNION ALL SELECT k.copy, card_id, 'missing', CAST([] AS VARCHAR[]) FROM source, (SELECT unnest(['raw', 'history']) AS copy) k
WHERE NOT EXISTS (SELECT 1 FROM copies c WHERE c.copy = k.copy AND c.card_id = source.card_id)"""

CDC_LAG_HISTORY = """WITH own AS (
  SELECT * FROM consumer_commits WHERE group_id = 'dwh_cdc_loader' AND topic IN ('corebank.public.card', 'corebank.public.transaction')),
instants AS (SELECT DISTINCT commit_ts AS t FROM own),
ends AS (
  SELECT t, topic, "partition", max("offset") + 1 AS last FROM instants JOIN cdc_messages ON msg_ts <= t
  WHERE topic IN ('corebank.public.card', 'corebank.public.transaction') GROUP BY ALL),
lags AS (
  SELECT t, topic, "partition", greatest(0, last - coalesce((SELECT arg_max(committed_offset, (commit_ts, committed_offset)) FROM own o
    WHERE o.topic = e.topic AND o."partition" = e."partition" AND o.commit_ts <= e.t), 0)) AS lag FROM ends e),
worst AS (SELECT * FROM lags QUALIFY row_number() OVER (PARTITION BY t ORDER BY lag DESC, topic, "partition") = 1)
SELECT i.t AS commit_ts, coalesce((SELECT sum(lag) FROM lags l WHERE l.t = i.t), 0)::BIGINT AS total_lag, w.topic AS worst_topic,
       w."partition" AS worst_partition, w.lag AS worst_lag,
       coalesce((SELECT sum(lag) FROM lags l WHERE l.t = i.t), 0) > 5000 AS breached
FROM instants i LEFT JOIN worst w ON w.t = i.t"""
