"""Hand-made cases for change decoding, incremental loads, lifecycle updates and lag.

All messages, ids and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.operators import cdc, incremental, lifecycle, temporal, warehouse
from cardlake.plans import jobs
from cardlake.sources import schemas

NOW = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
MSG = "topic string, partition int, offset long, value string"


def _messages(spark, values, topic="bank.public.card"):
    return spark.createDataFrame([(topic, 0, i, v) for i, v in enumerate(values)], MSG)


def test_unwrap_bare_and_wrapped_give_the_same_row(spark):
    env = {"op": "c", "ts_ms": 1000, "before": None, "after": {"card_id": 1}}
    rows = cdc.cdc_unwrap(_messages(spark, [json.dumps(env), json.dumps({"schema": {}, "payload": env})]),
                          NOW).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r["op"], json.loads(r["before"]), json.loads(r["after"])) == ("c", {}, {"card_id": 1})
        assert r["src_ts"] == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_unwrap_drops_non_events_and_defaults_the_change_time(spark):
    values = ['{"ts_ms":1000}', "[1]", "oops", '{"payload":null,"op":"c"}', None, '{"a":1',
              '{"op":"c","after":{"card_id":5}}', '{"op":"u","ts_ms":"1000"}']
    rows = cdc.cdc_unwrap(_messages(spark, values), NOW).orderBy("offset").collect()
    assert [r["offset"] for r in rows] == [6, 7]
    assert all(r["src_ts"] == NOW.replace(tzinfo=None) for r in rows)


def test_rejected_reasons_account_for_every_message(spark):
    values = [None, "oops", '{"payload":[1]}', '{"ts_ms":1}', '{"op":"c","after":{"card_id":1}}',
              '{"op":"m","after":{"card_id":1}}', '{"op":"c","after":{"x":1}}', '{"op":"d","before":{"card_id":0}}']
    msgs = _messages(spark, values[:4] + values[5:]).unionByName(
        spark.createDataFrame([("bank.public.account", 0, 99, values[4])], MSG))
    reasons = {r["offset"]: r["reason"] for r in cdc.cdc_rejected_messages(msgs, NOW).collect()}
    assert reasons == {0: "not_json_object", 1: "not_json_object", 2: "bad_payload", 3: "no_op",
                       99: "other_topic", 4: "op_not_allowed", 5: "no_key"}
    landed = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(msgs, NOW)), NOW).collect()
    assert [(r["kafka_offset"], r["card_id"]) for r in landed] == [(6, 0)]
    assert len(reasons) + len(landed) == msgs.count()


def test_transaction_log_keeps_inserts_and_decodes_types(spark):
    after = {"txn_id": 7, "card_id": 3, "terminal_id": None, "txn_ts": "2025-01-01T13:00:00.5+03:00",
             "amount": 0.29, "currency_code": "rub", "txn_type": "atm_withdrawal", "status": "approved"}
    values = [json.dumps({"op": "c", "ts_ms": 5, "after": after}),
              json.dumps({"op": "u", "ts_ms": 5, "after": after}),
              json.dumps({"op": "c", "ts_ms": 5, "after": {**after, "amount": "12.5", "txn_ts": "later"}}),
              json.dumps({"op": "c", "ts_ms": 5, "after": {"card_id": 3}})]
    routed = cdc.cdc_route(cdc.cdc_unwrap(_messages(spark, values, "bank.public.transaction"), NOW))
    log = cdc.cdc_transaction_log(routed, NOW)
    assert [r["kafka_offset"] for r in log.orderBy("kafka_offset").collect()] == [0, 2]
    rows = cdc.cdc_decode_transactions(log).orderBy("kafka_offset").collect()
    assert rows[0]["amount"] == Decimal("0.29") and rows[0]["terminal_id"] is None
    assert rows[0]["txn_ts"] == dt.datetime(2025, 1, 1, 10, 0, 0) and rows[0]["currency_code"] == "rub"
    assert rows[1]["amount"] is None and rows[1]["txn_ts"] is None and rows[1]["card_id"] == 3


def test_card_decode_flags_deletes(spark):
    images = [{"card_id": 1, "is_deleted": True}, {"card_id": 2, "is_deleted": 1},
              {"card_id": 3, "is_deleted": False}, {"card_id": 4}]
    values = [json.dumps({"op": "u", "ts_ms": 5, "after": a}) for a in images]
    values.append(json.dumps({"op": "d", "ts_ms": 5, "before": {"card_id": 5}, "after": None}))
    log = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(_messages(spark, values), NOW)), NOW)
    rows = {r["card_id"]: r for r in cdc.cdc_decode_cards(log).collect()}
    assert [rows[k]["is_deleted"] for k in (1, 2, 3, 4, 5)] == [1, 1, 0, 0, 1]
    assert rows[5]["status"] is None and rows[5]["card_number"] is None


def test_replayed_log_positions_collapse_into_tiling_versions(spark):
    def env(op, sec, status):
        return json.dumps({"op": op, "ts_ms": sec * 1000, "after": {"card_id": 9, "status": status},
                           "before": {"card_id": 9}})
    values = [env("c", 0, "active"), env("u", 10, "blocked"), env("u", 10, "closed"), env("d", 20, None)]
    log = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(_messages(spark, values), NOW)), NOW)
    replayed = log.unionByName(log.where(F.col("kafka_offset") == 0))
    versions = jobs.versions_from_card_log(replayed, NOW).orderBy("kafka_offset").collect()
    secs = [(int(v["valid_from"].timestamp()), v["valid_to"].year if v["valid_to"].year == 2999
             else int(v["valid_to"].timestamp()), v["is_current"]) for v in versions]
    assert secs == [(0, 10, 0), (10, 10, 0), (10, 20, 0), (20, 2999, 1)]
    assert versions[-1]["is_deleted"] == 1
    assert cdc.cdc_dedup(cdc.cdc_dedup(replayed)).count() == cdc.cdc_dedup(replayed).count() == 4


def test_changed_since_is_strict_and_loads_everything_first(spark):
    def ts(sec):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)
    source = spark.createDataFrame([(1, ts(9)), (2, ts(10)), (3, ts(11))], "id long, updated_at timestamp")
    target = spark.createDataFrame([(1, ts(10))], "id long, updated_at timestamp")
    assert [r["id"] for r in incremental.changed_since(source, target, "updated_at").collect()] == [3]
    empty = spark.createDataFrame([], "id long, updated_at timestamp")
    assert incremental.changed_since(source, empty, "updated_at").count() == 3
    merged = incremental.upsert_by_key(target, incremental.changed_since(source, target, "updated_at"), "id")
    assert sorted(r["id"] for r in merged.collect()) == [1, 3]


def test_latest_watermark_and_advance(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    ledger = spark.createDataFrame([("p", "transaction", 5, t), ("p", "transaction", 9, t)], schemas.LOAD_LEDGER)
    assert incremental.cursor_of(ledger, "p", "transaction") == 9
    assert incremental.cursor_of(ledger.limit(0), "p", "transaction") == 0
    batch = spark.createDataFrame([(12,), (15,)], "txn_id long")
    advanced = incremental.advance_watermark(ledger, batch, "p", "transaction", NOW)
    assert incremental.cursor_of(advanced, "p", "transaction") == 15
    assert incremental.advance_watermark(ledger, batch.limit(0), "p", "transaction", NOW).count() == 2


def test_fact_lookups_miss_as_null(spark):
    txn = spark.createDataFrame(
        [(1, 10, 5, NOW, Decimal("1.00"), "RUB", "atm_withdrawal", "approved"),
         (2, 99, None, NOW, Decimal("2.00"), "RUB", "atm_withdrawal", "approved")], schemas.TRANSACTION)
    card = spark.createDataFrame([(10, "c10", 20, "active", NOW, None, NOW, NOW, True)], schemas.CARD)
    account = spark.createDataFrame([], schemas.ACCOUNT)
    customer = spark.createDataFrame([], schemas.CUSTOMER)
    terminal = spark.createDataFrame([(5, "T5", "Kazan", "RU", None, None, NOW, NOW, True, False)], schemas.TERMINAL)
    rows = {r["txn_id"]: r for r in warehouse.fact_atm_transaction(txn, card, account, customer, terminal,
                                                                   NOW).collect()}
    assert rows[1]["card_number"] == "c10" and rows[1]["account_id"] is None and rows[1]["terminal_city"] == "Kazan"
    assert rows[2]["card_id"] is None and rows[2]["terminal_id"] is None


def test_close_accounts_cascade_leaves_blocked_cards(spark):
    customer = spark.createDataFrame([(1, "u", "n", None, None, None, None, NOW, NOW, True)], schemas.CUSTOMER)
    account = spark.createDataFrame([(7, "a7", 1, "RUB", NOW, None, "active", Decimal("1.00"), NOW, NOW, False)],
                                    schemas.ACCOUNT)
    card = spark.createDataFrame([(70, "c70", 7, "active", NOW, None, NOW, NOW, False),
                                  (71, "c71", 7, "blocked", NOW, None, NOW, NOW, False)], schemas.CARD)
    new_account, new_card = lifecycle.close_accounts_cascade(account, card, customer, NOW)
    assert [(r["status"], r["is_deleted"]) for r in new_account.collect()] == [("closed", True)]
    cards = {r["card_id"]: (r["status"], r["is_deleted"]) for r in new_card.collect()}
    assert cards == {70: ("closed", True), 71: ("blocked", False)}


def test_event_sequences_keep_nulls_aligned(spark):
    t = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 3, t + dt.timedelta(days=2), None), (1, 1, t, 4), (1, 2, t + dt.timedelta(days=1), 5)]
    df = spark.createDataFrame(rows, "card long, id long, ts timestamp, terminal long")
    out = temporal.event_sequences(df, "card", ("ts", "id"), {"ids": "id", "terminals": "terminal"}).first()
    assert out["ids"] == [1, 2, 3] and out["terminals"] == [4, 5, None]


def test_event_sequences_per_chunk_concatenate_to_the_whole(spark):
    t = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(1, i, t + dt.timedelta(hours=7 * i), i % 3) for i in range(20)]
    df = spark.createDataFrame(rows, "card long, id long, ts timestamp, terminal long")
    arrays = {"ids": "id", "terminals": "terminal"}
    whole = temporal.event_sequences(df, "card", ("ts", "id"), arrays).first()
    chunks = temporal.event_sequences(df, "card", ("ts", "id"), arrays, per_chunk=True).orderBy("chunk_start").collect()
    assert len(chunks) > 1 and [i for c in chunks for i in c["ids"]] == whole["ids"] == list(range(20))


def test_messages_that_are_not_strict_json_or_hold_text_for_an_object_are_rejected(spark):
    # Deliberately corrupted messages, made up for the test.
    after = '{"txn_id":7,"amount":9999999999999999.99,"currency_code":643,"txn_ts":2026,"status":true}'
    good = '{"op":"c","ts_ms":1,"after":%s}' % after
    values = [good, '{"payload":%s}' % good, '{"payload":"{\\"op\\":\\"c\\"}"}', good + " x", good + good, good.replace('"', "'"),
              '{"op":"c","after":"{\\"txn_id\\":7}"}', '{"payload":null}', "[1]", None]
    rows = [("bank.transaction", 0, k, v) for k, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    log = cdc.cdc_transaction_log(cdc.cdc_route(cdc.cdc_unwrap(messages, NOW)), NOW)
    assert sorted(r.kafka_offset for r in log.collect()) == [0, 1]
    reasons = {r.offset: r.reason for r in cdc.cdc_rejected_messages(messages, NOW).collect()}
    assert reasons == {2: "bad_payload", 3: "not_json_object", 4: "not_json_object", 5: "not_json_object", 6: "no_key", 7: "bad_payload",
                       8: "not_json_object", 9: "not_json_object"}
    row = cdc.cdc_decode_transactions(log).first()
    assert str(row.amount) == "9999999999999999.99" and row.currency_code is row.txn_ts is row.status is None


def test_only_full_times_with_a_zone_are_read(spark):
    times = {"2026-10-01T10:00:00Z": True, "2026-10-01T10:00:00.5+03:00": True, "10:00": False, "2026-10-01T10:00:00": False, "2026": False}
    rows = [(0, k, "c", k, '{"txn_id":1,"txn_ts":"%s"}' % t, NOW) for k, t in enumerate(times)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, op string, txn_id long, payload_after string, src_ts timestamp")
    assert [r.txn_ts is not None for r in cdc.cdc_decode_transactions(log).orderBy("kafka_offset").collect()] == list(times.values())


def test_repeated_keys_count_once_and_text_after_a_message_is_rejected(spark):
    """The messages are made up, two of them with text that closes a bracket too early."""
    values = ['{"op":"x","op":"c","after":{"card_id":1,"card_id":2,"status":"a","status":"b"}}', '{"op":"c","after":{"card_id":1}}] trailing',
              '{"op":"c","after":{"card_id":1}}} trailing', '{"op":"c","after":{"card_id":3,"tags":[1,2]}}']
    log = cdc.cdc_card_log(cdc.cdc_route(cdc.cdc_unwrap(_messages(spark, values), NOW)), NOW)
    cards = {r["kafka_offset"]: (r["op"], r["card_id"], r["status"]) for r in cdc.cdc_decode_cards(log).collect()}
    assert cards == {0: ("c", 2, "b"), 3: ("c", 3, None)}
    rejected = {r["offset"]: r["reason"] for r in cdc.cdc_rejected_messages(_messages(spark, values), NOW).collect()}
    assert rejected == {1: "not_json_object", 2: "not_json_object"}


def test_fields_are_taken_out_of_a_message_in_one_pass(spark):
    messages = spark.createDataFrame([], "topic string, partition int, offset long, value string")
    log = cdc.cdc_transaction_log(cdc.cdc_route(cdc.cdc_unwrap(messages, NOW)), NOW)
    plan = cdc.cdc_decode_transactions(log)._jdf.queryExecution().analyzed().toString()
    assert plan.count("$.") == 1
    assert "schema_of_variant(_v" not in plan
