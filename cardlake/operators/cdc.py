"""Change-data-capture: decode change messages, land logs, and type their row images.

A change message is ``(topic, partition, offset, value)`` where ``value`` is a
JSON envelope ``{before, after, op, ts_ms}``, bare or wrapped in
``{"schema": ..., "payload": ...}``. Every function here is a stateless column
expression, so it runs unchanged on a batch DataFrame (a landed topic) and on a
streaming one (the live topic).

One classification decides the fate of each message, in this order of rules:

==================  ==========================================================
``not_json_object`` value is NULL, not JSON, or not a JSON object
``bad_payload``     a ``payload`` key is present but its value is not an object
``no_op``           the envelope's ``op`` is absent or NULL
``other_topic``     the topic ends with neither ``.transaction`` nor ``.card``
``op_not_allowed``  op outside the log's allowed ops
``no_key``          neither image carries the table's key
==================  ==========================================================

Messages that pass all rules land in the transaction log or the card log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import stamp, whole_seconds

# Ops landed in the transaction log: snapshot reads and inserts.
TRANSACTION_OPS = ("r", "c")
# Ops landed in the card log: snapshot reads, inserts, updates and deletes.
CARD_OPS = ("r", "c", "u", "d")
# Topic suffixes and the log each feeds.
TOPIC_KINDS = ((".transaction", "transaction"), (".card", "card"))
# Key column of each log's table.
LOG_KEYS = {"transaction": "txn_id", "card": "card_id"}

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC: the range a timestamp holds.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999

TRANSACTION_LOG_COLUMNS = ("kafka_partition", "kafka_offset", "op", "txn_id", "payload_after", "src_ts",
                           "ingested_at")
CARD_LOG_COLUMNS = ("kafka_partition", "kafka_offset", "op", "card_id", "payload_before", "payload_after",
                    "src_ts", "ingested_at")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds ``name`` = ``value``, evaluated exactly once per row.

    The optimizer would otherwise inline a parsed JSON struct into every field
    access and parse the text once per field; a one-element ``explode`` is a
    generator, which it does not inline through.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _json(text: Column) -> Column:
    """The text as a variant, which keeps types and exact decimals; NULL unless it is one JSON value.

    The parser ignores what follows the first value, so the text must also be
    the only element of an array around it. A bracket in the text may close
    that array early; such a text must fit an object as well.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    fits_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & (~text.contains("]") | fits_object), F.try_parse_json(text))


def _keep_repeated_keys(df: DataFrame) -> None:
    """Let objects repeat a key, of which the last one counts, when the session parses JSON."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _fields(json: Column, *names: str) -> Column:
    """The named fields of an object as a struct of variants, found in one pass; NULL unless it is an object."""
    return F.try_variant_get(json, "$", f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def _has_type(json: Column, *types: str) -> Column:
    """Whether a variant is of one of the types, by their names' beginnings; false when it is absent."""
    name = F.schema_of_variant(json)
    found = F.lit(False)
    for t in types:
        found = found | name.startswith(t)
    return F.coalesce(found, F.lit(False))


def _typed(field: Column, kind: str, *types: str) -> Column:
    """A field as ``kind``, or NULL when it is absent or not of one of the JSON types."""
    return F.when(_has_type(field, *types), F.try_variant_get(field, "$", kind))


_IMAGES = "before string, after string"
# What the text parser makes of a decimal with more digits than a double holds exactly: an exponent or many digits.
_ROUNDED = r"[0-9]E[0-9]|[0-9]{13,}\.[0-9]"


def _image(json: Column, text: Column) -> Column:
    """A row image as JSON text, ``{}`` when it is null or absent.

    ``text`` is the image as the text parser returns it: fields in their order,
    but long decimals rounded and a text's quotes lost. In those rare cases the
    variant is written out instead.
    """
    exact = F.try_variant_get(json, "$", "struct<>").isNotNull() & ~text.rlike(_ROUNDED)
    return F.when(json.isNull() | F.is_variant_null(json), F.lit("{}")).when(exact, text).otherwise(F.to_json(json))


def _envelopes(messages: DataFrame, now) -> DataFrame:
    """Messages with their envelope decoded and ``_reason`` set when it is not a change event.

    Each message is parsed once for its types and once for the text of its row
    images. Its envelope is its ``payload``, where that key is present, else the
    whole object; the envelope's fields are taken out of it once.
    """
    _keep_repeated_keys(messages)
    parsed = _once(messages, "_v", F.struct(
        _json(F.col("value")).alias("json"), F.from_json("value", f"{_IMAGES}, payload struct<{_IMAGES}>").alias("text")))
    whole, texts = F.col("_v.json"), F.col("_v.text")
    parsed = _once(parsed, "_p", F.variant_get(whole, "$.payload", "variant"))
    payload, names = F.col("_p"), ("op", "ts_ms", "before", "after")
    parsed = _once(parsed, "_e", F.when(payload.isNotNull(), _fields(payload, *names)).otherwise(_fields(whole, *names)))
    envelope = F.col("_e")
    op, ts_ms = envelope["op"], _typed(envelope["ts_ms"], "long", "BIGINT")
    reason = (F.when(envelope.isNull() & payload.isNull(), F.lit("not_json_object"))
              .when(envelope.isNull(), F.lit("bad_payload"))
              .when(op.isNull() | F.is_variant_null(op), F.lit("no_op")))

    def image(name: str) -> Column:
        return _image(envelope[name], F.when(payload.isNotNull(), texts["payload"][name]).otherwise(texts[name]))

    return parsed.select(
        "topic", "partition", "offset", reason.alias("_reason"), F.try_variant_get(op, "$", "string").alias("op"),
        image("before").alias("before"), image("after").alias("after"),
        F.when(ts_ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ts_ms)).otherwise(stamp(now)).alias("src_ts"))


def cdc_unwrap(messages: DataFrame, now: dt.datetime) -> DataFrame:
    """Decode messages into envelopes: op, before and after images, and change time.

    Kept: values that are JSON objects whose envelope (``payload`` when that
    key is present, else the object) is an object with a non-NULL ``op``.
    Images are JSON text, ``'{}'`` when NULL or absent. ``src_ts`` is
    ``ts_ms`` as epoch milliseconds when it is a JSON integer, else ``now``.
    Unknown ops, other topics and keyless images stay.
    """
    return (_envelopes(messages, now).where(F.col("_reason").isNull())
            .select("topic", "partition", "offset", "op", "before", "after", "src_ts"))


def _kind(topic: Column) -> Column:
    out = None
    for suffix, kind in TOPIC_KINDS:
        out = (F.when(topic.endswith(suffix), F.lit(kind)) if out is None
               else out.when(topic.endswith(suffix), F.lit(kind)))
    return out


def cdc_route(events: DataFrame) -> DataFrame:
    """Unwrapped events of the transaction and card topics, with ``kind``; other topics dropped.

    The suffix test is case-sensitive.
    """
    return (events.withColumn("kind", _kind(F.col("topic"))).where(F.col("kind").isNotNull())
            .select("topic", "partition", "offset", "kind", "op", "before", "after", "src_ts"))


_KEYS = "txn_id long, card_id long"


def _with_image_keys(routed: DataFrame) -> DataFrame:
    """Adds ``_ka``/``_kb``: the table keys found in the after and before images, parsed once each unless empty."""
    def keys(image: str) -> Column:
        return F.when(F.col(image) != "{}", F.from_json(F.col(image), _KEYS, {"allowSingleQuotes": "false"}))

    return _once(_once(routed, "_ka", keys("after")), "_kb", keys("before"))


def _log_key(kind: str) -> Column:
    key = LOG_KEYS[kind]
    return F.coalesce(F.col("_ka." + key), F.col("_kb." + key))


def _non_empty_object(image: Column) -> Column:
    """An image holding at least one field; images are compact JSON text, as re-serialised by the parser."""
    return image.startswith("{") & (image != F.lit("{}"))


def _of_log(kind: str, ops) -> Column:
    return (F.col("kind") == kind) & F.col("op").isin(list(ops))


def _log_columns(kind: str) -> list[Column]:
    """What a log holds of a message with its keys, but for the times."""
    images = {
        "transaction": [F.when(_non_empty_object(F.col("after")), F.col("after")).otherwise(F.col("before")).alias("payload_after")],
        "card": [F.col("before").alias("payload_before"), F.col("after").alias("payload_after")],
    }
    return [F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), F.col("op"),
            _log_key(kind).alias(LOG_KEYS[kind]), *images[kind]]


def _log(routed: DataFrame, kind: str, now: dt.datetime, ops) -> DataFrame:
    return (_with_image_keys(routed.where(_of_log(kind, ops))).where(_log_key(kind).isNotNull())
            .select(*_log_columns(kind), "src_ts", stamp(now).alias("ingested_at")))


def cdc_transaction_log(routed: DataFrame, now: dt.datetime, ops=TRANSACTION_OPS) -> DataFrame:
    """Transaction inserts as a log: one row per accepted message with position, key and image.

    Keeps ops ``ops``; ``txn_id`` comes from the after image, else the before
    image, and keyless rows are dropped (0 is a valid id). ``payload_after``
    is the after image when it is a non-empty object, else the before image.
    Redeliveries at new offsets stay separate rows.
    """
    return _log(routed, "transaction", now, ops)


def cdc_card_log(routed: DataFrame, now: dt.datetime, ops=CARD_OPS) -> DataFrame:
    """Card changes as a log: one row per accepted message with position, op, key and both images.

    ``card_id`` comes from the after image, else the before image; keyless
    rows are dropped. Redeliveries at new offsets stay separate rows.
    """
    return _log(routed, "card", now, ops)


def cdc_both_logs(messages: DataFrame) -> DataFrame:
    """Every message with its position and its row of the ``transaction`` or the ``card`` log, each a struct, NULL when it has none.

    The rows are those of the two logs without the times: ``src_ts`` stands
    beside them, NULL without a valid ``ts_ms``.
    """
    missing = F.lit(None).cast("timestamp")
    kind = F.when(F.col("_reason").isNull(), _kind(F.col("topic")))
    keyed = _with_image_keys(_envelopes(messages, missing).withColumn("kind", kind))
    rows = [F.when(_of_log(k, ops) & _log_key(k).isNotNull(), F.struct(*_log_columns(k))).alias(k)
            for k, ops in (("transaction", TRANSACTION_OPS), ("card", CARD_OPS))]
    return keyed.select("topic", "partition", "offset", *rows, "src_ts")


def cdc_rejected_messages(messages: DataFrame, now: dt.datetime, transaction_ops=TRANSACTION_OPS,
                          card_ops=CARD_OPS) -> DataFrame:
    """Messages that land in neither log, each with the first rule it failed.

    Rejected plus landed rows equal the message count.
    """
    env = _with_image_keys(_envelopes(messages, now).withColumn("kind", _kind(F.col("topic"))))
    allowed = (F.when(F.col("kind") == "transaction", F.col("op").isin(list(transaction_ops)))
               .otherwise(F.col("op").isin(list(card_ops))))
    key = F.when(F.col("kind") == "transaction", _log_key("transaction")).otherwise(_log_key("card"))
    reason = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
              .when(F.col("kind").isNull(), F.lit("other_topic"))
              .when(~allowed, F.lit("op_not_allowed"))
              .when(key.isNull(), F.lit("no_key")))
    return (env.select("topic", "partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def cdc_dedup(log: DataFrame) -> DataFrame:
    """One row per log position (kafka_partition, kafka_offset); replayed copies collapse.

    Of the copies at one position, the first landed (earliest ``ingested_at``)
    is kept, so the result does not depend on which copy a task sees first.
    Redeliveries at different positions are all kept. Idempotent. An
    aggregate, so copies collapse map-side before the shuffle.
    """
    position = ["kafka_partition", "kafka_offset"]
    if "ingested_at" not in log.columns:
        return log.dropDuplicates(position)
    others = [c for c in log.columns if c not in position and c != "ingested_at"]
    first = F.min(F.struct(F.col("ingested_at"), *[F.col(c) for c in others])).alias("_first")
    return (log.groupBy(*position).agg(first)
            .select(*[F.col(c) if c in position else F.col("_first." + c).alias(c) for c in log.columns]))


# A date and time with a zone: Z or a UTC offset.
ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"


def _time(field: Column) -> Column:
    text = _typed(field, "string", "STRING")
    return F.when(text.rlike(ISO_TIME), whole_seconds(F.try_to_timestamp(text)))


def cdc_decode_transactions(log: DataFrame, ops=TRANSACTION_OPS) -> DataFrame:
    """Typed transaction rows from the log's after images.

    ``txn_ts`` is parsed from ISO 8601 text to UTC and cut to whole seconds;
    ``amount`` is the JSON number as an exact decimal(18,2). A field that is
    absent, NULL or of the wrong type gives NULL; such rows are kept.
    """
    _keep_repeated_keys(log)
    image, texts = F.col("_img"), ("currency_code", "txn_type", "status")
    fields = _fields(_json(F.col("payload_after")), "card_id", "terminal_id", "txn_ts", "amount", *texts)
    return _once(log.where(F.col("op").isin(list(ops))), "_img", fields).select(
        "kafka_partition", "kafka_offset", "op", "txn_id",
        _typed(image["card_id"], "long", "BIGINT").alias("card_id"),
        _typed(image["terminal_id"], "long", "BIGINT").alias("terminal_id"), _time(image["txn_ts"]).alias("txn_ts"),
        _typed(image["amount"], "decimal(18,2)", "BIGINT", "DECIMAL", "DOUBLE").alias("amount"),
        *[_typed(image[c], "string", "STRING").alias(c) for c in texts], "src_ts")


def cdc_decode_cards(log: DataFrame) -> DataFrame:
    """Typed card states from the card log: the before image for deletes, else the after image.

    ``is_deleted`` is 1 for a delete or when the image's flag is true or 1
    (JSON boolean, number or text), else 0. Absent fields give NULL, so a
    key-only delete has NULL attributes and ``is_deleted = 1``.
    """
    _keep_repeated_keys(log)
    is_delete = F.col("op") == "d"
    state = _json(F.when(is_delete, F.col("payload_before")).otherwise(F.col("payload_after")))
    parsed = _once(log, "_img", _fields(state, "card_number", "account_id", "status", "opened_at", "closed_at", "is_deleted"))
    image = F.col("_img")
    flag_set = F.lower(F.trim(F.try_variant_get(image["is_deleted"], "$", "string"))).isin("true", "1")
    return parsed.select(
        "card_id", "op", _typed(image["card_number"], "string", "STRING").alias("card_number"),
        _typed(image["account_id"], "long", "BIGINT").alias("account_id"), _typed(image["status"], "string", "STRING").alias("status"),
        _time(image["opened_at"]).alias("opened_at"), _time(image["closed_at"]).alias("closed_at"),
        F.when(is_delete | F.coalesce(flag_set, F.lit(False)), 1).otherwise(0).alias("is_deleted"),
        "src_ts", "kafka_partition", "kafka_offset")


def latest_by_position(decoded: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per ``key``: the one at the highest (kafka_partition, kafka_offset)."""
    others = [c for c in decoded.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (decoded.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(packed, F.struct("kafka_partition", "kafka_offset")).alias("_r"))
            .select(key, *[F.col("_r." + c).alias(c) for c in others]))
