"""Per-key time-series operators: forward windows, first hits, versions and as-of lookups.

Every operator here is split by time as well as by key. A key (one card) may
hold a large share of all rows, and a window partitioned by the key alone would
put all of them into one task. Instead, rows are grouped by ``(key, time
bucket)``, and what crosses a bucket boundary is handled explicitly:

* forward windows copy the first ``seconds`` of each bucket into the previous
  bucket, so every window lies inside one group;
* "next row" and "last row before" questions are answered inside the bucket
  first, and across buckets from a one-row-per-bucket summary, whose size is
  bounded by the time span, not by the number of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import OPEN_END, epoch_seconds, stamp, version_key

# Default width of the time buckets that split a hot key, in seconds.
SPLIT_SECONDS = 3600


class InWindow(NamedTuple):
    """What to count in the ``seconds`` after an event: its rows, those that meet ``where``, or their ``distinct`` non-NULL values."""

    seconds: int
    where: Column | None = None
    distinct: Column | None = None


def forward_counts(events: DataFrame, key: str, ts: str, counts: Mapping[str, InWindow], split_seconds: int | None = None) -> DataFrame:
    """For every event, counts over the same key's events from it to some seconds later.

    A window holds the events ``t <= t' <= t + seconds`` (``t`` = whole epoch
    seconds of ``ts``), earlier events of the same second included. Events
    with a NULL key or time are dropped.

    Cost grows with the number of events, not with how many a window holds: a
    count is the running total at the end of the window less that before its
    start. Of a value that occurs several times in the window all but one
    occurrence are taken off again: those that follow another of the same
    value within the window. A repeat after more than ``seconds`` never does;
    any other one lies in the window unless it ends after it or began before
    it, and it cannot do both, so these too are differences of running totals.

    Scale: rows are grouped by (key, bucket of ``split_seconds``, by default
    an hour or three times the longest window, whichever is longer); an event
    also joins the previous bucket's group, as a non-anchor, when it lies
    within the longest window of its bucket's start. Every window then falls
    inside one group, a hot key spreads over as many tasks as it has busy
    buckets, and the extra shuffle volume is about ``longest / split_seconds``.
    """
    reach = max(int(c.seconds) for c in counts.values())
    # By default a bucket spans at least three windows, so at most about a third of the rows are copied.
    split = max(int(split_seconds), reach, 1) if split_seconds else max(SPLIT_SECONDS, 3 * reach, 1)
    t, part = F.col("_t"), (key, "_part")
    prepared = (events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .withColumn("_t", epoch_seconds(F.col(ts)))
                .withColumn("_b", F.floor(t / F.lit(split))))
    in_reach = (t - F.col("_b") * F.lit(split)) <= F.lit(reach)
    spread = prepared.withColumn(
        "_part", F.explode(F.when(in_reach, F.array(F.col("_b"), F.col("_b") - 1)).otherwise(F.array(F.col("_b")))))
    # Events that a join has already dealt out by key would stay so, with all of a hot key in one task.
    spread = spread.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), *part)

    totals, gaps = {}, {}
    for name, (seconds, where, distinct) in counts.items():
        if distinct is None:
            one = F.lit(1) if where is None else F.coalesce(where.cast("int"), F.lit(0))
            totals[name] = one, one
            continue
        # Counts given the same columns share the pass that finds repeats of a value.
        columns = id(where), id(distinct)
        if columns not in gaps:
            value, before, after = gaps[columns] = f"_value_{name}", f"_before_{name}", f"_after_{name}"
            same = Window.partitionBy(*part, value).orderBy("_t")
            spread = spread.withColumn(value, distinct if where is None else F.when(where, distinct)).withColumns(
                {before: t - F.lag("_t").over(same), after: F.lead("_t").over(same) - t})
        value, before, after = gaps[columns]

        def without_repeat(gap: str) -> Column:
            return F.when(F.col(value).isNotNull() & (F.col(gap).isNull() | (F.col(gap) > seconds)), 1).otherwise(0)

        totals[name] = without_repeat(before), without_repeat(after)

    running = Window.partitionBy(*part).orderBy("_t")
    counted = spread.select("*", *[
        (F.sum(until).over(running.rangeBetween(Window.unboundedPreceding, int(counts[name].seconds)))
         - F.coalesce(F.sum(before).over(running.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias(name)
        for name, (until, before) in totals.items()])
    return counted.where(F.col("_part") == F.col("_b")).select(*events.columns, *counts)


def first_hit(df: DataFrame, key: str, order: Sequence[str], condition: Column | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the earliest row by ``order`` among rows meeting ``condition``.

    Keys without such a row vanish. Built as ``min(struct(order..., row))``,
    an aggregate that is combined map-side, so a hot key costs one small
    partial result per task rather than one large window partition.
    """
    rows = df.where(condition) if condition is not None else df
    columns = [c for c in (columns or rows.columns) if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in columns])
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(packed).alias("_hit"))
            .select(key, *[F.col("_hit." + c).alias(c) for c in (*order, *columns)]))


def _bucket(ts: Column, split_seconds: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(int(split_seconds)))


def next_in_key(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                split_seconds: int = SPLIT_SECONDS) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same key by ``order``; NULL for the last.

    ``order[0]`` must be a timestamp. Rows are ranked inside (key, bucket);
    the last row of a bucket takes the first row of the key's next non-empty
    bucket, found over a one-row-per-bucket summary.
    """
    ts = order[0]
    b = df.withColumn("_b", _bucket(F.col(ts), split_seconds))
    local = Window.partitionBy(key, "_b").orderBy(*order)
    with_local = b.withColumn("_next_local", F.lead(value).over(local))
    summary = (with_local.groupBy(key, "_b")
               .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_first")))
    across = Window.partitionBy(key).orderBy("_b")
    bridge = summary.select(key, "_b", F.lead(F.col("_first._v")).over(across).alias("_next_bucket"))
    return (with_local.join(bridge, [key, "_b"], "left")
            .withColumn(out, F.coalesce(F.col("_next_local"), F.col("_next_bucket")))
            .drop("_b", "_next_local", "_next_bucket"))


def scd2(changes: DataFrame, key: str, ts: str, tiebreak: Sequence[str], now: dt.datetime,
         sk: str = "card_sk", split_seconds: int = SPLIT_SECONDS) -> DataFrame:
    """Type-2 versions: one per change, valid from its time until the key's next change.

    A key's changes are ordered by ``(ts, *tiebreak)``. ``valid_from`` is
    ``ts``; ``valid_to`` is the next change's ``ts``, or 2999-12-31 for the
    last, which is the current version (``is_current = 1``). Equal times give
    zero-length versions; a delete stays current. ``sk`` is a surrogate key
    made of the change's log position, so ``tiebreak`` names its partition and
    offset.
    """
    order = [ts, *tiebreak]
    nxt = next_in_key(changes, key, order, ts, "_next_ts", split_seconds)
    return (nxt.withColumn(sk, version_key(*[F.col(c) for c in tiebreak]))
            .withColumn("valid_from", F.col(ts))
            .withColumn("valid_to", F.coalesce(F.col("_next_ts"), stamp(OPEN_END)))
            .withColumn("is_current", F.col("_next_ts").isNull().cast("int"))
            .withColumn("loaded_at", stamp(now))
            .drop("_next_ts"))


def point_in_time(events: DataFrame, versions: DataFrame, key: str, ts: str, columns: Sequence[str],
                  valid_from: str = "valid_from", valid_to: str = "valid_to",
                  tiebreak: Sequence[str] = (), split_seconds: int = SPLIT_SECONDS) -> DataFrame:
    """Each event with ``columns`` of the key's version in force at the event's time.

    The version in force is the latest one (by ``valid_from``, then
    ``tiebreak``) with ``valid_from <= ts``, provided ``ts < valid_to``; at
    most one matches, and zero-length versions never do. Unmatched events,
    and events with a NULL key or time, get NULL columns. One output row per
    event row.

    Plan: events and versions are interleaved in one stream per (key, time
    bucket) and the latest version is carried forward to each event; an event
    with no version earlier in its bucket takes the last version of the key's
    earlier buckets from a one-row-per-bucket summary. No event is paired with
    more than one version, so a key with many versions and many events costs
    rows, not their product. Events travel whole through the stream, so no
    join back to the events is needed.
    """
    ev_cols = events.columns
    vorder = F.struct(F.col(valid_from).alias("_at"), *[F.col(c) for c in tiebreak])
    vers = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("_k"), F.col(valid_from).alias("_time"), F.lit(0).alias("_kind"),
        F.struct(vorder.alias("_order"), *[F.col(c) for c in (valid_to, *columns)]).alias("_ver"))
    placeable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    # Events that cannot be placed get no key, and a spread-out bucket so they do not share a task.
    probe = events.select(
        F.when(placeable, F.col(key)).alias("_k"), F.col(ts).alias("_time"), F.lit(1).alias("_kind"),
        F.lit(None).cast(vers.schema["_ver"].dataType).alias("_ver"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
        F.when(placeable, _bucket(F.col(ts), split_seconds))
         .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in ev_cols]), F.lit(4096))).alias("_b"))
    stream = (vers.withColumn("_ev", F.lit(None).cast(probe.schema["_ev"].dataType))
              .withColumn("_b", _bucket(F.col("_time"), split_seconds))
              .unionByName(probe))
    local = (Window.partitionBy("_k", "_b").orderBy(F.col("_time"), F.col("_kind"), F.col("_ver._order"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stream.withColumn("_cur", F.last("_ver", ignorenulls=True).over(local))
    last_in_bucket = F.max(F.when(F.col("_kind") == 0, F.struct(F.col("_ver._order").alias("o"),
                                                                 F.col("_ver").alias("v"))))
    summary = carried.groupBy("_k", "_b").agg(last_in_bucket["v"].alias("_last"))
    across = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bridge = summary.select("_k", "_b", F.last("_last", ignorenulls=True).over(across).alias("_before"))
    probes = (carried.where(F.col("_kind") == 1)
              .join(bridge, ["_k", "_b"], "left")
              .withColumn("_v", F.coalesce("_cur", "_before")))
    in_force = F.col("_v").isNotNull() & (F.col("_time") < F.col("_v." + valid_to))
    return probes.select(*[F.col("_ev." + c).alias(c) for c in ev_cols],
                         *[F.when(in_force, F.col("_v." + c)).alias(c) for c in columns])


def event_sequences(df: DataFrame, key: str, order: Sequence[str], arrays: Mapping[str, str],
                    keep: Sequence[str] = (), chunk_seconds: int = 86400, per_chunk: bool = False) -> DataFrame:
    """One row per key with its rows in ``order`` as parallel arrays.

    ``arrays`` maps an output array column to the input column it collects;
    NULL values stay as elements, so all arrays align by position. ``keep``
    columns are taken from the key's first row. Rows are first collected and
    sorted per (key, chunk of ``chunk_seconds``) in parallel, then the sorted
    chunks are concatenated. With ``per_chunk`` the result stops there: one
    row per (key, chunk), with ``chunk_start``, which keeps every row bounded
    however long a key's history grows.
    """
    ts = order[0]
    fields = [*order, *[c for c in dict.fromkeys(arrays.values()) if c not in order], *keep]
    fields = list(dict.fromkeys(fields))
    elem = F.struct(*[F.col(c) for c in fields])
    chunks = (df.where(F.col(key).isNotNull())
              .withColumn("_chunk", F.floor(epoch_seconds(F.col(ts)) / F.lit(int(chunk_seconds))))
              .groupBy(key, "_chunk")
              .agg(F.array_sort(F.collect_list(elem)).alias("_rows")))
    if per_chunk:
        return chunks.select(
            key, F.timestamp_seconds(F.col("_chunk") * F.lit(int(chunk_seconds))).alias("chunk_start"),
            *[F.col("_rows")[0][c].alias(c) for c in keep],
            *[F.transform("_rows", _field(src)).alias(name) for name, src in arrays.items()])
    whole = (chunks.groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_chunk"), F.col("_rows")))).alias("_days"))
             .select(key, F.flatten(F.transform("_days", lambda d: d["_rows"])).alias("_rows")))
    return whole.select(
        key, *[F.col("_rows")[0][c].alias(c) for c in keep],
        *[F.transform("_rows", _field(src)).alias(name) for name, src in arrays.items()])


def _field(name: str):
    return lambda r: r[name]
