"""Continuous fraud alerts: withdrawals judged as they arrive, however late.

The scheduled detectors look forward from a burst's first withdrawal. An alert
that should go out at once belongs to the withdrawal that completes the pattern,
so here each withdrawal is judged by its card's last minutes. More withdrawals can
only complete more patterns, never undo one; a late arrival therefore adds alerts,
for itself or for later withdrawals that were judged without it, and an alert that
went out stays right.

State is kept per group of cards and stretch of time. Most cards have a few withdrawals
in a stretch, so a group of them is judged in one pass; a hot card is spread over many
tasks, and a withdrawal is judged again only with its neighbours in time.
Spark's state store and file sink make a restarted stream go on without lost or
repeated alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import SUCCESS_STATUSES, WITHDRAWAL_TYPES, epoch_seconds, is_success, is_withdrawal
from ..operators import cdc

# The judging code travels to the executors with the query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Width of the stretches of time that a card's state is split into, in seconds.
STRETCH_SECONDS = 6 * 3600
# Groups that the cards are dealt to; a group's withdrawals of one stretch are handled together.
CARD_GROUPS = 64
OWN, AT_TERMINAL, SUCCESSFUL, SMALL, BIG, RAPID, PROBE = (1 << k for k in range(7))
WITHDRAWAL = np.dtype([("t", "<i8"), ("txn_id", "<i8"), ("terminal_id", "<i8"), ("flags", "<i4")])
OF_CARD = np.dtype([("card_id", "<i8"), *WITHDRAWAL.descr])
FRAUD_TYPES = {RAPID: "rapid_withdrawals", PROBE: "amount_probe"}
ALERTS = "fraud_type string, card_id long, txn_id long, txn_ts timestamp"


@dataclass(frozen=True)
class Thresholds:
    """When withdrawals are a rapid burst or an amount probe; windows are in seconds."""

    rapid_win_sec: int = 1200
    rapid_min_cnt: int = 4
    rapid_min_terminals: int = 3
    probe_win_sec: int = 600
    probe_small_cnt: int = 3
    probe_small_amt_max: float = 10
    probe_big_amt_min: float = 5000


class _Latest:
    """The ``n`` values seen last, each with the time it was last seen."""

    def __init__(self, n: int):
        self.n, self.seen = n, {}

    def add(self, value: int, t: int) -> None:
        self.seen.pop(value, None)
        self.seen[value] = t
        if len(self.seen) > self.n:
            del self.seen[next(iter(self.seen))]

    def all_since(self, t: int) -> bool:
        """Whether ``n`` different values were seen at or after ``t``."""
        return len(self.seen) == self.n and next(iter(self.seen.values())) >= t


def judge(withdrawals: np.ndarray, rules: Thresholds) -> np.ndarray:
    """For one card's withdrawals in order of time, ``RAPID`` and ``PROBE`` where one completes the pattern.

    A window reaches back from a withdrawal and holds all of the same second.
    Takes one pass: of each kind only the few values seen last matter.
    """
    found = np.zeros(len(withdrawals), dtype=np.int32)
    successful, terminals = _Latest(rules.rapid_min_cnt), _Latest(rules.rapid_min_terminals)
    small, big = _Latest(rules.probe_small_cnt), _Latest(1)
    rows = withdrawals.tolist()
    start = 0
    while start < len(rows):
        t, end = rows[start][0], start
        while end < len(rows) and rows[end][0] == t:
            _, txn_id, terminal_id, flags = rows[end]
            if flags & SUCCESSFUL:
                successful.add(txn_id, t)
                if flags & AT_TERMINAL:
                    terminals.add(terminal_id, t)
            if flags & SMALL:
                small.add(txn_id, t)
            if flags & BIG:
                big.add(0, t)
            end += 1
        since = t - rules.rapid_win_sec
        rapid = successful.all_since(since) and terminals.all_since(since)
        since = t - rules.probe_win_sec
        probe = small.all_since(since) and big.all_since(since)
        for k in range(start, end):
            found[k] = (RAPID if rapid and rows[k][3] & SUCCESSFUL else 0) | (PROBE if probe else 0)
        start = end
    return found


def add_withdrawals(known: np.ndarray, new: np.ndarray, rules: Thresholds) -> tuple[np.ndarray, np.ndarray]:
    """The withdrawals of a card's stretch with new ones added, and (fraud type, t, txn_id) for each new alert.

    Copies of known withdrawals change nothing. Only withdrawals that a new one can reach are judged again.
    """
    every = np.concatenate([known, new])
    content = {name: every[name] for name in ("t", "txn_id", "terminal_id")} | {"flags": every["flags"] & ~(RAPID | PROBE)}
    # Of equal ones the first stays, which is the known one.
    order = np.lexsort([content[name] for name in reversed(WITHDRAWAL.names)])
    stays = np.ones(len(order), dtype=bool)
    stays[1:] = np.logical_or.reduce([np.diff(column[order]) != 0 for column in content.values()])
    order = order[stays]
    withdrawals, arrived = every[order], order >= len(known)
    none = np.zeros(0, dtype=[("type", "<i4"), ("t", "<i8"), ("txn_id", "<i8")])
    if not arrived.any():
        return known, none
    reach = max(rules.rapid_win_sec, rules.probe_win_sec)
    t = withdrawals["t"]
    times = t[arrived]
    up_to_now = np.searchsorted(times, t, side="right")
    # A new one lies in the windows of these, and these windows hold no others than those near a new one.
    affected = up_to_now > np.searchsorted(times, t - reach)
    near = np.flatnonzero(affected | (np.searchsorted(times, t + reach, side="right") > up_to_now))
    part = withdrawals[near]
    found = judge(part, rules)
    found[~affected[near] | (part["flags"] & OWN == 0)] = 0
    alerts = [none]
    for kind in (RAPID, PROBE):
        if (found & kind).any():
            key = part[["t", "txn_id"]]
            told = np.unique(key[part["flags"] & kind != 0])
            fresh = np.setdiff1d(key[found & kind != 0], told)
            alerts.append(np.array([(kind, t, txn_id) for t, txn_id in fresh.tolist()], dtype=none.dtype))
    withdrawals["flags"][near] |= found
    return withdrawals, np.concatenate(alerts)


def add_withdrawals_of_cards(known: np.ndarray, new: np.ndarray, rules: Thresholds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`add_withdrawals` for the withdrawals of many cards (``OF_CARD``); also the card of each new alert.

    The cards are lined up on one axis of time, further apart than any window reaches, so one pass judges them all.
    """
    every = np.concatenate([known, new])
    cards, place = np.unique(every["card_id"], return_inverse=True)
    start = every["t"].min()
    apart = every["t"].max() - start + max(rules.rapid_win_sec, rules.probe_win_sec) + 1
    line = np.empty(len(every), dtype=WITHDRAWAL)
    for name in WITHDRAWAL.names:
        line[name] = every[name]
    line["t"] += place * apart - start
    withdrawals, alerts = add_withdrawals(line[:len(known)], line[len(known):], rules)
    if len(withdrawals) == len(known):
        return known, alerts, alerts["t"]
    place, t = np.divmod(withdrawals["t"], apart)
    content = np.empty(len(withdrawals), dtype=OF_CARD)
    for name in WITHDRAWAL.names:
        content[name] = withdrawals[name]
    content["card_id"], content["t"] = cards[place], t + start
    place, t = np.divmod(alerts["t"], apart)
    alerts["t"] = t + start
    return content, alerts, cards[place]


def _alerts_of_stretch(rules: Thresholds):
    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = np.concatenate([np.rec.fromarrays([b[c].to_numpy() for c in OF_CARD.names], dtype=OF_CARD) for b in batches])
        known = np.frombuffer(state.get[0], dtype=OF_CARD) if state.exists else new[:0]
        withdrawals, alerts, cards = add_withdrawals_of_cards(known, new, rules)
        if len(withdrawals) > len(known):
            state.update((withdrawals.tobytes(),))
        if len(alerts):
            yield pd.DataFrame({"fraud_type": [FRAUD_TYPES[k] for k in alerts["type"].tolist()], "card_id": cards,
                                "txn_id": alerts["txn_id"], "txn_ts": pd.to_datetime(alerts["t"], unit="s", utc=True)})

    return update


def fraud_alerts_of(transactions: DataFrame, rules: Thresholds = Thresholds(), stretch_seconds: int = STRETCH_SECONDS,
                    success_statuses=SUCCESS_STATUSES, types=WITHDRAWAL_TYPES, card_groups: int = CARD_GROUPS) -> DataFrame:
    """A stream of alerts from a stream of typed transactions: fraud_type, card_id, txn_id and txn_ts.

    ``rapid_withdrawals`` marks a successful withdrawal that ends a window with
    enough successful ones at enough terminals; ``amount_probe`` any withdrawal
    that ends a window with enough small amounts and a successful large one.
    Transactions are counted by ``txn_id``. Each alert comes once, whatever the
    order, repeats and batches in which the transactions come. State is never
    dropped, because there is no limit to how late a transaction may come.
    Withdrawals of a stretch are held by one task at a time for each of
    ``card_groups``; a checkpoint stays bound to the number it began with.
    """
    t, ok = epoch_seconds(F.col("txn_ts")), is_success(F.col("status"), success_statuses)
    stretch = max(stretch_seconds, rules.rapid_win_sec, rules.probe_win_sec)
    marks = ((F.col("terminal_id").isNotNull(), AT_TERMINAL), (ok, SUCCESSFUL), (F.col("amount") <= rules.probe_small_amt_max, SMALL),
             (ok & (F.col("amount") >= rules.probe_big_amt_min), BIG))
    flags = sum((F.when(condition, mark).otherwise(0) for condition, mark in marks), F.lit(0))
    withdrawals = transactions.where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull() & is_withdrawal(F.col("txn_type"), types)).select(
        "card_id", t.alias("t"), F.floor(t / stretch).alias("own"), "txn_id", F.coalesce("terminal_id", F.lit(0)).alias("terminal_id"), flags.alias("flags"))
    # The end of a stretch is also part of the windows at the start of the next one.
    near_end = F.col("t") + max(rules.rapid_win_sec, rules.probe_win_sec) >= (F.col("own") + 1) * stretch
    placed = withdrawals.withColumn("stretch", F.explode(F.when(near_end, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own"))))
    placed = placed.withColumn("flags", F.when(F.col("stretch") == F.col("own"), F.col("flags") + OWN).otherwise(F.col("flags")))
    group = F.pmod(F.xxhash64("card_id"), F.lit(card_groups)).alias("card_group")
    return placed.select(group, "stretch", *OF_CARD.names).groupBy("card_group", "stretch").applyInPandasWithState(
        _alerts_of_stretch(rules), ALERTS, "withdrawals binary", "append", GroupStateTimeout.NoTimeout)


def alert_stream(messages: DataFrame, output: str, checkpoint: str, rules: Thresholds = Thresholds(), available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends the alerts in captured transactions to the Parquet table at ``output``; returns the query."""
    arrival = F.current_timestamp()
    log = cdc.cdc_transaction_log(cdc.cdc_route(cdc.cdc_unwrap(messages, arrival)), arrival)
    writer = (fraud_alerts_of(cdc.cdc_decode_transactions(log), rules).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
