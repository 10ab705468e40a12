"""ATM fraud detectors, the alert union and the daily fraud mart.

Each detector is: withdrawals of known cards -> a forward time window per
event -> the card's first qualifying event. An alert describes that *anchor*
event (the first event of the window), not the event that crossed a
threshold, and each card is reported at most once per detector, so the daily
mart counts newly flagged cards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    BLOCKED_STATUSES, OPEN_END, SUCCESS_STATUSES, WITHDRAWAL_TYPES, is_success, is_withdrawal, one_of_ignoring_case,
    stamp, utc_date,
)
from .temporal import SPLIT_SECONDS, InWindow, first_hit, forward_counts, next_in_key, point_in_time

ALERT_COLUMNS = ("fraud_dt", "fraud_ts", "fraud_txn_id", "card_id", "card_number", "terminal_id",
                 "fraud_type", "loaded_at")
MART_ALERT_COLUMNS = ("fraud_dt", "fraud_ts", "fraud_txn_id", "card_id", "card_number", "terminal_id",
                      "card_status_at_txn", "fraud_type", "loaded_at")
ORDER = ("txn_ts", "txn_id")


def card_withdrawals(fact: DataFrame, types=WITHDRAWAL_TYPES) -> DataFrame:
    """Withdrawals (any status) of transactions whose card is known."""
    return fact.where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()
                      & is_withdrawal(F.col("txn_type"), types))


def _alerts(hits: DataFrame, fraud_type: str, now: dt.datetime, extra: tuple[str, ...] = ()) -> DataFrame:
    return hits.select(
        utc_date(F.col("txn_ts")).alias("fraud_dt"), F.col("txn_ts").alias("fraud_ts"),
        F.col("txn_id").alias("fraud_txn_id"), "card_id", "card_number", "terminal_id", *extra,
        F.lit(fraud_type).alias("fraud_type"), stamp(now).alias("loaded_at"))


def _first_qualifying(events: DataFrame, counts: dict[str, InWindow], qualifies: Column, keep: tuple[str, ...],
                      split_seconds: int | None) -> DataFrame:
    windows = forward_counts(events.select("card_id", *ORDER, *keep), "card_id", "txn_ts", counts, split_seconds)
    return first_hit(windows, "card_id", ORDER, qualifies, keep)


def forward_window_stats(fact: DataFrame, win_sec: int = 600, small_amt_max: float = 10,
                         big_amt_min: float = 5000, success_statuses=SUCCESS_STATUSES,
                         types=WITHDRAWAL_TYPES, split_seconds: int | None = None) -> DataFrame:
    """For every withdrawal of a known card, statistics over its card's next ``win_sec`` seconds.

    ``n_events`` counts the window, ``n_small`` its amounts ``<= small_amt_max``,
    ``has_big_success`` whether it holds a successful amount ``>= big_amt_min``,
    ``n_terminals`` its distinct non-NULL terminals.
    """
    events = card_withdrawals(fact, types).select(
        "txn_id", "card_id", "txn_ts", "terminal_id",
        (F.col("amount") <= F.lit(small_amt_max)).alias("_small"),
        ((F.col("amount") >= F.lit(big_amt_min)) & is_success(F.col("status"), success_statuses)).alias("_big"))
    counts = {"n_events": InWindow(win_sec), "n_small": InWindow(win_sec, F.col("_small")), "_n_big": InWindow(win_sec, F.col("_big")),
              "n_terminals": InWindow(win_sec, distinct=F.col("terminal_id"))}
    out = forward_counts(events, "card_id", "txn_ts", counts, split_seconds).withColumn("has_big_success", F.col("_n_big") > 0)
    return out.select("txn_id", "card_id", "txn_ts", "n_events", "n_small", "has_big_success", "n_terminals")


def fraud_rapid_withdrawals(fact: DataFrame, now: dt.datetime, win_sec: int = 1200, min_cnt: int = 4,
                            min_terminals: int = 3, success_statuses=SUCCESS_STATUSES,
                            types=WITHDRAWAL_TYPES, split_seconds: int | None = None) -> DataFrame:
    """Each card's first burst: ``min_cnt`` successful withdrawals in ``win_sec`` at ``min_terminals`` terminals."""
    events = card_withdrawals(fact, types).where(is_success(F.col("status"), success_statuses))
    counts = {"_n": InWindow(win_sec), "_terms": InWindow(win_sec, distinct=F.col("terminal_id"))}
    hits = _first_qualifying(
        events, counts, (F.col("_n") >= min_cnt) & (F.col("_terms") >= min_terminals),
        ("card_number", "terminal_id"), split_seconds)
    return _alerts(hits, "rapid_withdrawals", now)


def fraud_amount_probe(fact: DataFrame, now: dt.datetime, win_sec: int = 600, small_cnt: int = 3,
                       small_amt_max: float = 10, big_amt_min: float = 5000,
                       success_statuses=SUCCESS_STATUSES, types=WITHDRAWAL_TYPES,
                       split_seconds: int | None = None) -> DataFrame:
    """Each card's first probe: ``small_cnt`` small withdrawals and one large successful one in ``win_sec``.

    Order inside the window is free and the anchor need be neither small nor
    large. Amount thresholds ignore currency.
    """
    events = card_withdrawals(fact, types).select(
        "card_id", "txn_ts", "txn_id", "card_number", "terminal_id",
        (F.col("amount") <= F.lit(small_amt_max)).alias("_small"),
        ((F.col("amount") >= F.lit(big_amt_min)) & is_success(F.col("status"), success_statuses)).alias("_big"))
    counts = {"_n_small": InWindow(win_sec, F.col("_small")), "_n_big": InWindow(win_sec, F.col("_big"))}
    hits = _first_qualifying(
        events, counts, (F.col("_n_small") >= small_cnt) & (F.col("_n_big") > 0),
        ("card_number", "terminal_id", "_small", "_big"), split_seconds)
    return _alerts(hits, "amount_probe", now)


def fraud_blocked_card_attempts(fact_with_status: DataFrame, now: dt.datetime, win_sec: int = 600,
                                min_cnt: int = 3, success_statuses=SUCCESS_STATUSES,
                                blocked_statuses=BLOCKED_STATUSES, types=WITHDRAWAL_TYPES,
                                split_seconds: int | None = None) -> DataFrame:
    """Each card's first run of ``min_cnt`` failed withdrawals in ``win_sec`` on a blocked, closed or deleted card.

    Takes the fact with ``card_status_at_txn`` and ``card_is_deleted`` (see
    ``card_state_at_txn``); the alert carries the anchor's status in its
    original case.
    """
    events = card_withdrawals(fact_with_status, types).where(
        ~is_success(F.col("status"), success_statuses)
        & (one_of_ignoring_case(F.col("card_status_at_txn"), blocked_statuses)
           | (F.col("card_is_deleted") == 1)))
    hits = _first_qualifying(
        events, {"_n": InWindow(win_sec)}, F.col("_n") >= min_cnt,
        ("card_number", "terminal_id", "card_status_at_txn"), split_seconds)
    return _alerts(hits, "blocked_card_attempts", now, ("card_status_at_txn",))


DETECTORS = ("rapid_withdrawals", "amount_probe", "blocked_card_attempts")


def detector_events(fact_with_status: DataFrame, small_amt_max: float = 10, big_amt_min: float = 5000,
                    success_statuses=SUCCESS_STATUSES, blocked_statuses=BLOCKED_STATUSES, types=WITHDRAWAL_TYPES) -> DataFrame:
    """Withdrawals of known cards with what the detectors count: successful, small, large and successful, failed while blocked."""
    ok = is_success(F.col("status"), success_statuses)
    return card_withdrawals(fact_with_status, types).select(
        "card_id", "txn_ts", "txn_id", "card_number", "terminal_id", "card_status_at_txn",
        ok.alias("_ok"),
        (F.col("amount") <= F.lit(small_amt_max)).alias("_small"),
        ((F.col("amount") >= F.lit(big_amt_min)) & ok).alias("_big"),
        (~ok & (one_of_ignoring_case(F.col("card_status_at_txn"), blocked_statuses)
                | (F.col("card_is_deleted") == 1))).alias("_blocked"))


def qualifying_events(events: DataFrame, rapid_win_sec: int = 1200, rapid_min_cnt: int = 4, rapid_min_terminals: int = 3,
                      probe_win_sec: int = 600, probe_small_cnt: int = 3, blocked_win_sec: int = 600,
                      blocked_min_cnt: int = 3, split_seconds: int | None = None) -> DataFrame:
    """Adds one boolean per detector to :func:`detector_events`: whether the window from this event on meets its rule.

    Each detector's events are a subset of a card's withdrawals, so its counts
    are conditional ones over windows of all of them, and an event can only
    qualify when it belongs to the detector's events itself.
    """
    counts = {
        "_r_n": InWindow(rapid_win_sec, F.col("_ok")),
        "_r_terms": InWindow(rapid_win_sec, F.col("_ok"), F.col("terminal_id")),
        "_p_small": InWindow(probe_win_sec, F.col("_small")),
        "_p_big": InWindow(probe_win_sec, F.col("_big")),
        "_b_n": InWindow(blocked_win_sec, F.col("_blocked")),
    }
    return forward_counts(events, "card_id", "txn_ts", counts, split_seconds).select(
        *events.columns,
        (F.col("_ok") & (F.col("_r_n") >= rapid_min_cnt) & (F.col("_r_terms") >= rapid_min_terminals)).alias("rapid_withdrawals"),
        ((F.col("_p_small") >= probe_small_cnt) & (F.col("_p_big") > 0)).alias("amount_probe"),
        (F.col("_blocked") & (F.col("_b_n") >= blocked_min_cnt)).alias("blocked_card_attempts"))


def fraud_alerts(fact_with_status: DataFrame, now: dt.datetime, **thresholds) -> DataFrame:
    """All three detectors in one pass; alerts in the columns of ``MART_ALERT_COLUMNS``.

    Gives exactly the rows of :func:`fraud_rapid_withdrawals`,
    :func:`fraud_amount_probe` and :func:`fraud_blocked_card_attempts` (with
    ``card_status_at_txn`` NULL for the first two). One shuffle, one sort and
    one window pass serve all three, and one aggregate finds every first hit.
    ``thresholds`` are those of :func:`qualifying_events`.
    """
    windows = qualifying_events(detector_events(fact_with_status), **thresholds)

    def anchor(fraud_type: str):
        status = F.col("card_status_at_txn") if fraud_type == "blocked_card_attempts" else F.lit(None).cast("string")
        return F.min(F.when(F.col(fraud_type), F.struct(
            F.col("txn_ts"), F.col("txn_id"), F.col("card_number"), F.col("terminal_id"),
            status.alias("card_status_at_txn"), F.lit(fraud_type).alias("fraud_type"))))

    hits = windows.groupBy("card_id").agg(*[anchor(t).alias(t) for t in DETECTORS])
    hit = F.explode(F.filter(F.array(*[F.col(t) for t in DETECTORS]), lambda h: h.isNotNull())).alias("_h")
    return hits.select("card_id", hit).select(
        utc_date(F.col("_h.txn_ts")).alias("fraud_dt"), F.col("_h.txn_ts").alias("fraud_ts"),
        F.col("_h.txn_id").alias("fraud_txn_id"), "card_id", F.col("_h.card_number").alias("card_number"),
        F.col("_h.terminal_id").alias("terminal_id"), F.col("_h.card_status_at_txn").alias("card_status_at_txn"),
        F.col("_h.fraud_type").alias("fraud_type"), stamp(now).alias("loaded_at"))


def fraud_incidents(fact_with_status: DataFrame, rapid_win_sec: int = 1200, probe_win_sec: int = 600,
                    blocked_win_sec: int = 600, split_seconds: int = SPLIT_SECONDS, **thresholds) -> DataFrame:
    """Every separate incident on a card, per detector, where an alert reports only the first qualifying event.

    Windows that share an event belong to one incident. A window starts with an
    event, so two of them share one exactly when the later starts before the
    earlier ends: an incident is a chain of qualifying events, each at most a
    window after the one before it, and it holds all of the detector's events
    in these windows. Times are whole seconds, as the fact holds them.

    Scale: a chain may run on for months on a busy card, so no step gathers a
    card. Each event looks up the latest qualifying event, and that one the
    latest start of a chain, both split by time as well as by card.
    """
    seconds = dict(zip(DETECTORS, (rapid_win_sec, probe_win_sec, blocked_win_sec)))
    judged = qualifying_events(detector_events(fact_with_status), rapid_win_sec=rapid_win_sec, probe_win_sec=probe_win_sec,
                               blocked_win_sec=blocked_win_sec, **thresholds)
    member = {"rapid_withdrawals": F.col("_ok"), "amount_probe": F.lit(True), "blocked_card_attempts": F.col("_blocked")}
    seen_by = F.filter(F.array(*[
        F.when(member[t], F.struct(F.lit(t).alias("fraud_type"), F.col(t).alias("qualifies"), F.lit(seconds[t]).alias("seconds")))
        for t in DETECTORS]), lambda d: d.isNotNull())
    events = judged.select("card_id", "txn_ts", "terminal_id", F.explode(seen_by).alias("_d")).select(
        F.struct("_d.fraud_type", "card_id").alias("series"), "txn_ts", "terminal_id", "_d.qualifies", "_d.seconds")

    anchors = events.where("qualifies").select("series", "txn_ts", "seconds").distinct()
    followed = next_in_key(anchors, "series", ("txn_ts",), "txn_ts", "next_ts", split_seconds)
    apart = F.unix_seconds("next_ts") - F.unix_seconds("txn_ts") > F.col("seconds")
    starts = (anchors.groupBy("series").agg(F.min("txn_ts").alias("start_ts"))
              .unionByName(followed.where(apart).select("series", F.col("next_ts").alias("start_ts")))
              .select("series", F.col("start_ts").alias("valid_from"), stamp(OPEN_END).alias("valid_to"), "start_ts"))
    chained = point_in_time(anchors, starts, "series", "txn_ts", ["start_ts"], split_seconds=split_seconds).select(
        "series", F.col("txn_ts").alias("valid_from"), "start_ts",
        F.timestamp_seconds(F.unix_seconds("txn_ts") + F.col("seconds") + 1).alias("valid_to"))
    inside = point_in_time(events, chained, "series", "txn_ts", ["start_ts"], split_seconds=split_seconds)
    return (inside.where(F.col("start_ts").isNotNull()).groupBy("series", "start_ts").agg(
        F.max("txn_ts").alias("end_ts"), F.count(F.lit(1)).alias("txn_cnt"), F.count_distinct("terminal_id").alias("terminal_cnt"))
        .select("series.fraud_type", "series.card_id", "start_ts", "end_ts", "txn_cnt", "terminal_cnt"))


def threshold_sweep(fact_with_status: DataFrame, windows=(300, 600, 1200, 1800, 3600), min_counts=(2, 3, 4, 5, 6),
                    min_terminals: int = 3, split_seconds: int | None = None) -> DataFrame:
    """Cards that each detector would flag for every window length and minimum count, against its default values.

    One row per detector, ``win_sec`` and ``min_cnt``. ``added_cards`` are
    flagged only with these values, ``lost_cards`` only with the default ones.
    For the amount probe ``min_cnt`` is the number of small withdrawals.

    The detectors run once, not once per pair: a card is flagged up to the
    largest count that it reaches in a window, so one aggregate per window
    length answers every minimum count.
    """
    defaults = {"rapid_withdrawals": (1200, 4), "amount_probe": (600, 3), "blocked_card_attempts": (600, 3)}
    lengths = sorted({*windows, *(seconds for seconds, _ in defaults.values())})
    counts, ok, terminal = {}, F.col("_ok"), F.col("terminal_id")
    for w in lengths:
        counts |= {f"_ok_{w}": InWindow(w, ok), f"_terminals_{w}": InWindow(w, ok, terminal),
                   f"_small_{w}": InWindow(w, F.col("_small")), f"_big_{w}": InWindow(w, F.col("_big")),
                   f"_blocked_{w}": InWindow(w, F.col("_blocked"))}
    counted = forward_counts(detector_events(fact_with_status), "card_id", "txn_ts", counts, split_seconds)

    def reached(fraud_type: str, w: int):
        return {"rapid_withdrawals": F.when(F.col("_ok") & (F.col(f"_terminals_{w}") >= min_terminals), F.col(f"_ok_{w}")),
                "amount_probe": F.when(F.col(f"_big_{w}") > 0, F.col(f"_small_{w}")),
                "blocked_card_attempts": F.when(F.col("_blocked"), F.col(f"_blocked_{w}"))}[fraud_type]

    cards = counted.groupBy("card_id").agg(*[
        F.coalesce(F.max(reached(t, w)), F.lit(0)).alias(f"{t}_{w}") for t in DETECTORS for w in lengths])
    grid = F.array(*[
        F.struct(F.lit(t).alias("fraud_type"), F.lit(w).alias("win_sec"), F.lit(n).alias("min_cnt"),
                 (F.col(f"{t}_{w}") >= n).alias("now"), (F.col(f"{t}_{defaults[t][0]}") >= defaults[t][1]).alias("before"))
        for t in DETECTORS for w in windows for n in min_counts])
    found = cards.select(F.explode(grid).alias("g")).select("g.*").groupBy("fraud_type", "win_sec", "min_cnt").agg(
        F.count_if("now").alias("flagged_cards"), F.count_if(F.col("now") & ~F.col("before")).alias("added_cards"),
        F.count_if(F.col("before") & ~F.col("now")).alias("lost_cards"))
    # Pairs stay in the result when there is no card at all.
    pairs = [(t, w, n) for t in DETECTORS for w in windows for n in min_counts]
    every = fact_with_status.sparkSession.createDataFrame(pairs, "fraud_type string, win_sec int, min_cnt int")
    return every.join(found, ["fraud_type", "win_sec", "min_cnt"], "left").na.fill(0)


def union_alerts(*alerts: DataFrame) -> DataFrame:
    """All alerts as ``(fraud_dt, fraud_type)`` pairs; equal pairs repeat."""
    out = None
    for a in alerts:
        part = a.select("fraud_dt", "fraud_type")
        out = part if out is None else out.unionByName(part)
    return out


def fraud_daily(*alerts: DataFrame) -> DataFrame:
    """Alerts per (fraud_dt, fraud_type), ordered by both; no zero rows."""
    return (union_alerts(*alerts).groupBy("fraud_dt", "fraud_type")
            .agg(F.count(F.lit(1)).alias("fraud_cnt"))
            .orderBy("fraud_dt", "fraud_type"))


def all_alerts(rapid: DataFrame, probe: DataFrame, blocked: DataFrame) -> DataFrame:
    """The three detectors' alerts in one table; ``card_status_at_txn`` is NULL for the first two."""
    no_status = F.lit(None).cast("string").alias("card_status_at_txn")
    return (rapid.select(*ALERT_COLUMNS[:6], no_status, *ALERT_COLUMNS[6:])
            .unionByName(probe.select(*ALERT_COLUMNS[:6], no_status, *ALERT_COLUMNS[6:]))
            .unionByName(blocked.select(*MART_ALERT_COLUMNS)))


def card_velocity_daily(fact: DataFrame, win_sec: int = 1200, success_statuses=SUCCESS_STATUSES, types=WITHDRAWAL_TYPES,
                        split_seconds: int | None = None) -> DataFrame:
    """Features per card and UTC day with a withdrawal: how many, at how many terminals, how many declined, and the largest burst.

    ``max_burst_20m`` is the largest number of successful withdrawals within
    ``win_sec`` seconds of one made on that day; the window may run past midnight.
    """
    events = card_withdrawals(fact, types).withColumn("day", utc_date(F.col("txn_ts")))
    daily = events.groupBy("card_id", "day").agg(
        F.count(F.lit(1)).alias("withdrawal_cnt"), F.count_distinct("terminal_id").alias("terminal_cnt"),
        F.avg(F.coalesce(F.lower("status") == "declined", F.lit(False)).cast("double")).alias("declined_share"))
    successful = events.where(is_success(F.col("status"), success_statuses)).select("card_id", "day", "txn_ts")
    windows = forward_counts(successful, "card_id", "txn_ts", {"n": InWindow(win_sec)}, split_seconds)
    bursts = windows.groupBy("card_id", "day").agg(F.max("n").alias("n"))
    return daily.join(bursts, ["card_id", "day"], "left").select(
        "card_id", "day", "withdrawal_cnt", "terminal_cnt", "declined_share", F.coalesce("n", F.lit(0)).cast("long").alias("max_burst_20m"))


def terminal_exposure(alerts: DataFrame) -> DataFrame:
    """Per terminal and day, the alerts anchored there and the cards involved, to find compromised terminals.

    A card has at most one alert of each type, so a terminal's daily list of
    cards stays as short as the number of cards first flagged there.
    """
    cards = F.sort_array(F.collect_set("card_id"))
    return alerts.where(F.col("terminal_id").isNotNull()).groupBy("terminal_id", "fraud_dt").agg(
        F.count(F.lit(1)).alias("alert_cnt"), F.count_distinct("card_id").alias("card_cnt"), cards.alias("card_ids"))
