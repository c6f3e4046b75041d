"""Fraud detectors and the country aggregate over enriched transactions.

All detectors key on the full card number and report the masked one. Windows
are epoch-aligned and half-open on ``event_time`` (epoch milliseconds).

Scale notes. Every grouping key includes a time bucket, so one very busy
card (or country) is split over many tasks instead of landing in one. Money
is summed as whole cents. The sliding-window detector pre-aggregates 5-minute
panes and sends panes and large amounts to two spans, not to 12 windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.cards import mask_card
from cardwatch.functions.money import cents, from_cents, percent_half_up, round2
from cardwatch.functions.times import bucket_start

# Velocity rule.
VELOCITY_WINDOW_MS = 60_000
VELOCITY_THRESHOLD = 5
VELOCITY_CRITICAL = 10
# Geo-hop rule.
GEO_HOP_WITHIN_MS = 600_000
# Amount-anomaly rule.
ANOMALY_WINDOW_MS = 3_600_000
ANOMALY_SLIDE_MS = 300_000
ANOMALY_FACTOR = 3.0
ANOMALY_MIN_AMOUNT = 500.0
ANOMALY_CRITICAL_FACTOR = 5.0
# Country aggregate.
COUNTRY_WINDOW_MS = 300_000

# Per-card work is split into buckets of this size (must be >= any pairing
# bound or lookback) so that a card with a huge share of rows still spreads.
CARD_BUCKET_MS = 3_600_000

VELOCITY_COLUMNS = [
    "alert_type", "severity", "card_number", "recommended_action", "transaction_count",
    "window_seconds", "threshold", "total_amount", "unique_merchants", "window_start",
    "window_end", "alert_time",
]
GEO_HOP_COLUMNS = [
    "alert_type", "severity", "card_number", "recommended_action", "first_country", "first_city",
    "first_time", "first_amount", "second_country", "second_city", "second_time", "second_amount",
    "time_between_ms", "reason", "alert_time",
]
ANOMALY_COLUMNS = [
    "alert_type", "severity", "card_number", "recommended_action", "transaction_amount",
    "rolling_average", "anomaly_factor", "threshold_factor", "merchant", "country",
    "window_start", "window_end", "transactions_in_window", "alert_time",
]
COUNTRY_STATS_COLUMNS = [
    "aggregation_type", "country", "window_start", "window_end", "transaction_count",
    "total_amount", "average_amount", "max_transaction", "unique_cards", "high_risk_count",
    "high_risk_percentage",
]
ALERT_COLUMNS = [
    ("alert_type", "string"), ("severity", "string"), ("card_number", "string"),
    ("recommended_action", "string"), ("alert_time", "long"),
    ("transaction_count", "int"), ("window_seconds", "int"), ("threshold", "int"),
    ("total_amount", "double"), ("unique_merchants", "long"), ("window_start", "long"),
    ("window_end", "long"), ("first_country", "string"), ("first_city", "string"),
    ("first_time", "string"), ("first_amount", "double"), ("second_country", "string"),
    ("second_city", "string"), ("second_time", "string"), ("second_amount", "double"),
    ("time_between_ms", "long"), ("reason", "string"), ("transaction_amount", "double"),
    ("rolling_average", "double"), ("anomaly_factor", "double"), ("threshold_factor", "double"),
    ("merchant", "string"), ("transactions_in_window", "int"),
]


# ---------------------------------------------------------------- velocity

def velocity_aggregates() -> list[Column]:
    """Aggregates of one card-minute: rows, exact cents, distinct merchants.

    A null merchant id counts as one value, hence the struct wrapper. The
    merchants are gathered as a set, which is never larger than the registry:
    a distinct count would shuffle the rows a second time.
    """
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(F.col("amount"))).alias("_cents"),
        F.size(F.collect_set(F.struct(F.col("merchant_id")))).alias("_merchants"),
        F.first("masked_card", ignorenulls=True).alias("_masked"),
    ]


def velocity_rows(agg: DataFrame, window_ms: int = VELOCITY_WINDOW_MS, threshold: int = VELOCITY_THRESHOLD,
                  critical: int = VELOCITY_CRITICAL, keep: Sequence[str] = ()) -> DataFrame:
    """Alert rows from card-window aggregates with ``_wstart`` in epoch ms, and the columns ``keep``."""
    crit = F.col("_n") > critical
    wend = F.col("_wstart") + F.lit(window_ms)
    return agg.filter(F.col("_n") > threshold).select(
        F.lit("VELOCITY_ATTACK").alias("alert_type"),
        F.when(crit, "CRITICAL").otherwise("HIGH").alias("severity"),
        F.col("_masked").alias("card_number"),
        F.when(crit, "BLOCK_CARD_IMMEDIATELY").otherwise("FLAG_FOR_REVIEW").alias("recommended_action"),
        F.col("_n").cast("int").alias("transaction_count"),
        F.lit(window_ms // 1000).cast("int").alias("window_seconds"),
        F.lit(threshold).cast("int").alias("threshold"),
        round2(from_cents(F.col("_cents"))).alias("total_amount"),
        F.col("_merchants").cast("long").alias("unique_merchants"),
        F.col("_wstart").cast("long").alias("window_start"),
        wend.cast("long").alias("window_end"),
        wend.cast("long").alias("alert_time"),
        *keep,
    )


def velocity_alerts(rows: DataFrame, window_ms: int = VELOCITY_WINDOW_MS, threshold: int = VELOCITY_THRESHOLD,
                    critical: int = VELOCITY_CRITICAL) -> DataFrame:
    """More than ``threshold`` transactions on a card in one tumbling window."""
    agg = (rows.groupBy(F.col("card_number"), bucket_start(F.col("event_time"), window_ms).alias("_wstart"))
           .agg(*velocity_aggregates()))
    return velocity_rows(agg, window_ms, threshold, critical)


def card_window_counts(rows: DataFrame, window_ms: int = VELOCITY_WINDOW_MS) -> DataFrame:
    """Rows per full card number and tumbling window (the velocity base)."""
    return (rows.groupBy(F.col("card_number"), bucket_start(F.col("event_time"), window_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.min("transaction_id").alias("first_transaction_id")))


# ---------------------------------------------------------------- pairs

def consecutive_pairs(rows: DataFrame, within_ms: int, carry: Sequence[str], key: str = "card_number",
                      time_col: str = "event_time", id_col: str = "transaction_id",
                      bucket_ms: int = CARD_BUCKET_MS, tie_break: Sequence[str] = ("received_at",),
                      self_pairs: bool = True) -> DataFrame:
    """Each row with the key's previous row when the gap is below ``within_ms``.

    Rows are ordered per key by (time, id), then by arrival (``tie_break``)
    and the carried values, so repeated deliveries order the same way on
    every run. Returns ``first_<c>`` and ``second_<c>`` for the key, time, id
    and every ``carry`` column, plus ``gap_ms``.

    Identical rows (repeated deliveries) count as one row of the window: a row
    seen ``m`` times adds ``m - 1`` pairs with itself at gap 0 (left out when
    ``self_pairs`` is false). The key is split into time buckets of
    ``bucket_ms``; the rows of a bucket that lie within ``within_ms`` of its
    end are also copied into the next bucket, so that a bucket's first row
    still sees its predecessor. No single task holds all rows of a busy key.

    The rows are shuffled once, as sets of the different rows of a bucket.
    Sets are built before the shuffle too, so a transaction delivered very
    many times never fills a task. Only ``self_pairs`` need another shuffle,
    which counts the repeats.
    """
    if bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    cols = [key, time_col, id_col, *[c for c in carry if c not in (key, time_col, id_col)]]
    ties = [c for c in tie_break if c in rows.columns and c not in cols]
    t = F.col(time_col)
    home = bucket_start(t, bucket_ms)
    buckets = F.explode(F.array_distinct(F.array(home, bucket_start(t + F.lit(within_ms), bucket_ms))))
    row = F.struct(*cols[1:], *ties)
    distinct_rows = (rows.select(key, buckets.alias("_b"), row.alias("_row")).groupBy(key, "_b")
                     .agg(F.collect_set("_row").alias("_rows")).select(key, "_b", F.inline("_rows")))
    w = Window.partitionBy(key, "_b").orderBy(t, F.col(id_col), *[F.col(c) for c in ties + cols[3:]])
    paired = distinct_rows.withColumn("_prev", F.lag(row).over(w)).filter((F.col("_b") == home) & F.col("_prev").isNotNull())
    gap = t - F.col(f"_prev.{time_col}")
    out = paired.filter(gap < F.lit(within_ms)).select(
        F.col(key),
        *[F.col(f"_prev.{c}").alias(f"first_{c}") for c in cols[1:]],
        *[F.col(c).alias(f"second_{c}") for c in cols[1:]],
        gap.cast("long").alias("gap_ms"),
    )
    if not self_pairs:
        return out
    counted = rows.groupBy(*cols, *ties).agg(F.count(F.lit(1)).alias("_m"))
    repeats = counted.filter(F.col("_m") > 1).withColumn("_k", F.explode(F.sequence(F.lit(2), F.col("_m"))))
    same = repeats.select(
        F.col(key),
        *[F.col(c).alias(f"first_{c}") for c in cols[1:]],
        *[F.col(c).alias(f"second_{c}") for c in cols[1:]],
        F.lit(0).cast("long").alias("gap_ms"),
    )
    return out.unionByName(same)


def geo_hop_rows(pairs: DataFrame, within_ms: int = GEO_HOP_WITHIN_MS, keep: Sequence[str] = ()) -> DataFrame:
    """Geo-hop alert rows from adjacent pairs (any source of pairs), and the columns ``keep``."""
    fc, sc = F.col("first_country"), F.col("second_country")
    reason = F.format_string(
        "Card used in %s and %s within %d minutes — impossible travel", fc, sc, F.lit(within_ms // 60_000))
    return pairs.filter((fc != "") & (sc != "") & (fc != sc)).select(
        F.lit("GEO_HOPPING").alias("alert_type"),
        F.lit("CRITICAL").alias("severity"),
        F.col("second_masked_card").alias("card_number"),
        F.lit("BLOCK_CARD_IMMEDIATELY").alias("recommended_action"),
        fc.alias("first_country"),
        F.col("first_city"),
        F.col("first_timestamp").alias("first_time"),
        F.col("first_amount"),
        sc.alias("second_country"),
        F.col("second_city"),
        F.col("second_timestamp").alias("second_time"),
        F.col("second_amount"),
        F.col("gap_ms").cast("long").alias("time_between_ms"),
        reason.alias("reason"),
        F.col("second_event_time").cast("long").alias("alert_time"),
        *keep,
    )


GEO_HOP_CARRY = ["masked_card", "country", "city", "timestamp", "amount"]


def geo_hop_alerts(rows: DataFrame, within_ms: int = GEO_HOP_WITHIN_MS, bucket_ms: int = CARD_BUCKET_MS) -> DataFrame:
    """Two adjacent transactions on a card in different, non-empty countries
    less than ``within_ms`` apart. Matches overlap: US, JP, US gives two."""
    pairs = consecutive_pairs(rows, within_ms, GEO_HOP_CARRY, bucket_ms=bucket_ms, self_pairs=False)
    return geo_hop_rows(pairs, within_ms)


def consecutive_card_pairs(rows: DataFrame, within_ms: int = GEO_HOP_WITHIN_MS,
                           bucket_ms: int = CARD_BUCKET_MS) -> DataFrame:
    """Each transaction with the card's previous one when closer than ``within_ms``."""
    pairs = consecutive_pairs(rows, within_ms, ["country"], bucket_ms=bucket_ms)
    return pairs.select(
        mask_card(F.col("card_number")).alias("card_number"),
        F.col("first_transaction_id"), F.col("second_transaction_id"),
        F.col("gap_ms"), F.col("first_country"), F.col("second_country"),
    )


def trailing_count(rows: DataFrame, lookback_ms: int, key: str = "card_number", time_col: str = "event_time",
                   bucket_ms: int = CARD_BUCKET_MS) -> DataFrame:
    """Adds ``recent_count``: rows of the same key with time in ``[t - lookback + 1, t]``.

    Rows are first counted per (key, time), so the window runs over distinct
    instants of a key (bounded by the clock resolution, however many rows
    share an instant). Instants within the lookback of a bucket's end are
    also copied into the next bucket, so each bucket counts on its own and a
    busy key still spreads. The counts are joined back to the rows.
    """
    if bucket_ms < lookback_ms:
        raise ValueError("bucket_ms must be at least lookback_ms")
    t = F.col(time_col)
    instants = rows.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_m"))
    home = instants.withColumn("_b", bucket_start(t, bucket_ms)).withColumn("_home", F.lit(True))
    spill = (home.filter(t >= F.col("_b") + F.lit(bucket_ms - lookback_ms + 1))
             .withColumn("_b", F.col("_b") + F.lit(bucket_ms)).withColumn("_home", F.lit(False)))
    w = Window.partitionBy(key, "_b").orderBy(t).rangeBetween(-(lookback_ms - 1), 0)
    counted = (home.unionByName(spill).withColumn("recent_count", F.sum("_m").over(w))
               .filter(F.col("_home")).select(key, time_col, "recent_count"))
    return rows.join(counted, [key, time_col], "inner")


def recent_card_count(rows: DataFrame, lookback_ms: int = 300_000, bucket_ms: int = CARD_BUCKET_MS) -> DataFrame:
    """For each transaction, the card's transactions in the trailing ``lookback_ms``."""
    base = rows.select("transaction_id", "event_time", "card_number")
    return trailing_count(base, lookback_ms, bucket_ms=bucket_ms).select(
        "transaction_id", "event_time", mask_card(F.col("card_number")).alias("card_number"),
        F.col("recent_count").cast("long").alias("recent_count"))


# ---------------------------------------------------------------- amount anomaly

def anomaly_rows(joined: DataFrame, window_ms: int = ANOMALY_WINDOW_MS, factor: float = ANOMALY_FACTOR,
                 min_amount: float = ANOMALY_MIN_AMOUNT, critical: float = ANOMALY_CRITICAL_FACTOR,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Alert rows from candidates joined to their window's ``_n`` and ``_cents``, and the columns ``keep``."""
    avg = from_cents(F.col("_cents")) / F.col("_n")
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    wend = F.col("_wstart") + F.lit(window_ms)
    return joined.filter((F.col("_n") >= 2) & (amount > F.lit(factor) * avg) & (amount > F.lit(min_amount))).select(
        F.lit("AMOUNT_ANOMALY").alias("alert_type"),
        F.when(amount > F.lit(critical) * avg, "CRITICAL").otherwise("HIGH").alias("severity"),
        F.col("masked_card").alias("card_number"),
        F.lit("FLAG_FOR_REVIEW").alias("recommended_action"),
        amount.alias("transaction_amount"),
        round2(avg).alias("rolling_average"),
        round2(F.try_divide(amount, avg)).alias("anomaly_factor"),
        F.lit(factor).cast("double").alias("threshold_factor"),
        F.col("merchant_name").alias("merchant"),
        F.col("country"),
        F.col("_wstart").cast("long").alias("window_start"),
        wend.cast("long").alias("window_end"),
        F.col("_n").cast("int").alias("transactions_in_window"),
        wend.cast("long").alias("alert_time"),
        *keep,
    )


def span_starts(ms: Column, window_ms: int) -> Column:
    """Starts of the two spans that hold ``ms``.

    A span covers all sliding windows that start within ``window_ms`` of its
    start, so it is twice as long as a window. Rows meet their windows by
    span: two copies of a row do, however many windows it lies in.
    """
    own = bucket_start(ms, window_ms)
    return F.array(own, own - F.lit(window_ms))


def amount_anomaly_alerts(rows: DataFrame, window_ms: int = ANOMALY_WINDOW_MS, slide_ms: int = ANOMALY_SLIDE_MS,
                          factor: float = ANOMALY_FACTOR, min_amount: float = ANOMALY_MIN_AMOUNT,
                          critical: float = ANOMALY_CRITICAL_FACTOR) -> DataFrame:
    """Amounts above ``factor`` times the card's window mean and above ``min_amount``.

    The mean covers every row of the window, later ones and the candidate
    included. A row lies in ``window_ms / slide_ms`` windows and can alert
    in each of them.
    """
    joined = anomaly_matches(rows, window_ms, slide_ms, factor, min_amount)
    return anomaly_rows(joined, window_ms, factor, min_amount, critical)


def anomaly_matches(rows: DataFrame, window_ms: int = ANOMALY_WINDOW_MS, slide_ms: int = ANOMALY_SLIDE_MS,
                    factor: float = ANOMALY_FACTOR, min_amount: float = ANOMALY_MIN_AMOUNT) -> DataFrame:
    """Candidate rows (amount above ``min_amount``) with each window that makes
    them an anomaly: ``_wstart``, ``_n`` rows and ``_cents`` in the window."""
    if window_ms % slide_ms:
        raise ValueError("window_ms must be a multiple of slide_ms")
    panes = (rows.groupBy("card_number", bucket_start(F.col("event_time"), slide_ms).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("amount"))).alias("_cents")))
    spans = (panes.withColumn("_span", F.explode(span_starts(F.col("_pane"), window_ms)))
             .groupBy("card_number", "_span")
             .agg(F.sum("_n").alias("_rows"), F.collect_list(F.struct("_pane", "_n", "_cents")).alias("_panes"))
             .filter(F.col("_rows") >= 2))
    starts = F.transform(F.sequence(F.lit(0), F.lit(window_ms // slide_ms - 1)),
                         lambda i: F.col("_span") + i.cast("long") * F.lit(slide_ms))

    def total(field: str) -> Column:
        inside = F.filter("_panes", lambda p: (p["_pane"] >= F.col("_wstart")) & (p["_pane"] < F.col("_wstart") + F.lit(window_ms)))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda s, p: s + F.coalesce(p[field], F.lit(0)).cast("long"))

    windows = (spans.withColumn("_wstart", F.explode(starts))
               .select("card_number", "_span", "_wstart", total("_n").alias("_n"), total("_cents").alias("_cents"))
               .filter(F.col("_n") >= 2))
    candidates = (rows.filter(F.coalesce(F.col("amount"), F.lit(0.0)) > F.lit(min_amount))
                  .select("card_number", "masked_card", "transaction_id", "amount", "merchant_name", "country",
                          "event_time")
                  .withColumn("_span", F.explode(span_starts(F.col("event_time"), window_ms))))
    avg = from_cents(F.col("_cents")) / F.col("_n")
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return (candidates.join(windows, ["card_number", "_span"], "inner").drop("_span")
            .filter(F.col("event_time").between(F.col("_wstart"), F.col("_wstart") + F.lit(window_ms - 1)))
            .filter((amount > F.lit(factor) * avg) & (amount > F.lit(min_amount))))


# ---------------------------------------------------------------- country stats

def country_aggregates(exact_cards: bool = True) -> list[Column]:
    # A sketch grows with the cards of its group, up to 16 KB; its standard error is below 1 %.
    cards = (F.count_distinct(F.col("card_number")) if exact_cards
             else F.hll_sketch_estimate(F.hll_sketch_agg("card_number", 14)))
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(F.col("amount"))).alias("_cents"),
        F.max(F.coalesce(F.col("amount"), F.lit(0.0))).alias("_max"),
        cards.alias("_cards"),
        F.count_if(F.col("risk_level") == F.lit("HIGH")).alias("_high"),
    ]


def country_stats_rows(agg: DataFrame, window_ms: int = COUNTRY_WINDOW_MS) -> DataFrame:
    total = from_cents(F.col("_cents"))
    return agg.select(
        F.lit("COUNTRY_5MIN").alias("aggregation_type"),
        F.col("country"),
        F.col("_wstart").cast("long").alias("window_start"),
        (F.col("_wstart") + F.lit(window_ms)).cast("long").alias("window_end"),
        F.col("_n").cast("int").alias("transaction_count"),
        round2(total).alias("total_amount"),
        round2(total / F.col("_n")).alias("average_amount"),
        round2(F.col("_max")).alias("max_transaction"),
        F.col("_cards").cast("long").alias("unique_cards"),
        F.col("_high").cast("long").alias("high_risk_count"),
        percent_half_up(F.col("_high"), F.col("_n")).alias("high_risk_percentage"),
    )


def country_window_stats(rows: DataFrame, window_ms: int = COUNTRY_WINDOW_MS, exact_cards: bool = True) -> DataFrame:
    """Per country and tumbling window: volume, value, distinct cards, high-risk share."""
    agg = (rows.groupBy(F.col("country"), bucket_start(F.col("event_time"), window_ms).alias("_wstart"))
           .agg(*country_aggregates(exact_cards)))
    return country_stats_rows(agg, window_ms)


# ---------------------------------------------------------------- union

Detector = Callable[[DataFrame], DataFrame]


def as_alert_record(alerts: DataFrame) -> DataFrame:
    """Project any alert shape onto the one wide, nullable alert record."""
    present = set(alerts.columns)
    return alerts.select(*[
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in ALERT_COLUMNS])


def all_alerts(rows: DataFrame, extra: Sequence[Detector] = ()) -> DataFrame:
    """Bag union of the velocity, geo-hop and amount-anomaly alerts (and any
    ``extra`` detectors), as one wide alert record."""
    parts = [velocity_alerts(rows), geo_hop_alerts(rows), amount_anomaly_alerts(rows), *[d(rows) for d in extra]]
    out = as_alert_record(parts[0])
    for p in parts[1:]:
        out = out.unionByName(as_alert_record(p))
    return out


# Fields that identify one alert of each type (the same alert recomputed or
# replayed gets the same id; different cards or windows get different ids).
ALERT_IDENTITY = ["alert_key", "alert_type", "card_number", "window_start", "window_end", "first_time", "second_time",
                  "first_country", "second_country", "transaction_amount", "alert_time"]


def with_alert_id(alerts: DataFrame, secret: str | None = None) -> DataFrame:
    """Adds ``alert_id``: a SHA-256 over the alert's identifying fields.

    Unlike a document id built from the detection wall-clock time and type,
    it does not collide for different cards detected in the same
    millisecond, and it repeats exactly when an alert is replayed, so storing
    alerts by it is idempotent. Alerts without an ``alert_key`` share an id if
    all their other identifying fields agree. With ``secret`` the hash is
    keyed, so ids cannot be recomputed from the visible fields.
    """
    present = [c for c in ALERT_IDENTITY if c in alerts.columns]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in present]
    if secret:
        parts = [F.lit(secret), *parts]
    return alerts.withColumn("alert_id", F.sha2(F.concat_ws("␟", *parts), 256))


# Columns that identify an alert within its type. None holds a card number.
ALERT_KEYS = {
    "VELOCITY_ATTACK": ["window_start", "first_transaction_id"],
    "GEO_HOPPING": ["first_transaction_id", "second_transaction_id"],
    "AMOUNT_ANOMALY": ["window_start", "transaction_id"],
}


def alert_key(alert_type: str) -> Column:
    """The type, window and transactions of an alert as one text."""
    parts = [F.col(c).cast("string") for c in ALERT_KEYS[alert_type]]
    return F.concat_ws(":", F.lit(alert_type), *parts).alias("alert_key")


def keyed_alerts(rows: DataFrame, with_card: bool = False) -> DataFrame:
    """The rows of :func:`all_alerts` with the ``alert_key`` that also links them to their transactions.

    Alerts that only repeated deliveries of the same transactions tell apart share a key.
    ``with_card`` adds ``card``, the full number that the alert was raised for.
    """
    keep = ["alert_key", "card"] if with_card else ["alert_key"]
    card = F.col("card_number").alias("card")
    window = bucket_start(F.col("event_time"), VELOCITY_WINDOW_MS).alias("window_start")
    minutes = rows.groupBy("card_number", window).agg(
        *velocity_aggregates(), F.min("transaction_id").alias("first_transaction_id"))
    velocity = minutes.select("*", card, F.col("window_start").alias("_wstart"), alert_key("VELOCITY_ATTACK"))
    pairs = consecutive_pairs(rows, GEO_HOP_WITHIN_MS, GEO_HOP_CARRY, self_pairs=False)
    anomalies = anomaly_matches(rows).withColumn("window_start", F.col("_wstart"))
    return (
        velocity_rows(velocity, keep=keep)
        .unionByName(geo_hop_rows(pairs.select("*", card, alert_key("GEO_HOPPING")), keep=keep), True)
        .unionByName(anomaly_rows(anomalies.select("*", card, alert_key("AMOUNT_ANOMALY")), keep=keep), True)
    )


BLOCK_CARD = "BLOCK_CARD_IMMEDIATELY"


def cards_to_block(rows: DataFrame) -> DataFrame:
    """Every card with an alert that says to block it: from the earliest such alert on, and their number."""
    card = F.col("card_number").alias("card")
    minutes = rows.groupBy("card_number", bucket_start(F.col("event_time"), VELOCITY_WINDOW_MS).alias("_wstart")).agg(
        *velocity_aggregates())
    pairs = consecutive_pairs(rows, GEO_HOP_WITHIN_MS, GEO_HOP_CARRY, self_pairs=False)
    alerts = [velocity_rows(minutes.select("*", card), keep=["card"]), geo_hop_rows(pairs.select("*", card), keep=["card"])]
    columns = ["card", "recommended_action", "alert_time"]  # amount anomalies never ask for a block
    found = alerts[0].select(*columns).unionByName(alerts[1].select(*columns))
    return found.filter(F.col("recommended_action") == BLOCK_CARD).groupBy(F.col("card").alias("card_number")).agg(
        F.lit("FRAUD_PATTERN_DETECTED").alias("reason"), F.lit("HIGH").alias("severity"),
        F.timestamp_millis(F.min("alert_time")).alias("blocked_at"), F.count(F.lit(1)).alias("alerts"))


def blocking_effect(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per ``risk_flag``: transactions, and how many, of what value and of how many cards come after their card's block."""
    blocks = cards.select("card_number", F.unix_millis("blocked_at").alias("_from"))
    declined = F.coalesce(F.col("event_time") > F.col("_from"), F.lit(False))
    each = transactions.join(blocks, "card_number", "left").groupBy(
        "risk_flag", "card_number", bucket_start(F.col("event_time"), CARD_BUCKET_MS)).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(declined).alias("_d"),
        F.sum(F.when(declined, cents(F.col("amount")))).alias("_cents"))
    of_card = each.groupBy("risk_flag", "card_number").agg(
        F.sum("_n").alias("_n"), F.sum("_d").alias("_d"), F.sum("_cents").alias("_cents"))
    return of_card.groupBy("risk_flag").agg(
        F.sum("_n").alias("transactions"), F.sum("_d").alias("declined"),
        from_cents(F.coalesce(F.sum("_cents"), F.lit(0))).alias("declined_amount"),
        F.count_if(F.col("_d") > 0).alias("declined_cards"))


def common_purchase_points(rows: DataFrame) -> DataFrame:
    """Per merchant: its cards, and how many had shopped there before they were seen in two countries at once.

    A card counts as cloned from its first geo-hop alert on. Each card counts
    once a merchant, by its first purchase there.
    """
    pairs = consecutive_pairs(rows, GEO_HOP_WITHIN_MS, GEO_HOP_CARRY, self_pairs=False)
    cloned = (geo_hop_rows(pairs.withColumn("card", F.col("card_number")), keep=["card"])
              .groupBy(F.col("card").alias("card_number")).agg(F.min("alert_time").alias("cloned_at")))
    visits = (rows.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "card_number")
              .agg(F.min("event_time").alias("first_visit")))
    points = visits.join(cloned, "card_number", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first_visit") < F.col("cloned_at")).alias("cloned_cards"))
    return points.withColumn("share", F.col("cloned_cards") / F.col("cards"))
