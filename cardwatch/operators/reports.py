"""Reporting aggregates for the dashboards and for investigators.

Every report aggregates first (with map-side partial aggregation) and only
then ranks or divides, so windows without a partition key run over a few
aggregated rows, never over transactions. Shares are percentages of the
report's input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.cards import mask_card
from cardwatch.functions.money import cents, from_cents
from cardwatch.functions.scoring import decision_status
from cardwatch.functions.times import bucket_start, from_millis, utc_date_of_millis

HIGH = "HIGH"


def _share(counted: DataFrame, count_col: str = "transactions") -> Column:
    """100 * count / total over a small aggregated frame."""
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def count_share(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (null is one group) and their share in percent."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("transactions"))
    return counted.select(column, "transactions", _share(counted).alias("pct"))


def volume_over_time(txns: DataFrame, interval_ms: int = 60_000, start_ms: int | None = None,
                     end_ms: int | None = None) -> DataFrame:
    """Rows per epoch-aligned bucket of event time, optionally only event times
    in ``[start_ms, end_ms)`` (the panel's time picker); empty buckets give no row."""
    if start_ms is not None:
        txns = txns.filter(F.col("event_time") >= F.lit(start_ms))
    if end_ms is not None:
        txns = txns.filter(F.col("event_time") < F.lit(end_ms))
    return (txns.groupBy(bucket_start(F.col("event_time"), interval_ms).alias("_b"))
            .agg(F.count(F.lit(1)).alias("transactions"))
            .select(from_millis(F.col("_b")).alias("bucket_start"), "transactions"))


def risk_distribution(enriched: DataFrame) -> DataFrame:
    """Count and share per risk level of the non-blocked rows."""
    return count_share(enriched.filter(~F.col("blocked")), "risk_level")


def volume_by(txns: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column``; null forms one group."""
    return txns.groupBy(column).agg(F.count(F.lit(1)).alias("transactions"))


def throughput_summary(enriched: DataFrame) -> DataFrame:
    """Processed and blocked counts and the rate per second over the event-time span."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("blocked")).alias("blocked"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    span_s = (F.col("last_event") - F.col("first_event")) / F.lit(1000.0)
    return agg.select(
        "processed", "blocked",
        F.try_divide(F.lit(100.0) * F.col("blocked"), F.col("processed")).alias("blocked_pct"),
        "first_event", "last_event",
        F.when(span_s != 0, F.col("processed") / span_s).alias("rate_per_second"),
    )


def status_counts(enriched: DataFrame, as_of_ms: int, lookback_ms: int = 300_000) -> DataFrame:
    """Approved, flagged and declined rows with event time in ``[as_of - lookback, as_of)``."""
    recent = enriched.filter((F.col("event_time") >= F.lit(as_of_ms - lookback_ms)) & (F.col("event_time") < F.lit(as_of_ms)))
    return (recent.groupBy(decision_status(F.col("blocked"), F.col("risk_level")).alias("status"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per type plus a grand-total row with a null type."""
    return alerts.rollup("alert_type").agg(F.count(F.lit(1)).alias("alerts"))


def blocklist_summary(enriched: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per block reason: listed cards, blocked attempts, and all lookups.

    Attempts are counted per ``block_reason`` (null for rows not blocked);
    the sum over those few groups is the number of lookups.
    """
    attempts = enriched.groupBy(F.col("block_reason").alias("reason")).agg(F.count(F.lit(1)).alias("_n"))
    listed = (blocklist.groupBy(F.coalesce(F.col("reason"), F.lit("UNKNOWN")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("listed_cards")))
    joined = attempts.join(listed, "reason", "full_outer")
    lookups = F.sum("_n").over(Window.partitionBy())
    return joined.select(
        "reason",
        F.coalesce("listed_cards", F.lit(0)).cast("long").alias("listed_cards"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("hits"),
        F.coalesce(lookups, F.lit(0)).cast("long").alias("lookups"),
    ).filter(F.col("reason").isNotNull())


def dimension_window_stats(txns: DataFrame, dimensions: Sequence[str] = ("country", "merchant_category", "card_type"),
                           window_ms: int = 300_000) -> DataFrame:
    """Per dimension, value and window: rows, mean amount, declined rows and decline rate.

    Each row is expanded into one (dimension, value) pair per dimension
    before a single aggregation, so the table is read once.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dimensions]))
    expanded = txns.select(pairs.alias("_p"), bucket_start(F.col("event_time"), window_ms).alias("window_start"),
                           cents(F.col("amount")).alias("_c"), F.col("blocked"))
    agg = (expanded.groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"), "window_start")
           .agg(F.count(F.lit(1)).alias("transactions"), F.sum("_c").alias("_cents"),
                F.count_if(F.col("blocked")).alias("declined")))
    avg = from_cents(F.col("_cents")) / F.col("transactions")
    return agg.select("dimension", "value", "window_start", "transactions",
                      (F.floor(avg * 100 + F.lit(0.5)).cast("double") / 100).alias("average_amount"),
                      "declined", (F.col("declined") / F.col("transactions")).alias("decline_rate"))


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Rows per fixed-width bucket ``[floor(x / width) * width, + width)``; nulls left out."""
    low = (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast("double")
    return (df.filter(F.col(column).isNotNull()).groupBy(low.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def exact_percentiles(df: DataFrame, column: str, ps: Sequence[float]) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least ``p`` of the rows at or below it.

    Rows are first counted per distinct value, so only the (bounded)
    distinct values are ranked, not the rows. Use it on columns with a
    bounded number of distinct values, such as the 4-decimal risk score.
    """
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    all_rows = Window.partitionBy()
    ranked = counted.select("v", F.sum("c").over(all_rows.orderBy("v")).alias("cum"), F.sum("c").over(all_rows).alias("n"))
    targets = ranked.select(F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"), "v", "cum", "n")
    return (targets.filter(F.col("cum") >= F.ceil(F.col("p") * F.col("n")))
            .groupBy("p").agg(F.min("v").alias("value"), F.first("n").alias("n")))


def approx_percentiles(df: DataFrame, column: str, ps: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error at most ``n / accuracy``) with an exact row count."""
    clean = df.filter(F.col(column).isNotNull())
    agg = clean.agg(F.percentile_approx(F.col(column), [float(p) for p in ps], accuracy).alias("vals"),
                    F.count(F.lit(1)).alias("n"))
    return agg.select(F.posexplode(F.col("vals")).alias("i", "value"), "n").select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"), "value", "n")


def geo_heatmap(txns: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Rows per latitude/longitude cell of ``cell_degrees``; rows need both coordinates."""
    return (txns.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(F.floor(F.col("latitude") / cell_degrees).cast("long").alias("lat_cell"),
                     F.floor(F.col("longitude") / cell_degrees).cast("long").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def top_share(txns: DataFrame, column: str = "country", k: int = 5, other: str = "Other") -> DataFrame:
    """The ``k`` largest values by rows (ties by value) and the rest as ``other``."""
    counted = txns.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col(column).isNull(), F.desc("n"), F.col(column)))
    ranked = counted.select(column, "n", rank.alias("_r"))
    is_top = F.col(column).isNotNull() & (F.col("_r") <= k)
    grouped = (ranked.groupBy(F.when(is_top, F.col(column)).otherwise(F.lit(other)).alias(column),
                              F.when(is_top, F.col("_r")).otherwise(F.lit(k + 1)).cast("int").alias("rank"))
               .agg(F.sum("n").alias("transactions")))
    return grouped.select(column, "rank", "transactions", _share(grouped).alias("pct"))


def newest(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their ``position`` (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *columns)


def recent_transactions(enriched: DataFrame, n: int = 50) -> DataFrame:
    """Newest ``n`` transactions with risk level and decision status."""
    order = [F.desc("event_time"), F.desc("transaction_id"), F.desc("received_at"), F.desc("masked_card"),
             F.desc("amount"), F.desc("country")]
    return newest(enriched, n, order, [
        "transaction_id", "event_time", "masked_card", "amount", "country", "risk_level",
        decision_status(F.col("blocked"), F.col("risk_level")).alias("status")])


def recent_alerts(stored_alerts: DataFrame, n: int = 20) -> DataFrame:
    """Newest ``n`` stored alerts."""
    return newest(stored_alerts, n, [F.desc("detected_at"), F.desc("doc_id")], ["doc_id", "alert_type", "detected_at"])


def hour_of_day_distribution(stored: DataFrame) -> DataFrame:
    """Rows and high-risk share per UTC hour of day."""
    return (stored.filter(F.col("hour_of_day").isNotNull()).groupBy("hour_of_day")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("risk_level") == F.lit(HIGH)).alias("high_risk"))
            .withColumn("high_risk_pct", F.lit(100.0) * F.col("high_risk") / F.col("transactions")))


def amount_bucket_distribution(stored: DataFrame) -> DataFrame:
    """Rows, exact value and blocked rows per stored amount bucket."""
    return (stored.groupBy("amount_bucket")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 from_cents(F.sum(F.when(F.col("amount").isNotNull(), cents(F.col("amount"))).otherwise(F.lit(0)))).alias("total_amount"),
                 F.count_if(F.col("kind") == "blocked").alias("blocked")))


def international_share(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per home country, the share of card transactions at merchants abroad."""
    joined = txns.select("card_number", "country").join(accounts.select("card_number", "home_country"), "card_number")
    home = F.coalesce(F.col("home_country"), F.lit("US"))
    abroad = F.coalesce(F.col("country"), F.lit("US")) != home
    return (joined.groupBy(home.alias("home_country"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(abroad).alias("international"))
            .withColumn("pct", F.lit(100.0) * F.col("international") / F.col("transactions")))


def card_risk_profile(enriched: DataFrame) -> DataFrame:
    """Per full card number: activity, value, blocked attempts and risk."""
    return (enriched.filter(F.col("card_number").isNotNull()).groupBy("card_number")
            .agg(F.first("masked_card").alias("masked_card"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("blocked")).alias("blocked_attempts"),
                 from_cents(F.sum(cents(F.col("amount")))).alias("total_amount"),
                 F.count_if(F.col("risk_level") == F.lit(HIGH)).alias("high_risk"),
                 F.max("risk_score").alias("max_risk_score"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"),
                 F.count_distinct("country").alias("countries"))
            .drop("card_number"))


def merchant_risk_report(enriched: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant id: volume, value, high-risk and blocked rows, next to its registry entry."""
    agg = (enriched.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("transactions"),
                from_cents(F.sum(cents(F.col("amount")))).alias("total_amount"),
                F.count_if(F.col("risk_level") == F.lit(HIGH)).alias("high_risk"),
                F.count_if(F.col("blocked")).alias("blocked"),
                F.avg(F.when(~F.col("blocked"), F.col("risk_score"))).alias("avg_risk_score")))
    reg = merchants.select("merchant_id", "fraud_rate", "verified", F.lit(True).alias("_reg"))
    return agg.join(reg, "merchant_id", "left").select(
        "merchant_id", "transactions", "total_amount", "high_risk", "blocked", "avg_risk_score",
        F.coalesce("_reg", F.lit(False)).alias("registered"), "fraud_rate", "verified")


def daily_fraud_summary(enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per UTC day: transactions, blocked, high risk, value, and alerts by type."""
    tx = (enriched.groupBy(utc_date_of_millis(F.col("event_time")).alias("day"))
          .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("blocked")).alias("blocked"),
               F.count_if(F.col("risk_level") == F.lit(HIGH)).alias("high_risk"),
               F.sum(cents(F.col("amount"))).alias("_cents")))
    al = (alerts.groupBy(utc_date_of_millis(F.col("alert_time")).alias("day"))
          .agg(F.count_if(F.col("alert_type") == "VELOCITY_ATTACK").alias("velocity_alerts"),
               F.count_if(F.col("alert_type") == "GEO_HOPPING").alias("geo_hop_alerts"),
               F.count_if(F.col("alert_type") == "AMOUNT_ANOMALY").alias("anomaly_alerts")))
    j = tx.join(al, "day", "full_outer")
    z = F.lit(0).cast("long")
    return j.select("day", *[F.coalesce(c, z).alias(c) for c in ("transactions", "blocked", "high_risk")],
                    from_cents(F.coalesce("_cents", z)).alias("total_amount"),
                    *[F.coalesce(c, z).alias(c) for c in ("velocity_alerts", "geo_hop_alerts", "anomaly_alerts")])


def card_daily_spend(txns: DataFrame) -> DataFrame:
    """Per full card number and UTC day: rows, exact value and largest amount."""
    return (txns.filter(F.col("card_number").isNotNull())
            .groupBy("card_number", utc_date_of_millis(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 from_cents(F.sum(cents(F.col("amount")))).alias("total_amount"),
                 F.max(F.coalesce(F.col("amount"), F.lit(0.0))).alias("max_amount"))
            .select(mask_card(F.col("card_number")).alias("card_number"), "day", "transactions", "total_amount",
                    "max_amount"))
