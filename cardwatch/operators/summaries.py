"""Daily summaries that answer questions about any span of days.

A day is one row: its transaction count and mergeable sketches of its cards
(distinct count), amounts (quantiles) and merchants (frequent items). A span is
answered by merging the rows of its days; transactions are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import utc_date_of_millis

CARD_SKETCH_LOG_SIZE = 14     # standard error 0.8 %, about 16 KB a day
AMOUNT_SKETCH_SIZE = 2000     # rank error about 0.15 %, about 50 KB a day
TRACKED_MERCHANTS = 10_000    # count error about 0.02 % of the span's rows
QUANTILES = {"amount_p50": 0.5, "amount_p95": 0.95, "amount_p99": 0.99}


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """One row per UTC day of ``event_time``, with everything a span needs.

    Sketches are built before the shuffle, so a day of any size sends one
    small row per task. Null cards, amounts and merchants are only counted as
    transactions.
    """
    return transactions.groupBy(utc_date_of_millis(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg("card_number", CARD_SKETCH_LOG_SIZE).alias("cards"),
        F.kll_sketch_agg_double("amount", AMOUNT_SKETCH_SIZE).alias("amounts"),
        F.expr(f"approx_top_k_accumulate(merchant_id, {TRACKED_MERCHANTS}) FILTER (WHERE merchant_id IS NOT NULL)")
        .alias("merchants"),
    )


def span_summaries(days: DataFrame, spans: DataFrame, top: int = 20) -> DataFrame:
    """Answers for each of ``spans`` (``first_day``, ``last_day``, both inclusive) from :func:`daily_summaries` rows.

    Gives exact ``transactions``, about ``unique_cards``, amounts near the
    median and the 95th and 99th percentile that occur in the span (null
    without amounts), and the ``top`` merchants, most frequent first. Spans without
    any day are left out. One row per day exists, so ``days`` is small.
    """
    inside = F.col("date").between(F.col("first_day"), F.col("last_day"))
    merged = spans.join(F.broadcast(days), inside).groupBy("first_day", "last_day").agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("unique_cards"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_SIZE).alias("_amounts"),
        F.expr(f"approx_top_k_combine(merchants, {TRACKED_MERCHANTS})").alias("_merchants"),
    )
    known = F.kll_sketch_get_n_double("_amounts") > 0
    return merged.select(
        "first_day", "last_day", "transactions", "unique_cards",
        *[F.when(known, F.kll_sketch_get_quantile_double("_amounts", F.lit(p))).alias(name)
          for name, p in QUANTILES.items()],
        F.transform(F.expr(f"approx_top_k_estimate(_merchants, {top})"), lambda m: m["item"]).alias("top_merchants"),
    )


def all_spans(days: DataFrame) -> DataFrame:
    """Every pair of a first and a last day that have summaries."""
    dates = days.select("date")
    last = dates.select(F.col("date").alias("last_day"))
    return dates.select(F.col("date").alias("first_day")).join(last, F.col("first_day") <= F.col("last_day"))
