"""Data-quality jobs on the received transactions: repeated deliveries,
late arrivals and the defects the pipeline has to tolerate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import bucket_start, parse_iso, utc_date

CARD_16_DIGITS = r"^[0-9]{16}$"


def dedupe_transactions(txns: DataFrame, key: str = "transaction_id", arrival: str = "received_at") -> DataFrame:
    """One row per transaction id: its first arrival, with the number of copies.

    An aggregation on the id (spread evenly, ids are random), not a sort.
    """
    others = [c for c in txns.columns if c != key]
    order = F.struct(F.col(arrival), *[F.col(c) for c in others if c != arrival])
    first = F.min_by(F.struct(*[F.col(c) for c in others]), order)
    return (txns.groupBy(key).agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others], "copies"))


def late_arrivals(txns: DataFrame, delay_ms: int = 5_000, block_ms: int = 1_000) -> DataFrame:
    """Rows whose event time is more than ``delay_ms`` below the largest event time
    of all rows received strictly earlier (the 5-second watermark's view).

    The running maximum over arrival order is built from distinct arrival
    instants (rows sharing an instant share the answer), in two levels: the
    maximum per arrival block of ``block_ms`` (a small table whose prefix
    maximum is taken in one window) and the running maximum over the
    instants inside each block. A block holds at most ``block_ms * 1000``
    instants at microsecond resolution, however many rows arrive in it.
    The answer per instant is then joined back to the rows.
    """
    arrived = F.unix_micros(F.col("received_at"))
    instants = (txns.groupBy(arrived.alias("_arr")).agg(F.max("event_time").alias("_imax"))
                .withColumn("_blk", bucket_start(F.col("_arr"), block_ms * 1000)))
    blocks = instants.groupBy("_blk").agg(F.max("_imax").alias("_bmax"))
    before = F.max("_bmax").over(Window.partitionBy().orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    prefix = blocks.select("_blk", before.alias("_prefix"))
    inside = F.max("_imax").over(Window.partitionBy("_blk").orderBy("_arr").rowsBetween(Window.unboundedPreceding, -1))
    prior = (instants.withColumn("_inside", inside).join(prefix, "_blk", "left")
             .select("_arr", F.greatest(F.col("_prefix"), F.col("_inside")).alias("_prior")))
    rows = txns.select("transaction_id", "event_time", "received_at", arrived.alias("_arr"))
    return (rows.join(prior, "_arr", "inner")
            .filter(F.col("_prior").isNotNull() & (F.col("event_time") < F.col("_prior") - F.lit(delay_ms)))
            .select("transaction_id", "event_time", "received_at",
                    (F.col("_prior") - F.col("event_time")).cast("long").alias("behind_ms"),
                    utc_date(F.col("received_at")).alias("day")))


def ingest_quality_report(txns: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows failing each check; checks with no failing row are listed with 0."""
    c = F.col
    checks = [(f"null_{name}", c(name).isNull()) for name in txns.columns]
    checks += [
        ("empty_country", c("country") == ""),
        ("card_not_16_digits", c("card_number").isNotNull() & ~c("card_number").rlike(CARD_16_DIGITS)),
        ("bad_timestamp", c("timestamp").isNotNull() & parse_iso(c("timestamp")).isNull()),
        ("negative_amount", c("amount") < 0),
        ("unregistered_merchant", c("merchant_id").isNotNull() & c("_reg").isNull()),
    ]
    known = registry.select(F.col("merchant_id").alias("_mid")).distinct().withColumn("_reg", F.lit(True))
    flagged = txns.join(known, txns["merchant_id"] == known["_mid"], "left")
    counts = flagged.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks])
    repeated = (txns.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_id")))
    names = [n for n, _ in checks]
    stack = "stack({}, {})".format(len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    per_check = counts.select(F.expr(stack).alias("check", "rows"))
    repeated_row = repeated.select(F.lit("repeated_id").alias("check"), F.col("repeated_id").alias("rows"))
    return per_check.unionByName(repeated_row).select("check", F.col("rows").cast("long"))
