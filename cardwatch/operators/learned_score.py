"""A fraud score learned from labelled transactions.

Every transaction is described by itself, its lookups and what its card did
shortly before. A random forest learns from the described rows which of them
were fraud; it is saved, and scores later transactions without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.money import cents, from_cents
from cardwatch.functions.times import bucket_start
from cardwatch.operators.detect import CARD_BUCKET_MS

FEATURES = [
    "log_amount", "amount_against_hour", "in_minute", "in_ten_minutes", "in_hour", "other_country", "score",
    "fraud_rate", "unregistered", "multiplier", "online", "hour",
]
MINUTE_MS = 60_000


def describe(rows: DataFrame, bucket_ms: int = CARD_BUCKET_MS) -> DataFrame:
    """Add ``FEATURES`` to enriched transactions with a card; none is null and none looks ahead in time.

    A card's rows are first counted per instant. Its instants are split into
    buckets, each with the hour before it, so that a busy card is spread over many tasks.
    """
    if bucket_ms < CARD_BUCKET_MS:
        raise ValueError("bucket_ms must be at least an hour")
    time = F.col("event_time")
    instants = rows.groupBy("card_number", "event_time").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("amount"))).alias("_cents"),
        F.min("country").alias("_least"), F.max("country").alias("_most"))
    home = instants.withColumn("_bucket", bucket_start(time, bucket_ms)).withColumn("_home", F.lit(True))
    carried = (home.filter(time >= F.col("_bucket") + (bucket_ms - CARD_BUCKET_MS))
               .withColumn("_bucket", F.col("_bucket") + bucket_ms).withColumn("_home", F.lit(False)))

    def last(ms: int):
        return Window.partitionBy("card_number", "_bucket").orderBy("event_time").rangeBetween(-ms, 0)

    hour, ten_minutes = last(CARD_BUCKET_MS), last(10 * MINUTE_MS)
    history = home.unionByName(carried).select(
        "card_number", "event_time", "_home",
        F.sum("_n").over(last(MINUTE_MS)).alias("in_minute"),
        F.sum("_n").over(ten_minutes).alias("in_ten_minutes"),
        F.sum("_n").over(hour).alias("in_hour"),
        F.sum("_cents").over(hour).alias("_spent"),
        (F.min("_least").over(ten_minutes) != F.max("_most").over(ten_minutes)).alias("_moved"),
    ).filter("_home").drop("_home")

    amount = F.coalesce("amount", F.lit(0.0))
    mean = from_cents(F.col("_spent")) / F.col("in_hour")
    return rows.join(history, ["card_number", "event_time"]).select(
        *[F.col(c) for c in rows.columns],
        *[F.col(c).cast("double").alias(c) for c in ("in_minute", "in_ten_minutes", "in_hour")],
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.when(mean > 0, amount / mean).otherwise(1.0).alias("amount_against_hour"),
        _flag(F.col("_moved")).alias("other_country"),
        F.coalesce("risk_score", F.lit(0.0)).alias("score"),
        F.coalesce("merchant_fraud_rate", F.lit(0.0)).alias("fraud_rate"),
        _flag(F.col("merchant_fraud_rate").isNull()).alias("unregistered"),
        F.coalesce("country_risk_multiplier", F.lit(1.0)).alias("multiplier"),
        _flag(F.col("channel") == "ONLINE").alias("online"),
        F.pmod(F.floor(time / CARD_BUCKET_MS), F.lit(24)).cast("double").alias("hour"),
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def fit_fraud_model(described: DataFrame, label: str, trees: int = 20, depth: int = 7, seed: int = 1) -> PipelineModel:
    """Learn the boolean ``label`` of :func:`describe` rows; fails without any row."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="_label", predictionCol="fraud_score",
                                   numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7)
    rows = described.select(*FEATURES, F.col(label).cast("double").alias("_label"))
    # The forest draws its samples by partition and position, so rows get a fixed place to learn the same model each time.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def with_fraud_score(described: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``fraud_score``, the share of fraud from 0 to 1 among the learned rows most like this one."""
    return model.transform(described).drop("features")
