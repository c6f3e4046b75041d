"""URL filtering by host and path rules, as a sort-merge range join.

A host is turned into a key of its labels in reverse (``www.example.com`` to
``com.example.www.``), so a rule's host and all its subdomains fill one
interval of keys that starts at the rule's own key, and rule intervals either
nest or are disjoint. Urls and rules are sorted together by that key and
swept once. While sweeping, one slot per nesting depth holds the rule host
met last; the slots whose key is a prefix of the url's key are the stack of
rules active there. Their path prefixes decide among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK_TYPE = (
    "array<struct<key:string,entries:array<struct<"
    "length:int,host_length:int,verdict:string,rule:string,path:string>>>>"
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the url's path starts with the rule's. The longest rule
    (host and path together, then host) wins; of equal rules with different
    verdicts, ``block`` does. Without a rule, ``rule`` is null and ``verdict``
    is ``default``.

    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Repeated rows are all judged. Input columns named like an added one
    are replaced. Rules without a host are ignored. Pass only the columns
    wanted in the result: they are shuffled once.

    Rows are dealt over as many sorted runs as the session has shuffle
    partitions, by a hash of the whole row, so a host with any share of the
    rows is spread evenly; each run gets a copy of the rules.
    """
    spark = pages.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    urls = pages.select(
        F.pmod(F.xxhash64(row), F.lit(runs)).cast("int").alias("run"),
        row.alias("row"),
        url_host(F.col(f"`{url}`")).alias("host"),
        url_path(F.col(f"`{url}`")).alias("path"),
    ).withColumn("key", host_key(F.col("host")))

    hosts = (
        rules.filter(F.length("host") > 0)
        .select(
            host_key(F.col("host")).alias("key"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.struct(
                F.length(F.concat("host", "path")).alias("length"),
                F.length("host").alias("host_length"),
                "verdict",
                F.concat("host", "path").alias("rule"),
                "path",
            ).alias("entry"),
        )
        .groupBy("key", "depth")
        .agg(F.collect_set("entry").alias("entries"))
    )
    # One slot per distinct number of labels: at most 127 by the rules for host names.
    depths = sorted(r.depth for r in hosts.select("depth").distinct().collect())
    starts = hosts.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))

    events = urls.withColumn("is_url", F.lit(1)).unionByName(
        starts.withColumn("is_url", F.lit(0)), allowMissingColumns=True
    )
    sweep = Window.partitionBy("run").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    slots = [
        F.last(F.when(F.col("depth") == d, F.struct("key", "entries")), ignorenulls=True).over(sweep)
        for d in depths
    ]
    none = F.lit(None).cast(STACK_TYPE)
    stacked = events.withColumn("stack", F.array(*slots) if slots else none).filter("is_url = 1")
    active = F.filter("stack", lambda s: s.isNotNull() & F.col("key").startswith(s["key"]))
    fitting = F.filter(
        F.flatten(F.transform(active, lambda s: s["entries"])),
        lambda e: F.col("path").startswith(e["path"]),
    )
    judged = stacked.withColumn("best", F.array_max(fitting))
    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in added]
    return judged.select(*kept, *[v.alias(k) for k, v in added.items()])
