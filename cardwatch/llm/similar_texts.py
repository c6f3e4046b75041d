"""Groups of texts with nearly the same word shingles, by an exact Jaccard join.

Texts with equal shingle sets are one class, and classes are compared. They
meet in tiles: a tile holds classes that agree in a few smallest shingles, in
order of set size. Within a tile each class is compared with the band of sizes
that can reach the similarity, first by hashed bitmaps, whose bit counts bound
the overlap from above, and then, where the bound allows a link, by the sorted
shingles themselves.

Tiles are visited twice. First each class is only paired with the first class
of its tile that it may be linked with, which joins large groups of copies by
few comparisons. Then all pairs are compared that are not in one group yet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.frames import staged
from cardwatch.llm.shingles import shingle_set, signature, tile_keys

TILE_ROWS = 4  # smallest shingles that make up a tile's key
MISSED = 1e-10  # chance that a linked pair shares no tile
TILE = ["tile", "one", "two"]


def group_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85,
    block_rows: int = 4096,
) -> DataFrame:
    """One row for each document: the key, ``n_shingles`` and ``component_id``.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their sets of ``width``-word shingles; ``component_id`` is the smallest
    key that links reach. A text with fewer words is one shingle; one without
    words, or null, has none and is its own component. Repeated rows are
    linked like other equal texts; a null key is never the smallest unless
    its component has no other. Shingles are 64-bit hashes.
    """
    # A pair of the least similarity agrees in a tile with the probability s ** TILE_ROWS.
    tiles = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** TILE_ROWS)))
    sets = staged(
        documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.xxhash64(text).alias("text_key"))
        .mapInArrow(lambda batches: described(batches, width, tiles),
                    "key long, text_key long, n long, class long, signature binary, tiles array<long>"),
        "shingle-sets",
    )
    classes = staged(
        sets.filter("n > 0").dropDuplicates(["class"]).select("class", "n", "signature", "tiles", "text_key"), "classes"
    )
    placed = classes.select(F.explode("tiles").alias("tile"), "class")
    shared = placed.groupBy("tile").count().filter("count > 1").select(
        "tile", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")
    )
    members = staged(placed.join(shared, "tile"), "tile-members")

    alone = members.withColumn("group", F.col("class"))
    pairs = candidates(alone.join(classes.drop("tiles", "text_key"), "class"), percent, first_only=True)
    first = verified(pairs, documents, text, classes, width, percent)

    groups = staged(connected_components(first), "groups")
    grouped = members.join(groups, F.col("class") == F.col("node"), "left").select(
        "tile", "blocks", "class", F.coalesce("root", "class").alias("group")
    )
    several = grouped.groupBy("tile").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    apart = grouped.join(several.filter("low < high").select("tile"), "tile")
    pairs = candidates(apart.join(classes.drop("text_key"), "class"), percent, first_only=False)
    second = verified(pairs, documents, text, classes, width, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(second))

    rooted = sets.join(groups, F.col("class") == F.col("node"), "left").select(
        "key", "n", F.coalesce("root", "class").alias("component")
    )
    # Written first, so that the join below can split a component with a large share of all texts.
    smallest = staged(
        rooted.filter("n > 0").groupBy("component").agg(F.min("key").alias("component_id")), "smallest-keys"
    )
    return rooted.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
    )


def drop_similar(documents: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of similar texts, all columns as they were.

    Documents are told apart by a hash of all their columns, and of a group
    the one with the smallest hash stays; of rows that repeat it, one. Texts
    without words are similar to nothing and all stay.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    row = F.xxhash64(*columns).alias("row")
    groups = staged(group_similar(documents.select(row, F.col(f"`{text}`").alias("text")), "row", "text", width, percent),
                    "similar-groups")
    copies = groups.filter("row <> component_id").select("row").distinct()
    repeated = groups.filter("row = component_id and n_shingles > 0").groupBy("row").count().filter("count > 1")
    rest = documents.select(row, F.struct(*columns).alias("document")).join(copies, "row", "left_anti")
    once = rest.join(repeated, "row", "left_anti")
    again = rest.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return once.unionByName(again).select("document.*")


def described(batches: Iterator[pa.RecordBatch], width: int, tiles: int) -> Iterator[pa.RecordBatch]:
    """Size, class (a hash of the whole set), bitmap and tile keys of every text's shingles."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py(), width)
            if len(shingles):
                rows.append((len(shingles), set_key(shingles), signature(shingles),
                             tile_keys(shingles, tiles, TILE_ROWS)))
            else:
                rows.append((0, None, None, None))
        n, classes, signatures, keys = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["key"].cast(pa.int64()), batch["text_key"], pa.array(n, pa.int64()), pa.array(classes, pa.int64()),
             pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["key", "text_key", "n", "class", "signature", "tiles"],
        )


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a sorted set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def candidates(members: DataFrame, percent: int, first_only: bool) -> DataFrame:
    """Pairs (a, b) of classes that share a tile and may be linked by their bitmaps.

    A tile of many classes is cut into blocks, and each pair of blocks is
    compared on its own. Pairs of one group are left out. Unless only first
    partners are asked for, a pair comes from the first tile it shares.
    """
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    cells = (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("tile", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                "block", "n", "class", "group", "signature", *([] if first_only else ["tiles"]))
    )
    return (
        cells.repartition(*TILE).sortWithinPartitions(*TILE, "n", "class")
        .mapInArrow(lambda batches: compared(batches, percent, first_only), "a long, b long")
        .distinct()
    )


def compared(batches: Iterator[pa.RecordBatch], percent: int, first_only: bool) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each tile; the rows come sorted by tile, and a tile may span batches."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        place = np.stack([held[c].to_numpy() for c in TILE])
        starts = np.flatnonzero(np.r_[True, (place[:, 1:] != place[:, :-1]).any(axis=0)]) if len(held) else [0]
        yield from tile_pairs(held.slice(0, starts[-1]), starts, percent, first_only)
        held = held.slice(starts[-1]).combine_chunks()
    if held is not None:
        yield from tile_pairs(held, np.array([0, len(held)]), percent, first_only)


def tile_pairs(rows: pa.Table, starts: np.ndarray, percent: int, first_only: bool) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    n, classes, groups, block, one, two = (
        rows[c].to_numpy() for c in ("n", "class", "group", "block", "one", "two")
    )
    bits = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(rows), -1)
    if not first_only:
        keys = rows["tiles"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        tile = rows["tile"].to_numpy()
    filled = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    left, right = [], []
    for start, end in zip(starts, starts[1:], strict=False):
        open_rows = np.ones(end - start, bool)
        if end - start < 2 or (groups[start:end] == groups[start]).all():
            continue
        for i in range(start, end - 1):
            if first_only and not open_rows[i - start]:
                continue
            # Rows are in order of size: the band of sizes that can reach the similarity.
            last = start + np.searchsorted(n[start:end], n[i] * 100 / percent + 1e-6, "right")
            j = np.arange(i + 1, last)
            j = j[groups[j] != groups[i]]
            if one[i] != two[i]:
                j = j[block[j] != block[i]]
            if first_only:
                j = j[open_rows[j - start]]
            if not len(j):
                continue
            # A bit set in one bitmap only stands for at least one shingle of that set only.
            both = np.bitwise_count(bits[j] & bits[i]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(n[i] - (filled[i] - both), n[j] - (filled[j] - both))
            j = j[100 * overlap >= percent * (n[i] + n[j] - overlap)]
            open_rows[j - start] = False
            if not first_only and len(j):
                shared = (keys[j] == keys[i]).argmax(axis=1)
                j = j[keys[i][shared] == tile[i]]
            left.append(np.full(len(j), classes[i]))
            right.append(classes[j])
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def verified(pairs: DataFrame, documents: DataFrame, text: str, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets of shingles reach the similarity, counted exactly."""
    pairs = staged(pairs, "pairs")
    involved = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    sources = classes.select("class", "text_key").join(involved, "class", "left_semi")
    texts = (
        documents.select(F.xxhash64(text).alias("text_key"), F.col(f"`{text}`").alias("text"))
        .join(sources, "text_key").groupBy("class").agg(F.first("text").alias("text"))
    )

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [shingle_set(t.as_py(), width).tobytes() for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["class"], pa.array(found, pa.binary())], ["class", "shingles"])

    shingles = staged(texts.mapInArrow(shingled, "class long, shingles binary"), "shingles")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["one"], batch["two"], strict=True):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(shingles.select(F.col("class").alias("a"), F.col("shingles").alias("one")), "a").join(
        shingles.select(F.col("class").alias("b"), F.col("shingles").alias("two")), "b"
    )
    return staged(both.select("a", "b", "one", "two").mapInArrow(linked, "a long, b long"), "links")
