"""Near-equal shards by range partitioning with sampled, size-weighted splitters.

Documents are ordered by a hash of their text, then of their id, so equal texts
stand together. Splitters are quantiles of a sample in which large documents are
likelier; a range that still came out overfull is subdivided. The measured sizes
of the ranges give every text its place in the whole order, and the shards are
stretches of that order. Groups of equal texts that would tip a shard's balance
are dealt whole beforehand, the largest first, and the stretches fill up what
room they leave. Only a group that is too large for that is spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.tables import documents, stored

SHARDS = 16
SAMPLE_PER_RANGE = 32
OVERFULL = 2.0
#: Groups of equal texts with more than this part of a shard are dealt one by one.
LARGE_GROUP = 0.01
#: A group without room in any shard is spread only if it has more than this part of one.
SPREAD_GROUP = 0.05
_TEXT_BITS, _ID_BITS = 31, 31


def _position(text: Column, doc_id: Column) -> Column:
    """Order of documents: 31 bits of the text's hash above 31 bits of the id's."""
    high = F.pmod(F.xxhash64(text), F.lit(1 << _TEXT_BITS))
    return F.shiftleft(high, _ID_BITS) + F.pmod(F.xxhash64(doc_id), F.lit(1 << _ID_BITS))


def _number_among(column: str, splitters: np.ndarray) -> Column:
    """How many of ``splitters`` are at or below ``column``."""

    @F.pandas_udf("int")
    def number(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in parts:
            yield pd.Series(np.searchsorted(splitters, values.to_numpy(), side="right"))

    return number(column)


def sampled_splitters(rows: DataFrame, total: float, ranges: int) -> np.ndarray:
    """Quantiles of a sample that takes each row with a chance in proportion to its weight.

    The sample holds about ``ranges * SAMPLE_PER_RANGE`` rows at any table size,
    and the same rows each time.
    """
    wanted = ranges * SAMPLE_PER_RANGE
    draw = F.pmod(F.xxhash64("position", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.filter(draw * total < F.col("weight") * wanted).select("position")
    drawn = np.sort(np.array([r.position for r in sample.collect()], dtype=np.int64))
    if not len(drawn):
        return np.zeros(0, np.int64)
    cuts = np.linspace(0, len(drawn), ranges + 1)[1:-1].astype(int)
    return np.unique(drawn[cuts])


def _subdivided(splitters: np.ndarray, weights: dict[int, float], fair: float) -> np.ndarray:
    """Extra splitters, evenly spaced, inside ranges of over ``OVERFULL`` times a fair weight."""
    edges = np.concatenate([[0], splitters, [1 << (_TEXT_BITS + _ID_BITS)]])
    more = [
        np.linspace(edges[r], edges[r + 1], int(np.ceil(weight / fair)) + 1)[1:-1].astype(np.int64)
        for r, weight in weights.items()
        if weight > OVERFULL * fair
    ]
    return np.unique(np.concatenate([splitters, *more]))


def _between_groups(splitters: np.ndarray, large: list[int]) -> np.ndarray:
    """Splitters moved to the start of their group of equal texts, unless it is a large one."""
    groups = splitters >> _ID_BITS
    return np.unique(np.where(np.isin(groups, large), splitters, groups << _ID_BITS))


def dealt_groups(sizes: dict[int, int], shards: int, fair: float) -> tuple[dict[int, int], np.ndarray]:
    """A shard for each group that has room in one, the largest first, and the room then left."""
    room, shard_of = np.full(shards, fair), {}
    for group, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        emptiest = int(room.argmax())
        if size <= room[emptiest]:
            shard_of[group] = emptiest
            room[emptiest] -= size
    return shard_of, room


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes plus one; a null text has none.
    Shards differ by less than the texts at their edges. Equal texts share a shard
    unless together they are over ``SPREAD_GROUP`` of one and have room in none. ``slot`` numbers a shard's
    documents from 0 without gaps. Repeated rows each take a slot. An empty table
    gives no rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            _position(text, F.col("doc_id")).alias("position"),
        )
    )
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Many tiny texts are work as well as few large ones: a row weighs its size and the mean size.
    rows = rows.withColumn("weight", F.col("size") + F.lit(total / max(count, 1)))
    text_hash = F.shiftright("position", _ID_BITS).alias("text_hash")
    groups = rows.groupBy(text_hash).agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    # As each has such a part of all weight, there are at most shards / LARGE_GROUP of them.
    large = groups.filter(F.col("weight") > 2 * total / shards * LARGE_GROUP).collect()
    shard_of, room = dealt_groups({r.text_hash: r["size"] for r in large}, shards, total / shards)
    spread = total / shards * SPREAD_GROUP
    large = [r.text_hash for r in large if r.text_hash in shard_of or r["size"] > spread]

    ranges = max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splitters = sampled_splitters(rows, 2 * total, ranges)
    measured = rows.groupBy(_number_among("position", splitters).alias("range")).agg(F.sum("weight").alias("weight"))
    weights = {r["range"]: r["weight"] for r in measured.collect()}
    splitters = _subdivided(splitters, weights, 2 * total / ranges)
    splitters = _between_groups(splitters, large)

    dealt = spark.createDataFrame(
        [(group, shard_of.get(group)) for group in large], "text_hash long, dealt int"
    ).withColumn("large", F.lit(True))
    # What stays together has one place: a whole text, or a document of a group that is spread.
    place = F.when(F.col("large"), F.col("position")).otherwise(F.shiftleft("text_hash", _ID_BITS))
    ranged = stored(
        rows.withColumn("text_hash", text_hash)
        .join(F.broadcast(dealt), "text_hash", "left")
        .select(
            "doc_id", "size", "text_crc32", "position", "dealt", place.alias("place"),
            F.when(F.col("dealt").isNull(), F.col("size")).otherwise(0).alias("loose"),
            _number_among("position", splitters).alias("range"),
        )
    )
    extent = ranged.groupBy("range").agg(F.sum("loose").alias("bytes")).collect()
    begins, start = [], 0
    for r in sorted(extent, key=lambda r: r["range"]):
        begins.append((r["range"], start))
        start += r["bytes"]
    begin = spark.createDataFrame(begins, "range int, begin long")

    order = Window.partitionBy("range").orderBy("place")
    before = F.sum("loose").over(order.rangeBetween(Window.unboundedPreceding, -1))
    upto = F.sum("loose").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("begin") + (F.coalesce(before, F.lit(0)) + upto) / 2
    placed = stored(
        ranged.join(F.broadcast(begin), "range")
        .withColumn("middle", middle)
        .withColumn("shard", F.coalesce("dealt", _number_among("middle", room.cumsum()[:-1])))
        .select("doc_id", "size", "text_crc32", "position", "range", "shard")
    )
    counts = placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n")).collect()
    slots, nexts = [], dict.fromkeys(range(shards), 0)
    for r in sorted(counts, key=lambda r: (r["shard"], r["range"])):
        slots.append((r["shard"], r["range"], nexts[r["shard"]]))
        nexts[r["shard"]] += r["n"]
    first = spark.createDataFrame(slots, "shard int, range int, first long")
    order = Window.partitionBy("shard", "range").orderBy("position", "doc_id")
    return placed.join(F.broadcast(first), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.row_number().over(order) - 1 + F.col("first")).alias("slot"),
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
