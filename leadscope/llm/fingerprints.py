"""Texts whose SimHash fingerprints differ in few bits, linked through Gray-order indexes.

Each different fingerprint is dealt out by four quarters of its bits: two that differ
in at most three bits agree in a whole quarter. Groups that are still large are dealt
again by quarters of their remaining bits. What arrives together is sorted by Gray
rank, so that neighbours share most bits, and indexed: a node keeps the bits that all
fingerprints below it share, less those that nodes above it keep. A search adds up the
differences on its way down and leaves a node, with all below it, once they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from leadscope.llm.components import connected_components
from leadscope.llm.tables import documents, stored

WORDS = 3
HASH_SEED = 42
MOST_DIFFERING = 3
#: Fingerprints of a group that is dealt again, unless it has been dealt DEALS times:
#: its members then share 44 bits, so that there are at most 2**20 of them.
LARGE_GROUP = 1 << 14
DEALS = 4
_FANOUT = 8
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20
_U = np.uint64


def simhash(text: bytes, words: int = WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of all runs of ``words`` words, repeats included.

    A-Z count as lower case. Fewer words make one run, none give 0, and so does a tie of bits.
    """
    found = text.lower().split()
    if not found:
        return 0
    plain = b" ".join(found)
    end = np.cumsum([len(w) + 1 for w in found]) - 1
    start = np.append(0, end[:-1] + 1)
    runs = max(len(found) - words + 1, 1)
    start, end = start[:runs].tolist(), end[-runs:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, runs, _SHINGLES_AT_ONCE):
        here = zip(start[k : k + _SHINGLES_AT_ONCE], end[k : k + _SHINGLES_AT_ONCE])
        digests = b"".join([xxh64_digest(plain[a:b], HASH_SEED) for a, b in here])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        # Up to 255 bits add up within a byte.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big", signed=True)


def fingerprint_texts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the SimHash as a signed number, of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            prints = [simhash(t.as_py() or b"", words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the order in which neighbours differ in one bit."""
    rank = codes
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> _U(shift))
    return rank


class GrayIndex:
    """Nodes over sorted fingerprints, level by level; ``group`` tells which are searched together."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        every = np.zeros(len(prints), _U)
        # Of each level: where its nodes begin among the fingerprints, first child, shared bits.
        start, ands, ors = np.arange(len(prints)), prints, prints
        self.levels = [(start, start, ands, ~every)]
        while len(start) > len(np.unique(group[start])):
            own = group[start]
            lead = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            place = np.arange(len(start)) - np.repeat(lead, np.diff(np.append(lead, len(start))))
            first = np.flatnonzero(place % _FANOUT == 0)
            ands, ors = np.bitwise_and.reduceat(ands, first), np.bitwise_or.reduceat(ors, first)
            start = start[first]
            self.levels.append((start, first, ands, ~(ands ^ ors)))
        self.root = np.searchsorted(start, np.arange(len(prints)), side="right") - 1
        self.joined = np.arange(len(prints))

    def near(self, asked: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``asked`` places and later ones within reach that are not joined yet."""
        node, apart, known = self.root[asked], np.zeros(len(asked), np.int64), _U(0)
        for level in range(len(self.levels) - 1, -1, -1):
            start, child, shared, mask = self.levels[level]
            stop = np.append(start[1:], len(self.prints))
            low = np.minimum.reduceat(self.joined, start)
            high = np.maximum.reduceat(self.joined, start)
            new = mask[node] & ~known
            apart = apart + np.bitwise_count((self.prints[asked] ^ shared[node]) & new)
            own = self.joined[asked]
            reached = (apart <= differing) & (stop[node] > asked + 1) & ((low[node] != own) | (high[node] != own))
            asked, node, apart = asked[reached], node[reached], apart[reached]
            if level:
                known = mask[node]
                below = self.levels[level - 1][0]
                size = np.diff(np.append(child, len(below)))[node]
                known, asked, apart = (np.repeat(x, size) for x in (known, asked, apart))
                node = np.repeat(child[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return asked, node

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give the places that ``a`` and ``b`` are joined with one common first place."""
        joined = self.joined
        while (joined[a] != joined[b]).any():
            one, two = joined[a], joined[b]
            np.minimum.at(joined, np.maximum(one, two), np.minimum(one, two))
            while (joined[joined] != joined).any():
                joined[:] = joined[joined]


def joined_prints(prints: np.ndarray, group: np.ndarray, differing: int) -> np.ndarray:
    """Links (two rows) that join, within each group, the fingerprints that near ones join.

    Fingerprints that are already joined are not compared again, so a group of very
    many near ones does not cost all its pairs.
    """
    order = np.lexsort((gray_rank(prints), group))
    prints, group = prints[order], group[order]
    index = GrayIndex(prints, group)
    at, step = 0, 64
    while at < len(prints):
        a, b = index.near(np.arange(at, min(at + step, len(prints))), differing)
        index.join(a, b)
        at += step
        step = step * 2 if len(a) < _PAIRS_AT_ONCE else max(step // 4, 64)
    moved = np.flatnonzero(index.joined != np.arange(len(prints)))
    return np.stack([prints[moved], prints[index.joined[moved]]])


def quarters(mask: int) -> list[int]:
    """``mask`` with each quarter of its missing bits added."""
    free = np.array_split([b for b in range(64) if not mask >> b & 1], MOST_DIFFERING + 1)
    return [mask | sum(1 << int(b) for b in part) for part in free]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def dealt_groups(prints: DataFrame) -> Iterator[DataFrame]:
    """Tables of ``mask``, ``shared`` and ``fingerprint``; near fingerprints share both in one of them."""
    key, masks = ["mask", "shared"], [0]
    held = prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    for deal in range(1, DEALS + 1):
        finer = {mask: quarters(mask) for mask in masks}
        masks = sorted({m for parts in finer.values() for m in parts})
        children = F.create_map(*(
            column for mask, parts in finer.items()
            for column in (_long(mask), F.array(*map(_long, parts)))
        ))
        dealt = held.select(F.explode(children[F.col("mask")]).alias("mask"), "fingerprint").withColumn(
            "shared", F.col("mask").bitwiseAND(F.col("fingerprint"))
        )
        if deal > 1:  # different masks may lead to the same one
            dealt = dealt.distinct()
        if deal == DEALS:
            yield dealt
            return
        large = stored(dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LARGE_GROUP).drop("n"))
        if large.isEmpty():
            yield dealt
            return
        yield dealt.join(large, key, "left_anti")
        held = stored(dealt.join(large, key, "left_semi").select("mask", "fingerprint"))


def near_links(prints: DataFrame, differing: int = MOST_DIFFERING) -> DataFrame:
    """Links ``(a, b)`` that join all different fingerprints that near ones join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: rows.shape[1]]
            found = joined_prints(rows[2].view(_U), np.cumsum(new), differing).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("mask", "shared", "fingerprint")])
            rows = np.concatenate([rest, rows], axis=1)
            last = int(np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0)))  # the last group may go on
            if last:
                yield links(rows[:, :last])
            rest = rows[:, last:]
        if rest.shape[1]:
            yield links(rest)

    found = [
        groups.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
        .select("mask", "shared", "fingerprint").mapInArrow(run, "a long, b long")
        for groups in dealt_groups(prints)
    ]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, words: int = WORDS, differing: int = MOST_DIFFERING) -> DataFrame:
    """One row per document: ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``differing`` bits, up
    to 3, and share the smallest ``doc_id`` that links lead to. Texts that are null or
    have no word have fingerprint 0 and are linked like any other. Equal fingerprints are
    compared once, whatever their number. Repeated rows each have a row; other columns
    are ignored; an empty table gives no rows.
    """
    if not 0 <= differing <= MOST_DIFFERING:
        raise ValueError(f"fingerprints are compared up to {MOST_DIFFERING} differing bits")
    described = stored(fingerprint_texts(docs, words))
    prints = stored(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(near_links(prints, differing))
    joined = joined.join(prints, joined["node"] == prints["fingerprint"]).select("fingerprint", "first_id", "root")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("smallest"))
    components = stored(
        prints.join(joined.join(smallest, "root").select("fingerprint", "smallest"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    )
    return described.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their fingerprints in hexadecimal, grouped where three bits or fewer differ."""
    return near_duplicates(documents(spark, source_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
