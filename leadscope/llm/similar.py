"""Texts whose word shingles are similar, joined exactly by partition signatures.

Two sets with a Jaccard similarity of at least the threshold differ in at most
``k`` shingles, ``k`` following from their sizes. Sets are compared within bands of near-equal
sizes. A band cuts the domain of shingle hashes into more than ``k`` parts and the
``k + 1`` parts of a set that hold most shingles are its signatures, so two similar
sets always share one, and unlike sets that quote the same passage seldom do.

Sharing a signature only makes texts candidates. Candidates that hang together form
a family. Its pairs are first compared on parity sketches of half a byte a shingle,
which never tell similar sets apart but part nearly all others; what still hangs
together is compared on its full shingle sets. Both happen in blocks of bounded
size. What comes out are links that join the same texts as all
similar pairs would, not the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.components import connected_components
from leadscope.llm.shingles import mix64, shingle_sets
from leadscope.llm.tables import among, documents, stored, without

#: Texts, and shingles of all texts, that one block of a family holds at most.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 300_000
#: Texts, and shingles of all texts, that one block of sketches holds at most.
BLOCK_SKETCHES = 2048
BLOCK_SKETCHED_SHINGLES = 20_000_000
#: Parts of a band beyond those that may differ, so that thin parts can be left out.
SPARE_PERCENT = 15
_COLUMNS_AT_ONCE = 1 << 16
_SIGNATURES_AT_ONCE = 1 << 19
_U = np.uint64


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Largest set size of each band; similar sets lie in one band or in neighbours."""
    ends, size = [], 1
    while size < 1 << 40:
        ends.append(size * 10_000 // percent**2)
        size = ends[-1] + 1
    return np.array(ends)


def set_id(shingles: np.ndarray) -> np.ndarray:
    """One number for the whole set, as a signed 64-bit integer."""
    total = mix64(shingles).sum(dtype=_U) + _U(len(shingles))
    return mix64(np.array([total])).view(np.int64)


def signatures(shingles: np.ndarray, percent: int, draw: int = 1) -> np.ndarray:
    """Signatures of a set for its own size band and, if similar sets reach there, the next.

    The domain of hashes is cut into more parts than similar sets of the band can differ
    in. Such sets have at least ``shared`` parts in common, so each may leave out its
    ``shared - 1`` parts of the fewest shingles, which unlike texts share most often: a
    common part weighs the same in both, so the heaviest one stays in both. Each
    ``draw`` cuts the domain in another way.
    """
    spread = mix64(shingles + _U(draw))
    ends = size_bands(percent)
    own = int(np.searchsorted(ends, len(shingles)))
    largest = len(shingles) * 100 // percent
    out = []
    for band in (own, own + 1) if largest > ends[own] else (own,):
        end = int(ends[band])
        parts = 2 * end * (100 - percent) // (100 + percent) + 1
        parts += -(-parts * SPARE_PERCENT // 100) if parts > 1 else 0
        part = ((spread >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)
        size = np.bincount(part, minlength=parts)
        held = np.flatnonzero(size)
        content = np.zeros(parts, _U)
        content[held] = np.add.reduceat(spread[np.argsort(part)], (np.cumsum(size) - size)[held])
        name = np.arange(parts).astype(_U) + (_U(band) << _U(40))
        signed = mix64(content + mix64(name))
        weight = (size.astype(_U) << _U(32)) + (signed >> _U(32))
        shared = parts - (len(shingles) + min(largest, end)) * (100 - percent) // (100 + percent)
        out.append(signed[weight >= np.partition(weight, shared - 1)[shared - 1]])
    return np.concatenate(out)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits, at least four for each shingle, that every shingle at its place flips once.

    Two sketches differ in no more bits than their sets in shingles. Their length is
    a power of two, and halves laid over each other are the sketch of half the length.
    """
    bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    place = (mix64(shingles) & _U(bits - 1)).astype(np.int64)
    odd = (np.bincount(place, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(_U)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``sketch`` (both null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                ids.append(int(set_id(shingles)[0]) if len(shingles) else None)
                sketches.append(parity_sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, sketch binary"
    )


def _signed_rows(signed: dict[int, np.ndarray]) -> pa.RecordBatch:
    """``(signature, set id)`` rows; sets that share a signature here meet under their first one."""
    keys = np.concatenate(list(signed.values())).view(np.int64)
    ids = np.repeat(np.array(list(signed)), [len(s) for s in signed.values()])
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    hub = ids[first][group]
    linked = np.unique(np.stack([ids[ids != hub], hub[ids != hub]]), axis=1)
    hubs = np.unique(linked[1])
    own_key = mix64(np.concatenate([linked[1], hubs]).view(_U)).view(np.int64)
    first.sort()  # a text's signatures stay side by side, which packs well
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([keys[first], own_key])),
         pa.array(np.concatenate([ids[first], linked[0], hubs]))],
        names=["signature", "a"],
    )


def candidate_links(
    docs: DataFrame, width: int, percent: int, draw: int = 1
) -> DataFrame:
    """Links ``(a, b)`` between set ids that connect all sets sharing a signature.

    Sets of one batch that share a signature are linked on the spot, to the first
    of them, and only that one goes on: a signature that very many texts share
    reaches the shuffle as a row for each batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            held = 0
            for shingles in shingle_sets(batch["text"], width):
                own = int(set_id(shingles)[0])
                if len(shingles) and own not in seen:
                    seen[own] = signatures(shingles, percent, draw)
                    held += len(seen[own])
                if held >= _SIGNATURES_AT_ONCE:
                    yield _signed_rows(seen)
                    seen, held = {}, 0
            if seen:
                yield _signed_rows(seen)

    rows = docs.select("text").mapInArrow(run, "signature long, a long")
    first = F.first("a").over(Window.partitionBy("signature").orderBy("a"))
    return rows.select("a", first.alias("b")).filter("a <> b").distinct()


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of the sets that it is joined with by similar pairs."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    shingles, column, count = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    order = np.cumsum(count > 1) - 1
    kept = count[column] > 1
    owner, column = owner[kept], order[column[kept]]
    common = np.zeros((n, n), dtype=np.int64)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + _COLUMNS_AT_ONCE)
        width = min(int(column.max()) + 1 - start, _COLUMNS_AT_ONCE)
        held = np.zeros((n, -(-width // 64) * 64), dtype=bool)
        held[owner[here], column[here] - start] = True
        bits = np.packbits(held, axis=1).view(_U)
        for row in range(n):
            common[row] += np.bitwise_count(bits[row] & bits).sum(axis=1, dtype=np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    root = np.full(n, -1)
    for start in range(n):
        if root[start] < 0:
            root[start], ahead = start, [start]
            while ahead:
                new = np.flatnonzero(similar[ahead.pop()] & (root < 0))
                root[new] = start
                ahead += new.tolist()
    return root


def linked_sketches(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of the sets that it is joined with by pairs that may be similar.

    Similar sets differ in size by less than half, so their sketches are of one length
    or of neighbouring ones.
    """
    lengths = np.array([len(s) for s in sketches])
    rows = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths).tolist()}
    bits = {n: np.stack([sketches[r] for r in own]) for n, own in rows.items()}
    halved = {n: b[:, : n // 2] ^ b[:, n // 2 :] for n, b in bits.items() if n // 2 in rows}
    at = np.zeros(len(sketches), dtype=np.int64)
    for own in rows.values():
        at[own] = np.arange(len(own))
    root = np.full(len(sketches), -1)

    def near(one: int) -> Iterator[np.ndarray]:
        n, k = int(lengths[one]), at[one]
        sides = [(bits[n][k], bits[n], rows[n])]
        if n in halved:
            sides.append((halved[n][k], bits[n // 2], rows[n // 2]))
        if 2 * n in rows:
            sides.append((bits[n][k], halved[2 * n], rows[2 * n]))
        for own, others, place in sides:
            open_ = root[place] < 0
            others, place = others[open_], place[open_]
            apart = np.bitwise_count(own ^ others).sum(axis=1, dtype=np.int64)
            both = sizes[one] + sizes[place]
            yield place[apart * (100 + percent) <= both * (100 - percent)]

    for start in range(len(sketches)):
        if root[start] < 0:
            root[start], ahead = start, [start]
            while ahead:
                for new in near(ahead.pop()):
                    root[new] = start
                    ahead += new.tolist()
    return root


def in_blocks(families: DataFrame, most_texts: int, most_shingles: int) -> DataFrame:
    """``families`` (``family``, ``set_id``, ``first_id``, ``size``) dealt to comparisons.

    A family is cut into blocks within both bounds on average, and every two blocks make
    a comparison (``one``, ``two``), so that all pairs of a family meet in one.
    """
    blocks = F.greatest(
        F.ceil(F.count(F.lit(1)) / most_texts), F.ceil(F.sum("size") / most_shingles)
    ).cast("int")
    extent = stored(
        families.groupBy("family").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("texts"))
        .filter("texts > 1").drop("texts")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        families.join(extent, "family").select("*", own.alias("own"), other.alias("other"))
        .filter("own <> other OR blocks = 1")
        .select(
            "family", "set_id", "first_id",
            F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
        )
    )


def compare_families(
    members: DataFrame,
    content: str,
    read: Callable[[pa.RecordBatch], Iterable],
    roots: Callable[[list], np.ndarray],
) -> DataFrame:
    """Links ``(a, b)`` that join the sets of each comparison as ``roots`` finds them joined.

    ``members`` has ``family``, ``one`` and ``two`` (the blocks compared), ``set_id``
    and the columns ``content``, of which ``read`` makes what ``roots`` takes; rows of a
    comparison arrive together and are held together.
    """
    key = ("family", "one", "two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        held: list = []
        current, found = None, []

        def finish() -> None:
            if len(held) > 1:
                for own, root in zip(ids, roots(held)):
                    if own != ids[root]:
                        found.append((own, ids[root]))
            ids.clear()
            held.clear()

        def links() -> pa.RecordBatch:
            a, b = zip(*found) if found else ((), ())
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"]
            )

        for batch in batches:
            groups = zip(*(batch[k].to_pylist() for k in key))
            for group, own, value in zip(groups, batch["set_id"].to_pylist(), read(batch)):
                if group != current:
                    finish()
                    current = group
                ids.append(own)
                held.append(value)
            yield links()
        finish()
        yield links()

    return (
        members.repartition(*key).sortWithinPartitions(*key)
        .select(*key, "set_id", *content.split()).mapInArrow(run, "a long, b long")
    )


def compare_sketches(families: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join at least the similar sets of each family."""

    def read(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        sketches = (np.frombuffer(s.as_py(), dtype=_U) for s in batch["sketch"])
        return zip(batch["n_shingles"].to_pylist(), sketches)

    def roots(held: list) -> np.ndarray:
        sizes, sketches = zip(*held)
        return linked_sketches(np.array(sizes), list(sketches), percent)

    members = in_blocks(families, BLOCK_SKETCHES, BLOCK_SKETCHED_SHINGLES)
    sketches = among(described, families.select("first_id")).select(F.col("doc_id").alias("first_id"), "set_id", "n_shingles", "sketch")
    members = members.join(sketches, ["first_id", "set_id"])
    return compare_families(members, "n_shingles sketch", read, roots)


def compare_texts(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join exactly the similar sets of each family."""
    members = in_blocks(families, BLOCK_TEXTS, BLOCK_SHINGLES)
    texts = among(docs.select("doc_id", "text"), families.select("first_id"))
    texts = texts.withColumnRenamed("doc_id", "first_id").join(members, "first_id")
    return compare_families(
        texts, "text",
        lambda batch: shingle_sets(batch["text"], width),
        lambda held: linked_roots(held, percent),
    )


def find_families(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id``, ``first_id``, ``size`` and ``family`` of every set that shares a signature.

    Signatures also chain a few texts that merely quote the same passages. Families
    of more than a block are therefore signed again, by another draw, under which such
    texts seldom meet again; similar texts stay together under every draw.
    """

    def families_of(texts: DataFrame, draw: int) -> DataFrame:
        found = connected_components(candidate_links(texts, width, percent, draw))
        return stored(
            found.join(sets, found["node"] == sets["set_id"])
            .select("set_id", "first_id", "size", F.col("root").alias("family"))
        )

    families = families_of(docs, draw=1)
    large = stored(
        families.groupBy("family").agg(F.count(F.lit(1)).alias("texts"))
        .filter(F.col("texts") > BLOCK_TEXTS).select("family")
    )
    if large.isEmpty():
        return families
    again = families.join(large, "family", "left_semi").select("first_id")
    texts = among(docs, again)
    return families.join(large, "family", "left_anti").select("set_id", "first_id", "size", "family") \
        .unionByName(families_of(texts, draw=2))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    Texts are linked if the sets of their ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths, and share the smallest ``doc_id``
    that links lead to. A text with fewer words is one shingle; a null text or one
    without words is linked with nothing. Equal sets are compared once, whatever
    their number. Other columns are ignored; an empty table gives no rows.
    """
    described = stored(describe_sets(docs, width))
    sets = stored(
        described.filter("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"))
    )
    families = find_families(docs, sets, width, percent)
    near = connected_components(compare_sketches(families, described, percent))
    families = stored(
        near.join(sets, near["node"] == sets["set_id"])
        .select("set_id", "first_id", "size", F.col("root").alias("family"))
    )
    joined = connected_components(compare_texts(families, docs, width, percent))
    joined = joined.join(sets, joined["node"] == sets["set_id"]).select("set_id", "first_id", "root")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("smallest"))
    components = stored(
        sets.join(joined.join(smallest, "root").select("set_id", "smallest"), "set_id", "left")
        .select("set_id", F.coalesce("smallest", "first_id").alias("component_id"))
    )
    return described.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left, the smallest id, of each group of similar texts."""
    groups = similar_texts(docs, width, percent)
    return without(docs, groups.filter("component_id <> doc_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, grouped where three-word shingles are at least nine tenths alike."""
    return similar_texts(documents(spark, source_dir), width=3, percent=90)
