"""Benchmark passages in documents, found by shared q-grams and banded alignment.

A passage of ``m`` characters that reappears with at most ``k`` edits still shares
``m - q + 1 - k*q`` of its q-grams with the text, and their diagonals (place in
the text less place in the passage) lie within ``k`` of each other. So shared
q-grams are counted in overlapping bands of diagonals; bands with enough of them
are aligned, within the band only, and reported if the edits fit the budget.
Long items are also looked for in overlapping parts, as documents may quote only
some of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.tables import documents, stored, without

Q = 8  # a power of two
#: Shorter passages turn up in clean documents by chance and are not looked for.
SHORTEST_PASSAGE = 16
#: Shorter passages must appear verbatim.
SHORTEST_EDITED = 32
#: Parts of long items, each half over the next: a quote of 1.5 times as many characters has one whole.
PART_CHARS = 160
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 1_500_000
#: Edits allowed: one character in 20, or a word's worth (8) if that is more, but never
#: more than one in 12.
CHARS_PER_EDIT, WORD_EDITS, DENSEST_EDITS = 20, 8, 12
MATCHES = "doc_id long, item_id long, start long, end long, edits int, item_start long, item_end long"

_U = np.uint64
_BETWEEN = 0x110000  # no character has this code: it parts texts from each other
_CHUNK_CHARS = 1 << 16
_WINDOW = 128
_HIGH_BITS = 22
_HIGH = _U(64 - _HIGH_BITS)
_ALIGNED_AT_ONCE = 256
_FOLDED = bytes(32 if 9 <= b < 14 else b + 32 if 65 <= b < 91 else b for b in range(256))


def edit_budget(length: int) -> int:
    """Edits that a passage of ``length`` characters may have."""
    if length < SHORTEST_EDITED:
        return 0
    return min(max(length // CHARS_PER_EDIT, WORD_EDITS), length // DENSEST_EDITS)


def folded_codes(text: str) -> np.ndarray:
    """Code points with A-Z in lower case and any ASCII white space as a space."""
    folded = text.encode("utf-8", "replace").translate(_FOLDED).decode("utf-8")
    return np.frombuffer(folded.encode("utf-32-le"), dtype=np.uint32)


def item_parts(length: int) -> list[tuple[int, int]]:
    """The whole of an item of ``length`` characters and, if it is long, its overlapping parts."""
    step = PART_CHARS // 2
    if length < PART_CHARS + step:
        return [(0, length)]
    begins = [*range(0, length - PART_CHARS, step), length - PART_CHARS]
    return [(0, length), *((begin, begin + PART_CHARS) for begin in begins)]


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all q-grams, each step joining two neighbours of half the length."""
    out, length = codes.astype(_U), 1
    while length < Q:
        out = out[:-length] * _U(0x9E3779B97F4A7C15 + 2 * length) + out[length:]
        length *= 2
    return out * _U(0xD6E8FEB86659FD93)


class PassageIndex:
    """The q-grams of a block of passages, each with its passages and places."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        whole = [(i, c) for i, t in items if len(c := folded_codes(t)) >= SHORTEST_PASSAGE]
        kept = [(i, c, part) for i, c in whole for part in item_parts(len(c))]
        self.ids = [i for i, _, _ in kept]
        self.parts = [part for _, _, part in kept]
        self.whole = [part == (0, len(c)) for _, c, part in kept]
        self.codes = [c[slice(*part)] for _, c, part in kept]
        lengths = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.budget = np.array([edit_budget(n) for n in lengths], dtype=np.int64)
        self.needed = lengths - Q + 1 - Q * self.budget
        self.reach = int((lengths + self.budget).max(initial=0))
        grams = np.concatenate([_grams(c) for c in self.codes] or [np.zeros(0, _U)])
        item = np.repeat(np.arange(len(kept)), lengths - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in lengths] or [np.zeros(0, int)])
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.many = np.unique(
            grams[order], return_index=True, return_counts=True
        )
        # A match is covered by so many windows; one of them holds this many shared q-grams.
        windows = -(-(lengths + self.budget) // _WINDOW)
        self.dense = int((-(-self.needed // windows)).min(initial=_WINDOW))
        # Entries are sorted, so those that share their highest bits lie side by side.
        high = (self.grams >> _HIGH).astype(np.int64)
        self.likely = np.zeros(1 << _HIGH_BITS, dtype=bool)
        self.likely[high] = True
        self.entry = np.zeros(1 << _HIGH_BITS, dtype=np.int32)
        self.entry[high[::-1]] = np.arange(len(high))[::-1]
        self.most = int(np.unique(high, return_counts=True)[1].max(initial=0))

    def _crowded(self, likely: np.ndarray) -> np.ndarray:
        """Places of likely q-grams near enough to a window that is dense with them.

        A match reaches no further from its dense window than the longest passage.
        """
        at = np.flatnonzero(likely)
        if len(at) < self.dense:
            return at[:0]
        full = np.flatnonzero(at[self.dense - 1 :] - at[: len(at) - self.dense + 1] < _WINDOW)
        if not len(full):
            return at[:0]
        begin = np.searchsorted(at, at[full] - self.reach)
        end = np.searchsorted(at, at[full] + _WINDOW + self.reach, side="right")
        change = np.bincount(begin, minlength=len(at) + 1) - np.bincount(end, minlength=len(at) + 1)
        return at[change.cumsum()[:-1] > 0]

    def bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, first diagonal) of every band of ``codes`` with enough shared q-grams."""
        grams = _grams(codes)
        at = self._crowded(self.likely[(grams >> _HIGH).astype(np.int64)])
        wanted = grams[at]
        first = self.entry[(wanted >> _HIGH).astype(np.int64)]
        entry = np.full(len(at), -1)
        for n in range(self.most):
            there = np.minimum(first + n, len(self.grams) - 1)
            entry = np.where(self.grams[there] == wanted, there, entry)
        at, entry = at[entry >= 0], entry[entry >= 0]
        many = self.many[entry]
        each = np.arange(many.sum()) - np.repeat(many.cumsum() - many, many)
        each += np.repeat(self.first[entry], many)
        item = self.item[each]
        step = self.budget[item] + 1
        band = (np.repeat(at, many) - self.place[each]) // step
        low = int(band.min(initial=0)) - 1
        span = len(codes) + 2 - low
        keys, shared = np.unique(item * span + band - low, return_counts=True)
        # A band takes in two steps of diagonals, so that it overlaps the next one.
        keys, inverse = np.unique(np.concatenate([keys, keys - 1]), return_inverse=True)
        shared = np.bincount(inverse, np.concatenate([shared, shared]))
        item = keys // span
        enough = shared >= self.needed[item]
        item = item[enough]
        return item, (keys[enough] % span + low) * (self.budget[item] + 1)

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of the passages found in ``codes``.

        Verbatim copies are told by comparing; the rest is aligned.
        """
        items, diagonals = self.bands(codes)
        edited = np.ones(len(items), dtype=bool)
        for n, (item, first) in enumerate(zip(items, diagonals)):
            passage, first = self.codes[item], max(int(first), 0)
            stop = int(diagonals[n]) + 2 * (int(self.budget[item]) + 1) + len(passage)
            byte = codes[first:stop].tobytes().find(passage.tobytes())
            if byte >= 0 and byte % 4 == 0:
                edited[n] = False
                yield int(item), first + byte // 4, first + byte // 4 + len(passage), 0
        items, diagonals = items[edited], diagonals[edited]
        order = np.argsort(self.needed[items], kind="stable")
        for a in range(0, len(order), _ALIGNED_AT_ONCE):
            some = order[a : a + _ALIGNED_AT_ONCE]
            yield from self._align(codes, items[some], diagonals[some])

    def _align(
        self, codes: np.ndarray, items: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Align passages with the text, each within its own band of diagonals.

        A cell holds edits and the start of its path in one number, so that the
        smallest is the best path and, of equal ones, the leftmost.
        """
        lengths = np.array([len(self.codes[i]) for i in items])
        widths = 2 * (self.budget[items] + 1)
        longest, widest = int(lengths.max()), int(widths.max())
        passages = np.full((len(items), longest), _BETWEEN + 1, dtype=np.uint32)
        for row, i in enumerate(items):
            passages[row, : len(self.codes[i])] = self.codes[i]
        place = diagonals[:, None] + np.arange(longest + widest)
        text = np.where(
            (place >= 0) & (place < len(codes)), codes[np.clip(place, 0, len(codes) - 1)], _BETWEEN
        )
        edit = 1 << 20
        ramp = np.arange(widest) * edit
        closed = np.arange(widest) >= widths[:, None]
        cost = np.where(closed, 1 << 50, np.arange(widest))
        aside = np.full((len(items), 1), 1 << 50)
        for n in range(longest):
            here = text[:, n : n + widest]
            step = cost + edit * (here != passages[:, n, None])
            step = np.minimum(step, np.concatenate([cost[:, 1:], aside], axis=1) + edit)
            step = np.minimum.accumulate(step - ramp, axis=1) + ramp
            step[closed] = 1 << 50
            cost = np.where((n < lengths)[:, None], step, cost)
        last = cost.argmin(axis=1)
        best = cost[np.arange(len(items)), last]
        for row in np.flatnonzero(best // edit <= self.budget[items]):
            start = int(diagonals[row] + best[row] % edit)
            end = int(diagonals[row] + lengths[row] + last[row])
            yield int(items[row]), start, end, int(best[row] // edit)


def _found(index: PassageIndex, ids: list[int], texts: list[str]) -> set[tuple]:
    """Matches in a run of texts, looked through as one. Parts count where their item is not found whole."""
    codes = folded_codes("\0".join(texts)).copy()
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes[begins[1:-1] - 1] = _BETWEEN
    found, whole = {}, set()
    for item, start, end, edits in index.matches(codes):
        row = int(np.searchsorted(begins, (start + end) // 2, side="right")) - 1
        first = int(begins[row])
        if index.whole[item]:
            whole.add((ids[row], index.ids[item]))
        key = (ids[row], index.ids[item], max(start - first, 0), index.whole[item], index.parts[item])
        match = (edits, min(end - first, len(texts[row])))
        found[key] = min(found.get(key, match), match)
    return {
        (doc_id, item_id, start, end, edits, *part)
        for (doc_id, item_id, start, is_whole, part), (edits, end) in found.items()
        if is_whole or (doc_id, item_id) not in whole
    }


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where passages of ``benchmark`` (``item_id``, ``text``) appear in ``docs``.

    One row for each document, passage and start: ``start`` and ``end`` in code
    points, and the ``edits`` between the two texts after lower-casing A-Z and
    taking any white space for a space. Where a long item is not found whole, its
    parts are reported; ``item_start`` and ``item_end`` tell what was found of it.
    Null and empty texts have no matches, nor have items of under
    ``SHORTEST_PASSAGE`` characters. Repeated rows give their matches once; other
    columns are ignored; an empty table gives no rows. The benchmark is looked
    for in blocks of about ``BLOCK_CHARS`` characters, each in a pass over the documents;
    only one block at a time is on the driver and the executors.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = spark.createDataFrame([], MATCHES)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = PassageIndex([(r.item_id, r.text) for r in rows])
        if index.ids:
            shared = spark.sparkContext.broadcast(index)
            found = found.unionByName(stored(_scan(docs, shared)))
            shared.destroy()
    return found.distinct()


def _scan(docs: DataFrame, shared: Broadcast[PassageIndex]) -> DataFrame:
    """Matches of one block's passages in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if text:
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text)
                if size >= _CHUNK_CHARS:
                    rows += _found(shared.value, ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                rows += _found(shared.value, ids, texts)
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "item_id", "start", "end", "edits", "item_start", "item_end"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return without(docs, find_passages(docs, benchmark).select("doc_id").distinct())


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_passages(documents(spark, source_dir), benchmark)
