"""Long passages that repeat across documents, by hashes of all windows that can repeat.

Every window of the shortest length has an anchor: of the three-word grams near
its beginning, the one with the smallest hash. The choice depends on the window's words
alone, so equal windows have equal words at their anchors. A first pass finds the
anchors' heads, the ``HEAD`` words there, that several documents share; these are
far fewer than windows. A second pass compares the windows at such heads, each
with those of all documents. Repeated windows that overlap make one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.shingles import mix64, text_chunks, word_hashes, word_places
from leadscope.llm.tables import documents, stored

#: The shortest passage looked for, in words.
PASSAGE = 50
HEAD = 32
#: Windows compared within a task at once, about this many.
_AT_ONCE = 1 << 20
_U = np.uint64


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on."""
    run, step = words, 1
    while 2 * step <= length:
        run = mix64(run[:-step] * _U(2 * step + 1) + run[step:])
        step *= 2
    rest = length - step
    return mix64(run[:-rest] * _U(2 * length + 1) + run[rest:]) if rest else run


def window_heads(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rows' windows, as places in ``words``, and hashes of their anchors' heads."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    gram = mix64(words[:-2] * _U(3) + words[1:-1] * _U(5) + words[2:] * _U(7))
    near = np.lib.stride_tricks.sliding_window_view(gram, length - HEAD + 1)
    at = np.arange(len(words) - length + 1)
    anchor = at + near[: len(at)].argmin(axis=1)
    inside = at + length <= np.repeat(first[1:], np.diff(first))[: len(at)]
    return at[inside], run_hashes(words, HEAD)[anchor[inside]]


def shared_at_once(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which hashes several documents have, another document of each, and which to send on.

    Of a hash that is found shared here, one goes on for all, so that a passage in
    very many documents reaches the shuffle as few rows.
    """
    order = np.lexsort((ids, hashes))
    key, doc = hashes[order], ids[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    many = np.diff(np.append(begin, len(key)))
    low, high = doc[np.repeat(begin, many)], doc[np.repeat(begin + many - 1, many)]
    shared, other, sent = np.zeros(len(key), bool), np.zeros(len(key), np.int64), np.zeros(len(key), bool)
    shared[order] = low != high
    other[order] = np.where(doc == low, high, low)
    sent[order] = low == high
    sent[order[begin]] = True
    return shared, other, sent


def _scattered(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Hashes of their own for rows that need no others."""
    return mix64(mix64(ids.astype(_U)) ^ numbers.astype(_U))


def shared_by_documents(found: DataFrame) -> DataFrame:
    """Rows whose ``hash`` another document has too, or that know one, with its ``other_id``."""
    alike = Window.partitionBy("hash")
    low, high = F.min("doc_id").over(alike), F.max("doc_id").over(alike)
    other = F.when(low != F.col("doc_id"), low).when(high != F.col("doc_id"), high)
    return found.withColumn("other_id", F.coalesce("other_id", other)).filter("other_id IS NOT NULL")


def shared_heads(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``heads``: hashes of its anchors' heads that other documents have too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            heads, rows = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
            for start, data, offsets in text_chunks(batch["text"]):
                words, first = word_hashes(data, offsets)
                at, head = window_heads(words, first, length)
                row = np.searchsorted(first, at, side="right") - 1
                new = np.append(True, (head[1:] != head[:-1]) | (row[1:] != row[:-1]))[: len(head)]
                heads.append(head[new])
                rows.append(row[new] + start)
            head, doc = np.concatenate(heads), ids[np.concatenate(rows)]
            shared, other, sent = shared_at_once(head, doc)
            hashes = np.concatenate([head[sent], _scattered(doc[shared], head[shared])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.view(np.int64)),
                    pa.array(np.concatenate([head[sent], head[shared]]).view(np.int64)),
                    pa.array(np.concatenate([doc[sent], doc[shared]]), pa.int64()),
                    pa.array(np.concatenate([other[sent], other[shared]]), pa.int64(),
                             mask=np.arange(len(hashes)) < sent.sum()),
                ],
                names=["hash", "head", "doc_id", "other_id"],
            )

    found = docs.mapInArrow(run, "hash long, head long, doc_id long, other_id long")
    return shared_by_documents(found).groupBy("doc_id").agg(F.collect_set("head").alias("heads"))


def candidate_windows(docs: DataFrame, length: int) -> DataFrame:
    """Windows of ``docs`` at one of the document's ``heads``, by the hash of their words.

    ``begin`` and ``stop`` count words, ``start`` and ``end`` code points. Windows next
    to each other that are found repeated at once, or that are equal, make one row.
    """

    def told(columns: list[np.ndarray]) -> pa.RecordBatch:
        hashes, doc, begin, stop, start, end = columns
        shared, other, sent = shared_at_once(hashes, doc)
        known = np.flatnonzero(shared)
        apart = (doc[known][1:] != doc[known][:-1]) | (begin[known][1:] > stop[known][:-1])
        lead = np.flatnonzero(np.append(True, apart)[: len(known)])
        head, tail = known[lead], known[np.append(lead[1:], len(known))[: len(lead)] - 1]
        own = _scattered(doc[head], begin[head])
        alone = int(sent.sum())
        values = (
            np.concatenate([hashes[sent], own]).view(np.int64), np.concatenate([doc[sent], doc[head]]),
            np.concatenate([begin[sent], begin[head]]), np.concatenate([stop[sent], stop[tail]]),
            np.concatenate([start[sent], start[head]]), np.concatenate([end[sent], end[tail]]),
        )
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
        others = pa.array(np.concatenate([other[sent], other[head]]), pa.int64(),
                          mask=np.arange(alone + len(head)) < alone)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(v, k) for v, k in zip(values, kinds)), others],
            names=["hash", "doc_id", "begin", "stop", "start", "end", "other_id"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            heads = batch["heads"]
            for row, data, offsets in text_chunks(batch["text"]):
                words, first = word_hashes(data, offsets)
                at, head = window_heads(words, first, length)
                if not len(at):
                    continue
                doc = row + np.searchsorted(first, at, side="right") - 1
                # A head that only another document of the chunk shares costs a row, no more.
                wanted = heads.slice(row, len(offsets) - 1).flatten().to_numpy().view(_U)
                pick = np.isin(head, wanted)
                at, doc = at[pick], doc[pick]
                hashes = run_hashes(words, length)[at]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1))
                lead = np.flatnonzero(new[: len(at)])
                last = at[np.append(lead[1:], len(at))[: len(lead)] - 1] + length
                at, doc = at[lead], doc[lead]
                starts, ends = word_places(data, offsets)
                base = first[doc - row]
                parts.append([hashes[lead], ids[doc], at - base, last - base, starts[at], ends[last - 1]])
                if sum(len(p[0]) for p in parts) >= _AT_ONCE:
                    yield told([np.concatenate(c) for c in zip(*parts)])
                    parts = []
        if parts:
            yield told([np.concatenate(c) for c in zip(*parts)])

    return docs.select("doc_id", "text", "heads").mapInArrow(
        run, "hash long, doc_id long, begin int, stop int, start int, end int, other_id long"
    )


def joined_spans(repeated: DataFrame) -> DataFrame:
    """Repeated windows of a document that overlap or touch, as one span."""
    order = Window.partitionBy("doc_id").orderBy("begin")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("begin") > before, F.lit(True))
    return (
        repeated.withColumn("gap", gap.cast("int"))
        .withColumn("span", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
            (F.max("stop") - F.min("begin")).alias("n_words"),
            F.min(F.struct("begin", "other_id"))["other_id"].alias("other_id"),
        )
        .drop("span")
    )


def repeated_passages(docs: DataFrame, shortest: int = PASSAGE) -> DataFrame:
    """Passages of at least ``shortest`` words, 32 or more, that also stand in another document.

    One row for each: ``doc_id``, ``start`` and ``end`` in code points, ``n_words``, and
    ``other_id``, a document that shares its beginning. Words are compared with A-Z in
    lower case and any white space between them. Passages that overlap or touch are
    one. Null and short texts have no rows, nor has text repeated only within its own
    document; other columns are ignored.
    """
    if shortest < HEAD:
        raise ValueError(f"passages have at least {HEAD} words")
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    heads = stored(shared_heads(docs, shortest))
    windows = candidate_windows(docs.join(heads, "doc_id"), shortest)
    return joined_spans(shared_by_documents(windows))


def passages_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that repeat across the documents."""
    return repeated_passages(documents(spark, source_dir))
