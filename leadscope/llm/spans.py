"""Spans of text found by pattern or model, and the columns that report them.

A span is ``(kind, start, end)`` in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]
Finder = Callable[[list[str]], list[tuple[list[Span], list[Span]]]]


def written(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    order = {kind: n for n, kind in enumerate(kinds)}
    ranked = sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ranked)


def report_spans(
    docs: DataFrame,
    make_finder: Callable[[], Finder],
    base_kinds: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    """Per document: a count for each base kind, a digest of the base spans, and all spans.

    ``make_finder`` runs once in each task; the finder gets a batch of texts (null
    as empty) and returns (base spans, further spans) for each.
    """
    counts = [f"n_{kind}" for kind in base_kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            found = find([t or "" for t in batch["text"].to_pylist()])
            columns = [batch["doc_id"]]
            for kind in base_kinds:
                per_text = [sum(s[0] == kind for s in base) for base, _ in found]
                columns.append(pa.array(per_text, pa.int64()))
            digests = [
                hashlib.sha256(written(base, kinds).encode()).hexdigest() for base, _ in found
            ]
            everything = [written([*base, *more], kinds) for base, more in found]
            columns += [pa.array(digests, pa.string()), pa.array(everything, pa.string())]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", *counts, "base_sha256", "spans"]
            )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
