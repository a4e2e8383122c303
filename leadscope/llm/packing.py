"""Best-fit packing of documents into fixed-length token sequences.

The plan is made over the histogram of piece lengths, not over documents:
lengths from long to short, each into the open sequences with the least room
that still fits. Sequences with equal room are handled as one run, so the plan
has a few rows for each length, whatever the number of documents. The pieces
of a length are then numbered and take the plan's places by joining on length
and number.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.tables import documents, stored
from leadscope.llm.tokens import Encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut it every ``size`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows += encoder.pieces(doc_id, text.as_py() or "", size, end_id)
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over length counts.

    Returns runs ``(length, first, last, sequence, per_sequence, offset)``: pieces
    number ``first`` to ``last`` (exclusive) of that length go, ``per_sequence``
    to each, into the sequences from ``sequence`` on, starting at ``offset``.
    """
    room: list[tuple[int, int, int]] = []  # (room left, first sequence, how many), sorted
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(room, (length, 0, 0))
            if at == len(room):
                free, first, many = size, opened, -(-left // (size // length))
                opened += many
            else:
                free, first, many = room.pop(at)
            each = free // length
            taken = min(left, many * each)
            plan.append((length, done, done + taken, first, each, size - free))
            full, rest = divmod(taken, each)
            for still, begin, n in (
                (free - each * length, first, full),
                (free - rest * length, first + full, 1 if rest else 0),
                (free, first + full + bool(rest), many - full - bool(rest)),
            ):
                if n and still:
                    bisect.insort(room, (still, begin, n))
            done, left = done + taken, left - taken
    return plan


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Pieces of one length may be a large share of all; they are numbered within
    groups dealt by a hash of their id, and the groups' counts give each its first
    number. The plan that is broadcast depends on the lengths, at most ``size``.
    """
    spark = pieces.sparkSession
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = stored(dealt.groupBy("length", "deal").agg(F.count(F.lit(1)).alias("n")))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_places(lengths, size),
        "size long, first long, last long, sequence long, each long, at long",
    )
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(
        "length", "deal", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")
    )
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece")
    number = F.row_number().over(order) - 1
    numbered = (
        dealt.withColumn("number", number)
        .join(begins, ["length", "deal"])
        .withColumn("number", F.col("number") + F.col("begin"))
    )
    fits = (
        (F.col("length") == F.col("size"))
        & (F.col("number") >= F.col("first"))
        & (F.col("number") < F.col("last"))
    )
    nth = F.col("number") - F.col("first")
    return numbered.join(F.broadcast(plan), fits).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece with its place in the packed sequences.

    A null or empty text is a piece of one token, the end id. Only documents
    longer than ``size`` are cut. Equal lengths and repeated rows are told apart
    by id and piece number; an empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return place_pieces(stored(cut_into_pieces(docs, tokenizer, size)), size)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the word vocabulary."""
    return pack_documents(documents(spark, source_dir), default_tokenizer())


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
