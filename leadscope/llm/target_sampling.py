"""Documents drawn by how much they read like a target corpus.

A document's features are its words and its pairs of neighbouring words, hashed into
buckets by CRC-32. A bucket's gain says how much more frequent it is in the target, and
documents are drawn without replacement by their mean gain plus Gumbel noise.

No feature is ever put together as text. The distinct words of a chunk of text, each
between two delimiters, form an Aho-Corasick automaton whose payloads are the words'
checksums and lengths. A scan of the chunk emits them in order, and the checksum of two
neighbours follows from theirs, as CRC-32 is linear.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.shingles import text_chunks
from leadscope.llm.tables import documents, stored

BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7

#: Bytes of text with A-Z in lower case and a blank for all that is no part of a word.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(_PLAIN[b]).isalnum()]] = 32


@lru_cache(maxsize=None)
def _zeros_appended(level: int) -> np.ndarray:
    """Tables (count, byte place, byte value) that append 0 to 63 times 64**level zero bytes to a CRC-32."""
    tables = np.zeros((64, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if level == 0:
        low = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            low = (low >> 1) ^ (low & 1) * np.uint32(0xEDB88320)
        tables[1] = tables[0] >> 8
        tables[1][0] = low
    else:
        before = _zeros_appended(level - 1)
        tables[1] = _through(before[1], before[63])
    for n in range(2, 64):
        tables[n] = _through(tables[1], tables[n - 1])
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc32(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts put together, from theirs and the byte length of the second."""
    first, level, length = first.copy(), 0, length.copy()
    rows = np.arange(len(first))
    while len(rows):
        tables, count, crc = _zeros_appended(level), length[rows] & 63, first[rows]
        first[rows] = (
            tables[count, 0, crc & 255] ^ tables[count, 1, crc >> 8 & 255]
            ^ tables[count, 2, crc >> 16 & 255] ^ tables[count, 3, crc >> 24]
        )
        length >>= 6
        rows, level = rows[length[rows] > 0], level + 1
    return first ^ second


def scanned_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, CRC-32, CRC-32 with a leading blank, and byte length with it, of each word in turn."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    text = np.full(len(data) + len(offsets), 32, np.uint8)
    text[np.arange(len(data)) + rows + 1] = _PLAIN[data]
    plain = text.tobytes()
    words = list(dict.fromkeys(plain.split()))
    if not words:
        return np.zeros(0, np.int64), *(np.zeros(0, np.uint32) for _ in range(2)), np.zeros(0, np.int64)
    dictionary = ahocorasick.Automaton()
    for n, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", n)
    dictionary.make_automaton()
    found = np.fromiter(chain.from_iterable(dictionary.iter(plain.decode("latin-1"))), np.int64).reshape(-1, 2)
    own = np.array([zlib.crc32(w) for w in words], np.uint32)
    led = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
    length = np.array([len(w) + 1 for w in words])
    row = np.searchsorted(offsets + np.arange(len(offsets)), found[:, 0] - 1, side="right") - 1
    at = found[:, 1]
    return row, own[at], led[at], length[at]


def feature_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of ``column``: first row, number of rows, and each feature's row there and bucket."""
    for begin, data, offsets in text_chunks(column):
        row, own, led, length = scanned_words(data, offsets)
        pair = np.flatnonzero(row[1:] == row[:-1])
        pairs = joined_crc32(own[pair], led[pair + 1], length[pair + 1])
        yield begin, len(offsets) - 1, np.concatenate([row, row[pair]]), np.concatenate([own, pairs]) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in feature_buckets(batch["text"], buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, floored.

    Counts are one too high everywhere, so that no bucket is impossible.
    """
    buckets, total, aimed = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (aimed + buckets))))
        for s, t in zip(source.tolist(), target.tolist())
    ])


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain, of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for begin, rows, row, bucket in feature_buckets(batch["text"], len(gains)):
                n = np.bincount(row, minlength=rows)
                total = np.bincount(row, weights=gains[bucket], minlength=rows).astype(np.int64)
                features[begin : begin + rows] = n
                weight[begin : begin + rows] = total // np.maximum(n, 1)
            # n words have n - 1 pairs.
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array((features + 1) // 2), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long"
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable, floored, that the id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(drawn))).cast("long")


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` numbered from 1 in ``order``, each range of it by a task of its own."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(partitions, *order).withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # one row for each partition
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    begins = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(F.broadcast(begins), "range").select(
        *rows.columns, (F.col("before") + place).alias(name)
    )


def sample_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``n_features``, ``weight``, ``score`` and ``rank``, null if not drawn.

    Of the documents with ``least_words`` or more, ``percent`` hundredths with the
    highest scores are drawn; ties go to the smaller ``doc_id``. Words are runs of
    digits, letters and non-ASCII characters, A-Z in lower case. A text that is null
    or has no word weighs 0 and is never drawn if ``least_words`` is 1 or more. Repeated
    rows each count; an empty table gives no rows, an empty target makes rare features
    weigh most; columns other than ``doc_id`` and ``text`` are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(
        weigh_documents(docs, gains)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    )
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    places = ranked(able.select(*columns), [F.desc("score"), F.asc("doc_id")], "rank")
    return places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with the quarter that reads most like the benchmark drawn and ranked."""
    return sample_like(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
