"""Text quality: measures of each whole text, scored by an additive model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.gam import AdditiveModel, fit
from leadscope.llm.shingles import mix64, text_chunks, word_hashes
from leadscope.llm.tables import documents, fold, stored

#: Labelled documents that the model is fitted on, at most about this many.
TRAINING_ROWS = 100_000
FOLDS, HELD_OUT = 5, 0
GOOD_FROM = 0.3

_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": map(ord, ".?"),
    "comma": map(ord, ",;:"),
    "shout": map(ord, "!"),
    "bar": map(ord, "|/\\<>{}[]"),
    "sign": map(ord, "#$%&*+=^~@_"),
    "line": (10,),
    "wide": range(128, 256),
}
_MEMBER = np.zeros((256, len(_CLASSES)))
for _n, _bytes in enumerate(_CLASSES.values()):
    _MEMBER[list(_bytes), _n] = 1
MEASURES = (
    *_CLASSES, "words", "word_length", "distinct_words", "top_word", "repeats",
    "distinct_phrases", "top_phrase",
)


def measure_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows x ``MEASURES``: shares of kinds of characters, word counts and repetition."""
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        phrases = mix64(mix64(words[:-2] + words[1:-1] * np.uint64(3)) + words[2:])
        same = np.append(0, np.cumsum(words[1:] == words[:-1]))
        out = np.zeros((len(offsets) - 1, len(MEASURES)))
        kinds = np.stack([
            np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])
        ])
        sizes = np.maximum(np.diff(offsets), 1)
        out[:, : len(_CLASSES)] = kinds @ _MEMBER / sizes[:, None]
        for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if a == b:
                continue
            n = b - a
            _, counts = np.unique(words[a:b], return_counts=True)
            out[row, len(_CLASSES) : len(_CLASSES) + 5] = (
                np.log1p(n), sizes[row] / n, len(counts) / n, counts.max() / n,
                (same[b - 1] - same[a]) / n,
            )
            if n > 2:
                _, counts = np.unique(phrases[a : b - 2], return_counts=True)
                out[row, -2:] = len(counts) / (n - 2), counts.max() / (n - 2)
        yield out


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its text's measures, as an array in the order of ``MEASURES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.concatenate(list(measure_texts(batch["text"]))).astype(np.float32)
                column = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(MEASURES))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], column.cast(pa.list_(pa.float32()))],
                    names=["doc_id", "measures"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, measures array<float>")


def learn_quality(
    measures: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> AdditiveModel:
    """Fit on the measured documents that have a quality label.

    Of more than ``max_rows``, about that many are drawn by a hash of their id.
    Without any label every text scores one half.
    """
    known = measures.join(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    count = known.count()
    if count > max_rows:
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
        known = known.filter(draw < max_rows / count)
    rows = known.select("measures", "quality").toPandas()
    if rows.empty:
        return fit(np.zeros((2, len(MEASURES))), np.array([0.0, 1.0]), rounds=0)
    return fit(np.stack(rows["measures"]).astype(float), rows["quality"].to_numpy(float))


def score_quality(measures: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``: the chance, from 0 to 1, that the text is a good one."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(np.stack(part).astype(float)) if len(part) else [], dtype=float)

    return measures.select("doc_id", score("measures").alias("score"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out of learning.

    A null or empty text is scored like any other, by its measures of zero.
    """
    measures = stored(measured(documents(spark, source_dir)))
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_quality(measures.filter(~held_out), labels)
    return score_quality(measures, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
