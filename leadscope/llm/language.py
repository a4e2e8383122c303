"""Language identification with n-gram filters that hold a bit for each language.

One Bloom filter per language, stored bit-sliced: slot ``i`` of the table is a row
of bits whose bit ``l`` is slot ``i`` of language ``l``'s filter. Looking up an
n-gram's slots and intersecting them gives all languages that contain it. A
text's hits are counted per language, what that language's filter would hit by
chance is taken off, and the language with the largest share is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.shingles import mix64, text_chunks
from leadscope.llm.tables import documents, fold, without

GRAM = 5
SLOT_BITS = 21
HASHES = 3
UNKNOWN = "und"
#: Documents a language's filter is learnt from, at most about this many.
SAMPLE_PER_LANGUAGE = 1500
#: An n-gram is kept for a language if this many of its sampled documents hold it, or its only one.
MIN_DOCUMENTS = 2
#: ... and if they are at least this part of the documents that hold it in any one language,
#: so that passages quoted from another language teach nothing.
MIN_PART = 0.05
FOLDS, HELD_OUT = 4, 2
#: Texts of which a smaller share of n-grams is known are in no learnt language.
LEAST_KNOWN = 0.2

_U = np.uint64
_SPACE = 32
# Letters A-Z in lower case, a-z and all bytes of non-ASCII characters stay; the rest is space.
_FOLDED = np.full(256, _SPACE, dtype=np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of letters in each row, and the row of each n-gram."""
    letters = _FOLDED[data]
    packed = np.zeros(max(len(letters) - GRAM + 1, 0), _U)
    for k in range(GRAM):
        packed = (packed << _U(8)) | letters[k : k + len(packed)]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(packed)]
    end = offsets[1:][row]
    inside = np.arange(len(packed)) + GRAM <= end
    inside &= (letters[: len(packed)] != _SPACE) | (letters[1 : len(packed) + 1] != _SPACE)
    return mix64(packed[inside]), row[inside]


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    width = _U(64 // HASHES)
    mask = _U((1 << SLOT_BITS) - 1)
    return [((hashes >> (width * _U(k))) & mask).astype(np.int64) for k in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """``table[l // 64, slot]`` has bit ``l % 64`` set where language ``l``'s filter has that slot set.

    ``usual`` is the language that most documents have, for texts that tell nothing.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    chance: np.ndarray
    usual: str

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], usual: str = UNKNOWN) -> LanguageFilters:
        languages = tuple(sorted(grams))
        table = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), _U)
        fill = []
        for n, language in enumerate(languages):
            part, one = table[n // 64], _U(1 << n % 64)
            for slots in _slots(grams[language]):
                part[slots] |= one
            fill.append(np.count_nonzero(part & one) / len(part))
        return cls(languages, table, np.array(fill) ** HASHES, usual)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows x languages: share of each row's n-grams in the language, chance hits taken off.

        Also how many n-grams each row has.
        """
        hashes, row = gram_hashes(data, offsets)
        first, second, *rest = _slots(hashes)
        rows = len(offsets) - 1
        total = np.bincount(row, minlength=rows)
        counts = []
        for part in self.table:
            held = part[first] & part[second]
            for slots in rest:
                held &= part[slots]
            counts += [
                np.bincount(row[(held >> _U(bit)) & _U(1) == 1], minlength=rows)
                for bit in range(min(64, len(self.languages) - len(counts)))
            ]
        found = np.stack(counts, axis=1)
        part = found / np.maximum(total, 1)[:, None]
        return np.clip((part - self.chance) / (1 - self.chance), 0, 1), total


def learn_filters(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageFilters:
    """Filters from ``text`` and ``lang`` of ``docs``; rows without either are left out.

    About ``per_language`` documents of each language are drawn by a hash of their id.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageFilters.build({})
    chance = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))]
    )
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = known.filter(draw < chance[F.col("lang")])
    drawn = sample.groupBy("lang").agg(F.least(F.count(F.lit(1)), F.lit(MIN_DOCUMENTS)).alias("enough"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for start, data, offsets in text_chunks(batch["text"]):
                hashes, row = gram_hashes(data, offsets)
                _, once = np.unique(hashes ^ mix64(row.astype(_U)), return_index=True)
                spoken = langs[start + row[once]]
                for lang in set(spoken):
                    grams, n = np.unique(hashes[once[spoken == lang]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()),
                         pa.array(grams.view(np.int64)), pa.array(n, pa.int64())],
                        names=["lang", "gram", "n"],
                    )

    grams = (
        sample.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("most", F.max("n").over(Window.partitionBy("gram")))
        .join(drawn, "lang")
        .filter((F.col("n") >= F.col("enough")) & (F.col("n") >= MIN_PART * F.col("most")))
        .select("lang", "gram").toArrow()
    )
    lang = pa.concat_arrays(grams["lang"].chunks or [pa.array([], pa.string())]).dictionary_encode()
    codes = lang.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    gram = grams["gram"].to_numpy().view(_U)[order]
    parts = np.split(gram, np.searchsorted(codes[order], np.arange(1, len(lang.dictionary))))
    learnt = dict(zip(lang.dictionary.to_pylist(), parts))
    usual = min(counts, key=lambda name: (-counts[name], name))
    return LanguageFilters.build({name: learnt.get(name, gram[:0]) for name in counts}, usual)


def has_letter(text: str | None) -> bool:
    """Whether any character of ``text`` is a letter."""
    return text is not None and any(map(str.isalpha, text))


def _predicted(texts: pa.Array, model: LanguageFilters) -> tuple[list[str], list[float], list[int]]:
    """Language, score and number of n-grams of each text of a column; -1 n-grams without a letter."""
    names, scores, sizes = [], [], []
    for start, data, offsets in text_chunks(texts):
        rows = range(start, start + len(offsets) - 1)
        share, total = model.shares(data, offsets) if model.languages else (None, None)
        for row in rows:
            known = share is not None and has_letter(texts[row].as_py())
            sizes.append(int(total[row - start]) if known else -1)
            told = known and sizes[-1] > 0
            best = int(share[row - start].argmax()) if told else -1
            names.append(model.languages[best] if told else model.usual if known else UNKNOWN)
            scores.append(float(share[row - start, best]) if told else 0.0)
    return names, scores, sizes


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, from 0 to 1, of every document.

    The score is the share of the text's n-grams that the language knows. A null
    text, or one without a letter, is ``und`` with score 0; so is every text if nothing
    was learnt. A text with letters but too short for an n-gram gets the language that
    most documents have, with score 0. Equal shares go to the first language by name.
    Repeated rows each have a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, _ = _predicted(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, least: float = LEAST_KNOWN
) -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the learnt languages.

    Texts with letters but so few n-grams that a single one would decide stay, and so do
    rows without an id. Repeated rows share their fate; all columns stay as they were.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, sizes = _predicted(batch["text"], shared.value)
            gone = [score < least and not 0 <= size * least < 1 for score, size in zip(scores, sizes)]
            yield batch.select(["doc_id"]).filter(pa.array(gone, pa.bool_()))

    return without(docs, docs.select("doc_id", "text").mapInArrow(run, "doc_id long"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of learning."""
    docs = documents(spark, source_dir)
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    found = identify_languages(docs, learn_filters(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
