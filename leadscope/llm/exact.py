"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

A text can only equal another one of the same length and the same beginning.
Each step therefore looks further into the text, and only for rows that still
share their key with another row. What a step hands to the next is the set of
key slots that hold two rows or more: at most ``slots`` integers however many
documents there are, so it is broadcast and the texts themselves never move.
Different keys that meet in one slot only cost a hash that was not needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.tables import documents, stored, without

PREFIX_CHARS = 64
SLOTS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def _shared_slots(slots: DataFrame) -> DataFrame:
    """Slots that hold two rows or more."""
    return slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("slot")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    all_digests: bool = False,
    slots: int = SLOTS,
) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when identical after lower-casing A-Z; a null text is an
    empty one. The largest id of a group stays. ``digest`` (SHA-256) is null for
    texts that length or prefix proved unique, unless ``all_digests`` asks for
    those as well. Rows that repeat an id count in ``group_size`` and share their
    fate. An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text)
    prefix = lower_ascii(F.substring(text, 1, PREFIX_CHARS))
    by_length = F.pmod(F.xxhash64(length), F.lit(slots)).alias("slot")
    by_prefix = F.pmod(F.xxhash64(length, prefix), F.lit(slots)).alias("slot")

    same_length = F.broadcast(_shared_slots(docs.select(by_length)))
    begins = docs.select(by_length, by_prefix.alias("next")).join(same_length, "slot", "left_semi")
    same_prefix = _shared_slots(begins.select(F.col("next").alias("slot")))

    digest = F.unhex(F.sha2(lower_ascii(F.col("content")).cast("binary"), 256))
    alike = F.col("alike").isNotNull()
    rows = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("content"), by_prefix)
        .join(F.broadcast(same_prefix.withColumn("alike", F.lit(True))), "slot", "left")
        .select(
            "id",
            alike.alias("alike"),
            (digest if all_digests else F.when(alike, digest)).alias("digest"),
        )
    )
    groups = stored(
        rows.filter("alike").groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    keep = F.coalesce("keep_id", "id")
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document left of each group of equal texts."""
    groups = exact_duplicates(docs, id_col, text_col)
    return without(docs, groups.filter(~F.col("kept")), id_col)


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the digest of its text."""
    groups = exact_duplicates(documents(spark, source_dir), all_digests=True)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
