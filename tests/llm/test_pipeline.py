"""The whole document pipeline on rows that the test builds."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    lexicon = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(lexicon) for _ in range(n))

    base, item = prose(200), prose(40)
    near = base.split()
    near[100] = "changed"
    # Made-up documents: plain ones, an exact and a near copy, one that quotes the benchmark,
    # one in no known language, one without letters, one null, and one of several sequences.
    docs = [(n, prose(150)) for n in range(40)]
    docs += [(40, base), (41, base.upper()), (42, " ".join(near)), (43, f"{prose(30)} {item} {prose(30)}"),
             (44, "zzqzzq xxkxxk wjwwjw vvbvvb " * 9), (45, "12 34"), (46, None), (47, prose(9000))]
    rows = [(n, t, None if n == 44 else "xx", "made", len(t or "")) for n, t in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in packed.collect()}
    assert left - {40, 41, 42} == {*range(40), 47} and len(left & {40, 41, 42}) == 1
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.filter("n > 4096 OR n <> end").isEmpty() and packed.filter("doc_id = 47").count() > 1
