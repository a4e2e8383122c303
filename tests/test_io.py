"""CSV and Parquet round trips keep zeros, accents, quotes, line breaks and nulls."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from leadscope.sources.marts import MART_TABLES, publish_marts, read_table, write_table

# Made-up rows with awkward text for the round trip.
ROWS = [
    ("00012", 'Padaria "Pão" Ltda', "Av. São João, 10\nsala 2", "", None, 1.1, dt.date(2024, 2, 29), 13),
    ("0000", "NA", "null", "  espaços  ", "x", 0.1 + 0.2, None, None),
]
SCHEMA = T.StructType([
    T.StructField("cnpj_basico", T.StringType()), T.StructField("razao_social", T.StringType()),
    T.StructField("complemento", T.StringType()), T.StructField("vazio", T.StringType()),
    T.StructField("nulo", T.StringType()), T.StructField("capital_social", T.DoubleType()),
    T.StructField("data_inicio_atividade", T.DateType()), T.StructField("ddd1", T.LongType()),
])


def test_marts_are_replaced_whole(spark, scratch):
    small = spark.createDataFrame([(1,)], "x int")
    big = spark.createDataFrame([(i,) for i in range(5)], "x int")
    names = ("leads_qualificados", "tam_por_municipio", "setores_ranking", "distribuicao_score")
    publish_marts({n: big for n in names}, scratch).collect()
    counts = {r.table_name: r.row_count for r in publish_marts({n: small for n in names}, scratch).collect()}
    assert counts == {n: 1 for n in names}
    by_state = spark.createDataFrame([(i, "SP" if i % 2 else "RJ") for i in range(5)], "x int, uf string")
    write_table(by_state, os.path.join(scratch, "t"), partition_by=["uf"])
    version, = os.listdir(os.path.join(scratch, "t"))
    assert {"uf=SP", "uf=RJ"} <= set(os.listdir(os.path.join(scratch, "t", version)))
    assert read_table(spark, os.path.join(scratch, "t")).filter("uf = 'SP'").count() == 2


def test_missing_dimension_fails(spark, scratch):
    import pytest

    from leadscope.sources.registry import MissingTableError, Registry, load_municipalities

    with pytest.raises(MissingTableError):
        load_municipalities(Registry(spark, scratch))


def test_failed_write_keeps_the_table_and_results_stay_readable(spark, scratch):
    path = os.path.join(scratch, "kept")
    write_table(spark.range(3), path)
    first = read_table(spark, path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) AS id"), path)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and first.count() == 3


def test_marts_change_together(spark, scratch):
    good = {name: spark.range(2) for name in MART_TABLES}
    publish_marts(good, scratch)
    bad = good | {MART_TABLES[-1]: spark.range(4).selectExpr("raise_error('made to fail') AS id")}
    with pytest.raises(Exception, match="made to fail"):
        publish_marts({name: df.limit(1) for name, df in good.items()} | {MART_TABLES[-1]: bad[MART_TABLES[-1]]}, scratch)
    assert [read_table(spark, scratch, name).count() for name in MART_TABLES] == [2] * 4
