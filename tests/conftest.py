import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "estabelecimento", "empresas", "socios", "estabelecimento_anterior", "empresas_anterior",
    "socios_anterior", "movimentacao", "movimentacao_identificada", "municipios_dim",
    "faixas_esperadas", "cempre_setores",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("leadscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="leadscope-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="leadscope-test-")


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canon(value):
    if isinstance(value, float):
        return "nan" if value != value else round(value, 9)
    return value


def multiset(rows):
    from collections import Counter

    return Counter(tuple(canon(v) for v in r) for r in rows)
