"""The registry snapshot: declared-schema readers for every input table."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope import schemas


#: Ending of the tables of the snapshot before.
PREVIOUS = "_anterior"


class MissingTableError(FileNotFoundError):
    """A required input table does not exist."""


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; a missing table raises at once."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"input table not found: {path}") from exc
        raise


class Registry:
    """Lazy handles on the tables of one snapshot folder (``<dir>/<table>.parquet``).

    ``age`` is the ending that sites, companies and partners of another snapshot have in
    the same folder, such as ``PREVIOUS``; columns that snapshot lacks are null.
    """

    def __init__(self, spark: SparkSession, source_dir: str, age: str = ""):
        self.spark = spark
        self.age = age
        self.source_dir = source_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{table}.parquet"

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    @cached_property
    def sites(self) -> DataFrame:
        return self._read(f"estabelecimento{self.age}", schemas.SITES)

    @cached_property
    def companies(self) -> DataFrame:
        return self._read(f"empresas{self.age}", schemas.COMPANIES)

    @cached_property
    def partners(self) -> DataFrame:
        return self._read(f"socios{self.age}", schemas.PARTNERS)

    @cached_property
    def municipalities(self) -> DataFrame:
        return self._read("municipios_dim", schemas.MUNICIPALITIES)

    @cached_property
    def expected_ranges(self) -> DataFrame:
        return self._read("faixas_esperadas", schemas.EXPECTED_RANGES)

    @cached_property
    def sector_census(self) -> DataFrame:
        return self._read("cempre_setores", schemas.SECTOR_CENSUS_RAW)

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movimentacao", schemas.MOVEMENTS)

    @cached_property
    def identified_movements(self) -> DataFrame:
        return self._read("movimentacao_identificada", schemas.IDENTIFIED_MOVEMENTS)


def scan_sites(sites: DataFrame) -> DataFrame:
    """The 17 site columns the extract reads, under the extract's names."""
    cols = [F.col(src).alias(dst) for src, dst in schemas.EXTRACT_SITE_COLUMNS]
    return sites.select(*cols, F.col("matriz_filial"))


def scan_companies(companies: DataFrame) -> DataFrame:
    """Company root and the five attributes the extract carries."""
    return companies.select("cnpj_basico", *schemas.COMPANY_ATTRIBUTES)


def scan_partners(partners: DataFrame) -> DataFrame:
    """One row per partner row, with the company root only."""
    return partners.select("cnpj_basico")


def load_municipalities(reg: Registry) -> DataFrame:
    """Target geography, every column text, values unchanged; fails when absent."""
    return reg.municipalities.select(*schemas.MUNICIPALITIES.fieldNames())
