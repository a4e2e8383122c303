"""Commercial segment and sector enrichment of the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions import rules, sectors
from leadscope.functions.codes import parse_capital, normalize_code
from leadscope.params import Params


def segment_companies(df: DataFrame, p: Params) -> DataFrame:
    """Add ``segmento`` from status, normalised legal form, capital and size class."""
    return df.withColumn(
        "segmento",
        rules.segment(
            "situacao_cadastral", "natureza_juridica", "capital_social", "porte_empresa", p
        ),
    )


def segment_raw(df: DataFrame, p: Params) -> DataFrame:
    """Segment rows whose codes and capital are still raw text."""
    return df.withColumn(
        "segmento",
        rules.segment(
            F.col("situacao_cadastral"),
            normalize_code("natureza_juridica"),
            parse_capital("capital_social"),
            normalize_code("porte_empresa"),
            p,
        ),
    )


def enrich_with_sector(df: DataFrame, p: Params, cnae: str = "cnae_fiscal_principal") -> DataFrame:
    """Add ``secao_cnae`` (section letter) and ``setor_nome`` (sector of interest)."""
    return df.withColumn("secao_cnae", sectors.cnae_section(cnae)).withColumn(
        "setor_nome", sectors.interest_sector("secao_cnae", p.interest_sections)
    )


def filter_active(df: DataFrame) -> DataFrame:
    """Rows whose segment is not 'Inativa'."""
    return df.filter(~F.col("segmento").eqNullSafe(rules.INACTIVE))


def segment_counts(df: DataFrame) -> DataFrame:
    """One row: High Ticket and Low Ticket row counts (zeros on empty input)."""
    seg = F.col("segmento")
    return df.agg(
        F.count_if(seg == rules.HIGH_TICKET).alias("high_ticket"),
        F.count_if(seg == rules.LOW_TICKET).alias("low_ticket"),
    )


def segment_summary(df: DataFrame) -> DataFrame:
    """Active rows per municipality and segment (null names left out)."""
    return (
        filter_active(df)
        .filter(F.col("municipio_nome").isNotNull())
        .groupBy("municipio_nome", "segmento")
        .agg(F.count(F.lit(1)).alias("quantidade"))
    )
