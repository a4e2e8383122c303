"""Propensity scoring, qualification, the best row per company and lead values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope import schemas
from leadscope.functions import rules
from leadscope.operators.ordering import global_position
from leadscope.operators.segment import filter_active
from leadscope.params import Params


def score_rows(segmented: DataFrame, p: Params) -> DataFrame:
    """Active rows with score, score_label, score_ordem and faixa_score."""
    score = rules.propensity_score(
        "situacao_cadastral", "anos_operacao", "secao_cnae", "qtd_socios", "segmento", p
    )
    return (
        filter_active(segmented)
        .withColumn("score", score)
        .withColumn("score_label", rules.score_label("score"))
        .withColumn("score_ordem", rules.score_ordinal("score_label"))
        .withColumn("faixa_score", rules.score_band("score"))
    )


def filter_qualified(scored: DataFrame, p: Params) -> DataFrame:
    """Rows scoring at least the qualification cut."""
    return scored.filter(F.col("score") >= F.lit(p.qualification_cut))


def best_row_per_company(qualified: DataFrame) -> DataFrame:
    """Highest score per root; ties go to the lowest cnpj_completo.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most one row per root.
    """
    w = Window.partitionBy("cnpj_basico").orderBy(
        F.desc("score"), F.asc("cnpj_completo"), F.asc("municipio"), F.asc("cnae_fiscal_principal")
    )
    return (
        qualified.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_lifetime_value(df: DataFrame, p: Params) -> DataFrame:
    """Add ``ltv_estimado`` from the segment."""
    return df.withColumn("ltv_estimado", rules.lifetime_value("segmento", p))


def qualified_leads(scored: DataFrame, p: Params) -> DataFrame:
    """One best qualified row per root with its lifetime value (32 columns)."""
    leads = best_row_per_company(filter_qualified(scored, p))
    return with_lifetime_value(leads, p).select(*schemas.LEAD_COLUMNS)


def score_distribution_view(scored: DataFrame) -> DataFrame:
    """The twelve-column reporting projection of every scored row."""
    return scored.select(*schemas.SCORE_DISTRIBUTION_COLUMNS)


def _lead_order() -> list[Column]:
    return [F.desc("score"), F.asc("cnpj_basico")]


def in_lead_order(leads: DataFrame) -> DataFrame:
    """``leads`` sorted by score, highest first, then by root."""
    return leads.orderBy(*_lead_order())


def leads_by_score(leads: DataFrame) -> DataFrame:
    """Each lead's 1-based place by score descending, then root ascending."""
    return global_position(leads.select("cnpj_basico", "score"), _lead_order())


# Label order of the distribution report, hottest first:
# (label, order, score range, qualified).
LABEL_REPORT = (
    ("Hot Lead", 1, "81-100", True),
    ("Quente", 2, "61-80", True),
    ("Morno", 3, "31-60", False),
    ("Frio", 4, "0-30", False),
)


def label_distribution(scored: DataFrame) -> DataFrame:
    """Exactly four rows: scored rows per label (0 when none), hottest first.

    One aggregation pass yields one row of counts, which is unpivoted.
    """
    lab = F.col("score_label")
    counts = scored.agg(
        *[F.count_if(lab == F.lit(name)).alias(f"_n{order}") for name, order, _, _ in LABEL_REPORT]
    )
    parts = ", ".join(
        f"'{name}', {order}, '{band}', {str(q).lower()}, _n{order}"
        for name, order, band, q in LABEL_REPORT
    )
    return counts.selectExpr(
        f"stack({len(LABEL_REPORT)}, {parts}) as (score_label, ordem, faixa, qualificado, quantidade)"
    ).withColumn("ordem", F.col("ordem").cast("int"))


def top_hot_leads(leads: DataFrame, k: int) -> DataFrame:
    """The k hot leads with the highest lifetime value (top-k, then positions)."""
    order = [F.desc("ltv_estimado"), F.desc("score"), F.asc("cnpj_basico")]
    top = (
        leads.filter(F.col("score_label") == F.lit(rules.HOT_LEAD))
        .select(
            "cnpj_basico", "cnpj_completo", "razao_social", "municipio_nome", "segmento",
            "setor_nome", "score", "ltv_estimado",
        )
        .orderBy(*order)
        .limit(k)
    )
    return top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
