"""Market sizing and census rankings.

Every aggregation here is planned as a partial (map-side) plus a final
aggregate, so a municipality holding a large share of rows costs one partial
row per task. Rankings, shares and totals run over the aggregated rows only
(bounded by municipalities x sectors or segments), never over company rows.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope import taxonomy
from leadscope.functions import codes, rules, sectors
from leadscope.operators.ordering import small_position
from leadscope.params import Params


def sector_census(extract: DataFrame, p: Params) -> DataFrame:
    """Rows per municipality and census sector of the uncleaned extract, with the year."""
    return (
        extract.filter(F.col("municipio_nome").isNotNull())
        .groupBy("municipio_nome", sectors.census_sector("cnae_fiscal_principal").alias("secao_nome"))
        .agg(F.count(F.lit(1)).alias("n_empresas"))
        .withColumn("ano_referencia", F.lit(p.census_year))
    )


def sector_totals(census: DataFrame) -> DataFrame:
    """Region-wide company count per census sector."""
    return census.groupBy("secao_nome").agg(F.sum("n_empresas").cast("long").alias("n_empresas"))


def sector_position(totals: DataFrame) -> DataFrame:
    """1-based place by count descending, then name."""
    return small_position(totals, [F.desc("n_empresas"), F.asc("secao_nome")])


def sector_share(totals: DataFrame) -> DataFrame:
    """Percentage of all companies and size relative to the largest sector."""
    everything = Window.partitionBy()
    n = F.col("n_empresas").cast("double")
    return totals.withColumn(
        "pct", F.try_divide(n * 100.0, F.sum(n).over(everything))
    ).withColumn("rel", F.try_divide(n, F.max(n).over(everything)))


def top_sectors(totals: DataFrame, k: int) -> DataFrame:
    """The k largest sectors with position, share and relative size (taken before the cut)."""
    ranked = sector_share(sector_position(totals))
    return ranked.filter(F.col("posicao") <= k).select(
        "secao_nome", "n_empresas", "posicao", "pct", "rel"
    )


def _sector_order() -> list[Column]:
    return [F.desc("n_empresas"), F.asc("municipio_nome"), F.asc("secao_nome")]


def sector_ranking(census: DataFrame) -> DataFrame:
    """Municipality x sector census rows with their place across all municipalities."""
    return small_position(
        census.select("municipio_nome", "secao_nome", "n_empresas", "ano_referencia"), _sector_order()
    )


def in_sector_order(census: DataFrame) -> DataFrame:
    """Municipality x sector census rows, largest first."""
    return census.orderBy(*_sector_order())


def round_half_even(x, digits: int):
    """pandas-style rounding: scale, round half to even, unscale."""
    scale = 10.0 ** digits
    return F.rint(x * scale) / scale


def tam_by(scored: DataFrame, keys: list[str], p: Params) -> DataFrame:
    """Addressable market per ``keys`` (which include ``segmento``)."""
    value = rules.lifetime_value("segmento", p)
    agg = (
        scored.filter(reduce(operator.and_, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("quantidade"),
            F.avg("score").alias("_mean"),
            F.count_if(F.col("score_label") == F.lit(rules.HOT_LEAD)).alias("hot_leads"),
        )
    )
    return agg.select(
        *keys,
        "quantidade",
        round_half_even(F.col("_mean"), 1).alias("score_medio"),
        "hot_leads",
        (F.col("quantidade") * value).alias("ltv_total_estimado"),
        (F.col("hot_leads") * value).alias("ltv_hot_leads_estimado"),
    )


def tam_by_municipality(scored: DataFrame, p: Params) -> DataFrame:
    """Companies, mean score, hot leads and lifetime values per municipality and segment."""
    return tam_by(scored, ["municipio_nome", "segmento"], p)


def executive_totals(tam: DataFrame) -> DataFrame:
    """Exactly two rows (High, Low Ticket) of region totals; an absent segment gives zeros."""
    seg = F.col("segmento")
    measures = (
        ("empresas", "quantidade"),
        ("ltv_total", "ltv_total_estimado"),
        ("hot_leads", "hot_leads"),
        ("ltv_hot_leads", "ltv_hot_leads_estimado"),
    )
    aggs = []
    for i, name in enumerate((rules.HIGH_TICKET, rules.LOW_TICKET)):
        for out, src in measures:
            aggs.append(
                F.coalesce(F.sum(F.when(seg == F.lit(name), F.col(src))), F.lit(0))
                .cast("long")
                .alias(f"{out}_{i}")
            )
    row = tam.agg(*aggs)
    parts = ", ".join(
        f"'{name}', " + ", ".join(f"{out}_{i}" for out, _ in measures)
        for i, name in enumerate((rules.HIGH_TICKET, rules.LOW_TICKET))
    )
    cols = ", ".join(["segmento"] + [out for out, _ in measures])
    return row.selectExpr(f"stack(2, {parts}) as ({cols})")


def _with_group_total(tam: DataFrame) -> DataFrame:
    total = F.sum("quantidade").over(Window.partitionBy("municipio_nome")).cast("long")
    return tam.withColumn("total_municipio", total)


def _group_order() -> list[Column]:
    return [F.desc("total_municipio"), F.asc("municipio_nome"), F.asc("segmento")]


def order_by_group_total(tam: DataFrame) -> DataFrame:
    """Market rows with their municipality total and place (total desc, name, segment)."""
    return small_position(_with_group_total(tam), _group_order())


def in_group_order(tam: DataFrame) -> DataFrame:
    """Market rows, municipalities with the most companies first."""
    return _with_group_total(tam).orderBy(*_group_order()).drop("total_municipio")


def ltv_by_sector(scored: DataFrame, p: Params) -> DataFrame:
    """Scored rows and the sum of their segment values per sector of interest."""
    return scored.groupBy("setor_nome").agg(
        F.count(F.lit(1)).alias("empresas"),
        F.sum(rules.lifetime_value("segmento", p)).cast("long").alias("ltv_total"),
    )


def openings_by_year(segmented: DataFrame) -> DataFrame:
    """Openings per calendar year and growth on the previous calendar year.

    Growth is null when the previous year has no row (first year or a gap).
    """
    per_year = (
        segmented.filter(F.col("data_inicio_atividade").isNotNull())
        .groupBy(F.year("data_inicio_atividade").alias("ano"))
        .agg(F.count(F.lit(1)).alias("aberturas"))
    )
    w = Window.orderBy("ano")
    prev_year, prev_n = F.lag("ano").over(w), F.lag("aberturas").over(w)
    growth = F.when(
        prev_year == F.col("ano") - 1,
        F.try_divide((F.col("aberturas") - prev_n) * 100.0, prev_n.cast("double")),
    )
    return per_year.withColumn("crescimento_pct", growth).withColumn("ano", F.col("ano").cast("int"))


def companies_by_size(segmented: DataFrame) -> DataFrame:
    """Rows per municipality and normalised size class ('' when unknown)."""
    return (
        segmented.filter(F.col("municipio_nome").isNotNull())
        .groupBy("municipio_nome", "porte_empresa")
        .agg(F.count(F.lit(1)).alias("quantidade"))
    )


def hot_leads_by_state(scored: DataFrame, p: Params) -> DataFrame:
    """Scored rows, hot leads and the hot leads' value per state and sector of interest."""
    hot = F.col("score_label") == F.lit(rules.HOT_LEAD)
    value = F.when(hot, rules.lifetime_value("segmento", p)).otherwise(0)
    return (
        scored.filter(F.col("setor_nome") != taxonomy.OTHER)
        .groupBy("uf", "setor_nome")
        .agg(
            F.count(F.lit(1)).alias("empresas"), F.count_if(hot).alias("hot_leads"),
            F.sum(value).alias("ltv_hot_leads"),
        )
    )


def company_survival_by_year(sites: DataFrame, p: Params) -> DataFrame:
    """Openings per year and section, and the percentage still open after so many years.

    All head offices count, whatever their status. Companies closed on an unknown day or
    before they opened count as openings only. A percentage is null until the youngest
    company of its year is old enough to be judged.
    """
    opened = codes.parse_opening_date("data_inicio_atividades")
    closed = codes.strip_blanks("situacao_cadastral").eqNullSafe(p.closed_status)
    rows = (
        sites.filter(F.col("matriz_filial") == p.head_office_flag)
        .select("cnpj", "cnae_fiscal", "situacao_cadastral", "data_inicio_atividades", "data_situacao_cadastral")
        .distinct()
        .select(
            F.year(opened).alias("ano"),
            sectors.cnae_section("cnae_fiscal").alias("secao_cnae"),
            opened.alias("_opened"),
            closed.alias("_closed"),
            F.datediff(codes.parse_opening_date("data_situacao_cadastral"), opened).alias("_days"),
        )
        .filter(F.col("_opened") <= F.lit(p.as_of))
    )
    judged = ~F.col("_closed") | (F.col("_days") >= 0)
    totals = rows.groupBy("ano", "secao_cnae").agg(
        F.count(F.lit(1)).alias("aberturas"),
        F.count_if(judged).alias("_judged"),
        *(
            F.count_if(judged & (~F.col("_closed") | (F.col("_days") > 365 * n))).alias(f"_open_{n}")
            for n in p.survival_years
        ),
    )
    age = F.datediff(F.lit(p.as_of), F.make_date("ano", F.lit(12), F.lit(31)))
    return totals.select(
        "ano", "secao_cnae", "aberturas",
        *(
            F.when(age >= 365 * n, F.try_divide(F.col(f"_open_{n}") * 100.0, F.col("_judged").cast("double")))
            .alias(f"sobrevivencia_{n}")
            for n in p.survival_years
        ),
    )
