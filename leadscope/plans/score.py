"""Scoring jobs: score, labels, qualification, leads and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.functions import codes, rules, sectors
from leadscope.operators import extract as extract_ops
from leadscope.operators import score as ops
from leadscope.operators import segment as seg_ops
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.plans import sqltext as q
from leadscope.plans.clean import CLEAN_CTES, _sites_with_companies
from leadscope.plans.pipeline import Pipeline
from leadscope.plans.stages import run_score_and_publish
from leadscope.session import output_root
from leadscope.sources.registry import Registry


def scored_sites(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every distinct active site of the registry scored from its own raw columns."""
    base = _sites_with_companies(spark, source_dir, "data_inicio_atividades", "cnae_fiscal")
    counts = extract_ops.partner_counts(Registry(spark, source_dir).partners)
    seg = seg_ops.segment_raw(extract_ops.join_partner_counts(base, counts), params)
    active = seg_ops.filter_active(seg)
    score = rules.propensity_score(
        "situacao_cadastral",
        codes.years_in_operation(codes.parse_opening_date("data_inicio_atividades"), params.as_of),
        sectors.cnae_section("cnae_fiscal"),
        "qtd_socios",
        "segmento",
        params,
    )
    return active.withColumn("score", score)


def propensity_score(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return scored_sites(spark, source_dir, params).select("cnpj", "score")


def score_label(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return scored_sites(spark, source_dir, params).select(
        "cnpj", "score", rules.score_label("score").alias("score_label")
    )


def score_ordinal(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    lab = rules.score_label("score")
    return scored_sites(spark, source_dir, params).select(
        "cnpj", lab.alias("score_label"), rules.score_ordinal(lab).alias("score_ordem")
    )


def score_band(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return scored_sites(spark, source_dir, params).select(
        "cnpj", "score", rules.score_band("score").alias("faixa_score")
    )


def filter_qualified(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.filter_qualified(Pipeline(spark, source_dir, params).scored, params).select(
        "cnpj_completo", "cnpj_basico", "municipio_nome", "segmento", "score"
    )


def best_row_per_company(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    qualified = ops.filter_qualified(Pipeline(spark, source_dir, params).scored, params)
    return ops.best_row_per_company(qualified).select(
        "cnpj_basico", "cnpj_completo", "score", "segmento"
    )


def lookup_ltv(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return Pipeline(spark, source_dir, params).leads.select("cnpj_basico", "segmento", "ltv_estimado")


def qualified_leads(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return Pipeline(spark, source_dir, params).leads


def leads_by_score(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.leads_by_score(Pipeline(spark, source_dir, params).leads)


def score_distribution_view(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return Pipeline(spark, source_dir, params).score_distribution


def label_distribution(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.label_distribution(Pipeline(spark, source_dir, params).scored)


def top_hot_leads(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.top_hot_leads(Pipeline(spark, source_dir, params).leads, params.top_hot_leads_k)


def score_and_publish(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Score the gold table once, publish the four marts (and CSV exports), return the leads."""
    out = output_root(spark, "score_and_publish")
    return run_score_and_publish(Pipeline(spark, source_dir, params), out)


# ----------------------------------------------------------------- reference SQL

_SCORE = q.score("situacao_cadastral", "anos_operacao", "secao_cnae", "qtd_socios", "segmento")

# Scored rows and leads, as CTEs after CLEAN_CTES.
SCORE_CTES = f"""{CLEAN_CTES},
scored_base AS (SELECT *, {_SCORE} AS score FROM segmented WHERE segmento <> 'Inativa'),
scored AS (
  SELECT *, {q.label('score')} AS score_label, {q.ordinal(q.label('score'))} AS score_ordem,
         {q.band('score')} AS faixa_score
  FROM scored_base
),
qualified AS (SELECT * FROM scored WHERE score >= {DEFAULT_PARAMS.qualification_cut}),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_basico
      ORDER BY score DESC, cnpj_completo, municipio, cnae_fiscal_principal) AS rn
    FROM qualified) WHERE rn = 1
),
leads AS (SELECT *, {q.ltv('segmento')} AS ltv_estimado FROM best)"""

QUALIFIED_LEADS_SQL = f"WITH {SCORE_CTES} SELECT * FROM leads"

FILTER_QUALIFIED_SQL = f"""WITH {SCORE_CTES}
SELECT cnpj_completo, cnpj_basico, municipio_nome, segmento, score FROM qualified"""

BEST_ROW_PER_COMPANY_SQL = f"WITH {SCORE_CTES} SELECT cnpj_basico, cnpj_completo, score, segmento FROM best"

LOOKUP_LTV_SQL = f"WITH {SCORE_CTES} SELECT cnpj_basico, segmento, ltv_estimado FROM leads"

LEADS_BY_SCORE_SQL = f"""WITH {SCORE_CTES}
SELECT cnpj_basico, score,
       CAST(row_number() OVER (ORDER BY score DESC, cnpj_basico) AS INTEGER) AS posicao FROM leads"""

SCORE_DISTRIBUTION_VIEW_SQL = f"""WITH {SCORE_CTES}
SELECT cnpj_basico, municipio_nome, segmento, score, score_label, score_ordem, faixa_score,
       setor_nome, porte_empresa, qtd_socios, capital_social, anos_operacao FROM scored"""

LABEL_DISTRIBUTION_SQL = f"""WITH {SCORE_CTES},
report(score_label, ordem, faixa, qualificado) AS (
  VALUES ('Hot Lead', 1, '81-100', true), ('Quente', 2, '61-80', true),
         ('Morno', 3, '31-60', false), ('Frio', 4, '0-30', false)
)
SELECT r.score_label, CAST(r.ordem AS INTEGER) AS ordem, r.faixa, r.qualificado,
       (SELECT count(*) FROM scored s WHERE s.score_label = r.score_label) AS quantidade
FROM report r"""

TOP_HOT_LEADS_SQL = f"""WITH {SCORE_CTES}
SELECT cnpj_basico, cnpj_completo, razao_social, municipio_nome, segmento, setor_nome, score,
       ltv_estimado, CAST(row_number() OVER (ORDER BY ltv_estimado DESC, score DESC, cnpj_basico) AS INTEGER) AS posicao
FROM leads WHERE score_label = 'Hot Lead'
QUALIFY posicao <= {DEFAULT_PARAMS.top_hot_leads_k}"""

SCORE_AND_PUBLISH_SQL = QUALIFIED_LEADS_SQL

_SITES_SCORED = f"""
WITH partner_count AS (
  SELECT cnpj_basico, count(*) AS qtd_socios FROM (SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico
),
sites AS (
  SELECT s.*, c.natureza_juridica AS nat, c.capital_social AS cap, c.porte_empresa AS size,
         coalesce(p.qtd_socios, 0) AS qtd_socios
  FROM (SELECT DISTINCT * FROM estabelecimento) s
  LEFT JOIN (SELECT DISTINCT * FROM empresas) c ON c.cnpj_basico = s.cnpj_basico
  LEFT JOIN partner_count p ON p.cnpj_basico = s.cnpj_basico
),
seg AS (
  SELECT *, {q.segment('situacao_cadastral', q.code('nat'), q.capital('cap'), q.code('size'))} AS segmento
  FROM sites
),
site_scores AS (
  SELECT cnpj, {q.score('situacao_cadastral', q.years(q.opening_date('data_inicio_atividades')), q.section('cnae_fiscal'), 'qtd_socios', 'segmento')} AS score
  FROM seg WHERE segmento <> 'Inativa'
)"""

PROPENSITY_SCORE_SQL = f"{_SITES_SCORED} SELECT cnpj, score FROM site_scores"
SCORE_LABEL_SQL = f"{_SITES_SCORED} SELECT cnpj, score, {q.label('score')} AS score_label FROM site_scores"
SCORE_ORDINAL_SQL = (
    f"{_SITES_SCORED} SELECT cnpj, {q.label('score')} AS score_label, "
    f"{q.ordinal(q.label('score'))} AS score_ordem FROM site_scores"
)
SCORE_BAND_SQL = f"{_SITES_SCORED} SELECT cnpj, score, {q.band('score')} AS faixa_score FROM site_scores"
