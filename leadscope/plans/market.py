"""Market-size and census jobs, and the national market without a regional filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.functions.codes import normalize_municipality_code
from leadscope.operators import market as ops
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.plans import sqltext as q
from leadscope.plans.extract import EXTRACT_CTES
from leadscope.plans.pipeline import Pipeline
from leadscope.plans.score import SCORE_CTES
from leadscope.plans.clean import CLEAN_CTES
from leadscope.plans.stages import CENSUS, RELEVANT_SECTORS
from leadscope.session import output_root
from leadscope.sources.marts import read_table, write_table
from leadscope.sources.registry import Registry
from leadscope.operators import clean as clean_ops

NATIONAL_SEGMENTED = "empresas_segmentadas_nacional"


def sector_census(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the census table (and its cleaned copy) and return the census."""
    out = output_root(spark, "sector_census")
    census = Pipeline(spark, source_dir, params).census
    write_table(census, f"{out}/{CENSUS}")
    written = read_table(spark, f"{out}/{CENSUS}")
    write_table(clean_ops.clean_sector_table(written), f"{out}/{RELEVANT_SECTORS}")
    return written


def sector_totals(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.sector_totals(Pipeline(spark, source_dir, params).census)


def sector_position(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.sector_position(sector_totals(spark, source_dir, params))


def sector_share(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.sector_share(sector_totals(spark, source_dir, params))


def top_sectors(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.top_sectors(sector_totals(spark, source_dir, params), params.top_sectors_k)


def sector_ranking(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return Pipeline(spark, source_dir, params).sector_ranking


def tam_by_municipality(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return Pipeline(spark, source_dir, params).tam


def executive_totals(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.executive_totals(Pipeline(spark, source_dir, params).tam)


def order_by_group_total(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.order_by_group_total(Pipeline(spark, source_dir, params).tam)


def ltv_by_sector(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.ltv_by_sector(Pipeline(spark, source_dir, params).scored, params)


def openings_by_year(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.openings_by_year(Pipeline(spark, source_dir, params).segmented)


def companies_by_size(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.companies_by_size(Pipeline(spark, source_dir, params).segmented)


def national_tam_by_state(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Market per state, normalised municipality code and segment for the whole country.

    The national gold table is written partitioned by state, so state-level
    reads prune to their own folders; the market is computed from it.
    """
    out = output_root(spark, "national_tam_by_state")
    pipe = Pipeline(spark, source_dir, params, regional=False)
    path = f"{out}/{NATIONAL_SEGMENTED}"
    write_table(pipe.segmented, path, partition_by=["uf"])
    gold = read_table(spark, path)
    scored = Pipeline(spark, source_dir, params, segmented_table=gold).scored
    coded = scored.withColumn("municipio", normalize_municipality_code("municipio"))
    return ops.tam_by(coded, ["uf", "municipio", "segmento"], params)


def hot_leads_by_state(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Hot leads and their value per state and sector of interest, for the whole country."""
    return ops.hot_leads_by_state(Pipeline(spark, source_dir, params, regional=False).scored, params)


def company_survival_by_year(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Openings per year and section over the whole registry, and the share that survived."""
    return ops.company_survival_by_year(Registry(spark, source_dir).sites, params)


# ----------------------------------------------------------------- reference SQL

_TAM_SELECT = f"""
  count(*) AS quantidade,
  round_even(avg(score) * 10, 0) / 10 AS score_medio,
  count(*) FILTER (WHERE score_label = 'Hot Lead') AS hot_leads,
  count(*) * {q.ltv('segmento')} AS ltv_total_estimado,
  count(*) FILTER (WHERE score_label = 'Hot Lead') * {q.ltv('segmento')} AS ltv_hot_leads_estimado"""

CENSUS_CTES = f"""{EXTRACT_CTES},
census AS (
  SELECT municipio_nome, {q.census_name('cnae_fiscal_principal')} AS secao_nome,
         count(*) AS n_empresas, '{DEFAULT_PARAMS.census_year}' AS ano_referencia
  FROM extract WHERE municipio_nome IS NOT NULL GROUP BY 1, 2
),
totals AS (SELECT secao_nome, CAST(sum(n_empresas) AS BIGINT) AS n_empresas FROM census GROUP BY 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY n_empresas DESC, secao_nome) AS INTEGER) AS posicao,
         100.0 * n_empresas / sum(n_empresas) OVER () AS pct,
         1.0 * n_empresas / max(n_empresas) OVER () AS rel
  FROM totals
)"""

SECTOR_CENSUS_SQL = f"WITH {CENSUS_CTES} SELECT * FROM census"
SECTOR_TOTALS_SQL = f"WITH {CENSUS_CTES} SELECT * FROM totals"
SECTOR_POSITION_SQL = f"WITH {CENSUS_CTES} SELECT secao_nome, n_empresas, posicao FROM ranked"
SECTOR_SHARE_SQL = f"WITH {CENSUS_CTES} SELECT secao_nome, n_empresas, pct, rel FROM ranked"
TOP_SECTORS_SQL = f"""WITH {CENSUS_CTES}
SELECT secao_nome, n_empresas, posicao, pct, rel FROM ranked WHERE posicao <= {DEFAULT_PARAMS.top_sectors_k}"""
SECTOR_RANKING_SQL = f"""WITH {CENSUS_CTES}
SELECT municipio_nome, secao_nome, n_empresas, ano_referencia,
       CAST(row_number() OVER (ORDER BY n_empresas DESC, municipio_nome, secao_nome) AS INTEGER) AS posicao
FROM census WHERE secao_nome IS DISTINCT FROM 'Total'"""

TAM_CTES = f"""{SCORE_CTES},
tam AS (
  SELECT municipio_nome, segmento, {_TAM_SELECT}
  FROM scored WHERE municipio_nome IS NOT NULL AND segmento IS NOT NULL GROUP BY 1, 2
)"""

TAM_BY_MUNICIPALITY_SQL = f"WITH {TAM_CTES} SELECT * FROM tam"

EXECUTIVE_TOTALS_SQL = f"""WITH {TAM_CTES},
segs(segmento) AS (VALUES ('High Ticket'), ('Low Ticket'))
SELECT s.segmento,
       CAST(coalesce(sum(t.quantidade), 0) AS BIGINT) AS empresas,
       CAST(coalesce(sum(t.ltv_total_estimado), 0) AS BIGINT) AS ltv_total,
       CAST(coalesce(sum(t.hot_leads), 0) AS BIGINT) AS hot_leads,
       CAST(coalesce(sum(t.ltv_hot_leads_estimado), 0) AS BIGINT) AS ltv_hot_leads
FROM segs s LEFT JOIN tam t ON t.segmento = s.segmento GROUP BY s.segmento"""

ORDER_BY_GROUP_TOTAL_SQL = f"""WITH {TAM_CTES},
totaled AS (SELECT *, CAST(sum(quantidade) OVER (PARTITION BY municipio_nome) AS BIGINT) AS total_municipio FROM tam)
SELECT *, CAST(row_number() OVER (ORDER BY total_municipio DESC, municipio_nome, segmento) AS INTEGER) AS posicao
FROM totaled"""

LTV_BY_SECTOR_SQL = f"""WITH {SCORE_CTES}
SELECT setor_nome, count(*) AS empresas, CAST(sum({q.ltv('segmento')}) AS BIGINT) AS ltv_total
FROM scored GROUP BY setor_nome"""

OPENINGS_BY_YEAR_SQL = f"""WITH {CLEAN_CTES},
per_year AS (
  SELECT CAST(year(data_inicio_atividade) AS INTEGER) AS ano, count(*) AS aberturas
  FROM segmented WHERE data_inicio_atividade IS NOT NULL GROUP BY 1
)
SELECT a.ano, a.aberturas, 100.0 * (a.aberturas - b.aberturas) / b.aberturas AS crescimento_pct
FROM per_year a LEFT JOIN per_year b ON b.ano = a.ano - 1"""

COMPANIES_BY_SIZE_SQL = f"""WITH {CLEAN_CTES}
SELECT municipio_nome, porte_empresa, count(*) AS quantidade FROM segmented
WHERE municipio_nome IS NOT NULL GROUP BY 1, 2"""

_NATIONAL_EXTRACT = EXTRACT_CTES.replace(
    f"AND {q.norm_code('s.municipio')} IN (SELECT code FROM codes)", ""
).replace(f"JOIN codes d ON {q.norm_code('s.municipio')} = d.code", "").replace(
    "d.municipio_nome", "CAST(NULL AS VARCHAR) AS municipio_nome"
)
_NATIONAL_SCORED = SCORE_CTES.replace(EXTRACT_CTES, _NATIONAL_EXTRACT)

NATIONAL_TAM_BY_STATE_SQL = f"""WITH {_NATIONAL_SCORED}
SELECT uf, {q.norm_code('municipio')} AS municipio, segmento, {_TAM_SELECT}
FROM scored WHERE uf IS NOT NULL AND segmento IS NOT NULL GROUP BY 1, 2, 3"""

HOT_LEADS_BY_STATE_SQL = f"""WITH {_NATIONAL_SCORED}
SELECT uf, setor_nome, count(*) AS empresas, count(*) FILTER (WHERE score_label = 'Hot Lead') AS hot_leads,
       CAST(coalesce(sum({q.ltv('segmento')}) FILTER (WHERE score_label = 'Hot Lead'), 0) AS BIGINT) AS ltv_hot_leads
FROM scored WHERE setor_nome <> 'Outros' GROUP BY 1, 2"""


def _survival(years: int) -> str:
    return f"""CASE WHEN DATE '{DEFAULT_PARAMS.as_of}' - make_date(ano, 12, 31) >= {365 * years} THEN
         100.0 * count(*) FILTER (WHERE judged AND (NOT closed OR days > {365 * years}))
         / nullif(count(*) FILTER (WHERE judged), 0) END AS sobrevivencia_{years}"""


COMPANY_SURVIVAL_BY_YEAR_SQL = f"""
WITH offices AS (
  SELECT cnae_fiscal, coalesce({q.strip('situacao_cadastral')} = '08', false) AS closed,
         {q.opening_date('data_inicio_atividades')} AS opened, {q.opening_date('data_situacao_cadastral')} AS ended
  FROM (SELECT DISTINCT * FROM estabelecimento) WHERE matriz_filial = '1'
),
aged AS (
  SELECT CAST(year(opened) AS INTEGER) AS ano, {q.section('cnae_fiscal')} AS secao_cnae, closed, ended - opened AS days,
         NOT closed OR coalesce(ended >= opened, false) AS judged
  FROM offices WHERE opened <= DATE '{DEFAULT_PARAMS.as_of}'
)
SELECT ano, secao_cnae, count(*) AS aberturas, {_survival(1)}, {_survival(3)}, {_survival(5)}
FROM aged GROUP BY ano, secao_cnae"""
