"""Extraction jobs: the registry scan, the regional filter, joins and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope import schemas
from leadscope.operators import extract as ops
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.plans import sqltext as q
from leadscope.plans.pipeline import Pipeline
from leadscope.session import output_root
from leadscope.sources import registry as src
from leadscope.sources.marts import publish, read_table, write_table

EXTRACT_TABLE = "empresas_raw"
SELECTED_COMPANIES, SELECTED_PARTNERS = "empresas", "socios"


def registry_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site rows with the extract's column names."""
    return scan_registry(spark, source_dir)[0]


def scan_registry(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The columns that an extract needs of the sites, companies and partners, as text."""
    r = src.Registry(spark, source_dir)
    return src.scan_sites(r.sites), src.scan_companies(r.companies), src.scan_partners(r.partners)


def municipality_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target geography as text; raises when the table is missing."""
    return src.load_municipalities(src.Registry(spark, source_dir))


def filter_region_head_offices(
    spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    r = src.Registry(spark, source_dir)
    return ops.filter_region_head_offices(r.sites, r.municipalities, params)


def exclude_legal_forms(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.exclude_legal_forms(src.Registry(spark, source_dir).companies, params)


def exclude_legal_forms_keep_null(
    spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    return ops.exclude_legal_forms_keep_null(src.Registry(spark, source_dir).companies, params)


def distinct_roots(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.distinct_roots(filter_region_head_offices(spark, source_dir, params))


def selected_companies_and_partners(
    spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS
) -> tuple[DataFrame, DataFrame]:
    """Companies (one row per root) and distinct partner rows of the selected roots."""
    r = src.Registry(spark, source_dir)
    roots = distinct_roots(spark, source_dir, params)
    companies = ops.semi_join_selected_roots(r.companies, roots).distinct()
    partners = ops.semi_join_selected_roots(r.partners, roots).distinct()
    return companies, partners


def semi_join_selected_roots(
    spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Write the selected roots' companies and partners together; return the companies."""
    companies, partners = selected_companies_and_partners(spark, source_dir, params)
    out = output_root(spark, "semi_join_selected_roots")
    publish({SELECTED_COMPANIES: companies, SELECTED_PARTNERS: partners}, out)
    return read_table(spark, out, SELECTED_COMPANIES)


def join_sites_companies(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    r = src.Registry(spark, source_dir)
    sites = ops.filter_region_head_offices(r.sites, r.municipalities, params)
    return ops.join_sites_companies(sites, ops.exclude_legal_forms(r.companies, params))


def partner_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.partner_counts(src.Registry(spark, source_dir).partners)


def join_partner_counts(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    r = src.Registry(spark, source_dir)
    sites = (
        ops.filter_region_head_offices(r.sites, r.municipalities, params)
        .select("cnpj", "cnpj_basico")
        .distinct()
    )
    return ops.join_partner_counts(sites, ops.partner_counts(r.partners)).select(
        "cnpj", "cnpj_basico", "qtd_socios"
    )


def lookup_municipality(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    r = src.Registry(spark, source_dir)
    sites = r.sites.select("cnpj", "municipio").distinct()
    return ops.lookup_municipality(sites, r.municipalities, params).select(
        "cnpj", "municipio", "municipio_nome"
    )


def extract_path(spark: SparkSession, source_dir: str, job: str) -> str:
    return f"{output_root(spark, job)}/{EXTRACT_TABLE}"


def extract_companies(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the regional extract (replacing the previous one) and return it."""
    path = extract_path(spark, source_dir, "extract_companies")
    write_table(Pipeline(spark, source_dir, params).extract, path)
    return read_table(spark, path)


def count_by_municipality(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.count_by_municipality(Pipeline(spark, source_dir, params).extract)


# ----------------------------------------------------------------- reference SQL

SITE_SELECT = ", ".join(
    f"s.{a}" if a == b else f"s.{a} AS {b}" for a, b in schemas.EXTRACT_SITE_COLUMNS
)
EXCLUDED = q.quoted(DEFAULT_PARAMS.excluded_legal_forms)

# Shared CTEs: target codes, selected sites and the regional extract.
EXTRACT_CTES = f"""
codes AS (
  SELECT {q.norm_code('rf')} AS code, min(municipio_nome) AS municipio_nome
  FROM municipios_dim GROUP BY 1
),
selected AS (
  SELECT s.* FROM estabelecimento s
  WHERE s.matriz_filial = '1' AND s.situacao_cadastral = '02'
    AND {q.norm_code('s.municipio')} IN (SELECT code FROM codes)
),
company_ok AS (
  SELECT DISTINCT * FROM empresas
  WHERE natureza_juridica IS NOT NULL AND natureza_juridica NOT IN ({EXCLUDED})
),
partner_count AS (
  SELECT cnpj_basico, count(*) AS qtd_socios FROM (SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico
),
extract AS (
  SELECT DISTINCT {SITE_SELECT}, c.razao_social, c.natureza_juridica, c.qualificacao_responsavel,
         c.porte_empresa, c.capital_social,
         CAST(coalesce(p.qtd_socios, 0) AS BIGINT) AS qtd_socios, d.municipio_nome
  FROM selected s
  JOIN codes d ON {q.norm_code('s.municipio')} = d.code
  JOIN company_ok c ON c.cnpj_basico = s.cnpj_basico
  LEFT JOIN partner_count p ON p.cnpj_basico = s.cnpj_basico
)"""

EXTRACT_COMPANIES_SQL = f"WITH {EXTRACT_CTES} SELECT * FROM extract"

REGISTRY_SCAN_SQL = f"SELECT {SITE_SELECT}, s.matriz_filial FROM estabelecimento s"

MUNICIPALITY_DIM_LOAD_SQL = "SELECT municipio_nome, ibge, rf, uf, cep_inicio, cep_fim FROM municipios_dim"

FILTER_REGION_HEAD_OFFICES_SQL = f"WITH {EXTRACT_CTES} SELECT * FROM selected"

EXCLUDE_LEGAL_FORMS_SQL = (
    "SELECT * FROM empresas WHERE natureza_juridica IS NOT NULL "
    f"AND natureza_juridica NOT IN ({EXCLUDED})"
)

EXCLUDE_LEGAL_FORMS_KEEP_NULL_SQL = f"""
SELECT cnpj_basico, razao_social, {q.strip('natureza_juridica')} AS natureza_juridica,
       qualificacao_responsavel, capital_social, porte_empresa, ente_federativo_responsavel
FROM empresas
WHERE natureza_juridica IS NULL OR {q.strip('natureza_juridica')} NOT IN ({EXCLUDED})"""

DISTINCT_ROOTS_SQL = f"WITH {EXTRACT_CTES} SELECT DISTINCT cnpj_basico FROM selected"

SEMI_JOIN_SELECTED_ROOTS_SQL = f"""WITH {EXTRACT_CTES}
SELECT DISTINCT * FROM empresas WHERE cnpj_basico IN (SELECT cnpj_basico FROM selected)"""

JOIN_SITES_COMPANIES_SQL = f"""WITH {EXTRACT_CTES}
SELECT DISTINCT s.*, c.razao_social, c.natureza_juridica, c.qualificacao_responsavel,
       c.porte_empresa, c.capital_social
FROM selected s JOIN (
  SELECT DISTINCT * FROM empresas
  WHERE natureza_juridica IS NOT NULL AND natureza_juridica NOT IN ({EXCLUDED})
) c ON c.cnpj_basico = s.cnpj_basico"""

PARTNER_COUNTS_SQL = """
SELECT cnpj_basico, count(*) AS qtd_socios FROM (SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico"""

JOIN_PARTNER_COUNTS_SQL = f"""WITH {EXTRACT_CTES}
SELECT DISTINCT s.cnpj, s.cnpj_basico, CAST(coalesce(p.qtd_socios, 0) AS BIGINT) AS qtd_socios
FROM selected s LEFT JOIN partner_count p ON p.cnpj_basico = s.cnpj_basico"""

LOOKUP_MUNICIPALITY_SQL = f"""WITH {EXTRACT_CTES},
raw_codes AS (SELECT rf, min(municipio_nome) AS municipio_nome FROM municipios_dim GROUP BY rf)
SELECT DISTINCT s.cnpj, s.municipio, coalesce(d.municipio_nome, r.municipio_nome, 'OUTROS') AS municipio_nome
FROM estabelecimento s
LEFT JOIN codes d ON {q.norm_code('s.municipio')} = d.code
LEFT JOIN raw_codes r ON s.municipio = r.rf"""

COUNT_BY_MUNICIPALITY_SQL = f"""WITH {EXTRACT_CTES}
SELECT municipio_nome, count(*) AS quantidade,
       CAST(row_number() OVER (ORDER BY count(*) DESC, municipio_nome) AS INTEGER) AS posicao
FROM extract WHERE municipio_nome IS NOT NULL GROUP BY municipio_nome"""
