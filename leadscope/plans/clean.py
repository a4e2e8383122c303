"""Cleaning and segmentation jobs: typed columns, segment and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import codes, sectors
from leadscope.operators import clean as ops
from leadscope.operators import segment as seg_ops
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.plans import sqltext as q
from leadscope.plans.extract import EXCLUDED, EXTRACT_CTES
from leadscope.plans.pipeline import Pipeline
from leadscope.plans.stages import run_clean, run_segmented
from leadscope.session import output_root
from leadscope.sources.registry import Registry


def _distinct_sites(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The listed site columns (the id among them) with exact copies removed.

    Rows equal in cnpj are copies, so ``distinct`` over a projection that keeps
    the id removes exactly the repeats; projecting first keeps the scan and
    the shuffle to the columns the job needs.
    """
    cols = ("cnpj", *[c for c in columns if c != "cnpj"])
    return Registry(spark, source_dir).sites.select(*cols).distinct()


def _distinct_companies(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The listed company columns (the root among them) with exact copies removed."""
    cols = ("cnpj_basico", *[c for c in columns if c != "cnpj_basico"])
    return Registry(spark, source_dir).companies.select(*cols).distinct()


SEGMENT_INPUTS = ("cnpj_basico", "situacao_cadastral")


def _sites_with_companies(spark: SparkSession, source_dir: str, *site_columns: str) -> DataFrame:
    """Distinct sites (the listed columns) with their company's segment inputs."""
    comp = _distinct_companies(
        spark, source_dir, "natureza_juridica", "capital_social", "porte_empresa"
    )
    sites = _distinct_sites(spark, source_dir, *SEGMENT_INPUTS, *site_columns)
    return sites.join(comp, "cnpj_basico", "left")


def normalize_tax_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir).select(
        "cnpj", codes.normalize_tax_id("cnpj").alias("cnpj_completo")
    )


def compose_tax_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir, "cnpj_basico", "cnpj_ordem", "cnpj_dv").select(
        "cnpj", codes.compose_tax_id("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj_completo")
    )


def parse_opening_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir, "data_inicio_atividades").select(
        "cnpj",
        "data_inicio_atividades",
        codes.parse_opening_date("data_inicio_atividades").alias("data_inicio_atividade"),
    )


def years_in_operation(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    d = codes.parse_opening_date("data_inicio_atividades")
    return _distinct_sites(spark, source_dir, "data_inicio_atividades").select(
        "cnpj",
        d.alias("data_inicio_atividade"),
        codes.years_in_operation(d, params.as_of).alias("anos_operacao"),
    )


def parse_capital(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_companies(spark, source_dir, "capital_social").select(
        "cnpj_basico",
        F.col("capital_social").alias("capital_social_texto"),
        codes.parse_capital("capital_social").alias("capital_social"),
    )


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_companies(spark, source_dir, "natureza_juridica", "porte_empresa").select(
        "cnpj_basico",
        codes.normalize_code("natureza_juridica").alias("natureza_juridica"),
        codes.normalize_code("porte_empresa").alias("porte_empresa"),
    )


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir, "ddd1", "telefone1").select(
        "cnpj",
        codes.normalize_phone("ddd1").alias("ddd1"),
        codes.normalize_phone("telefone1").alias("telefone1"),
    )


def conform_columns(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.conform_columns(Registry(spark, source_dir).sites, params.as_of)


def drop_unused_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.drop_unused_columns(Registry(spark, source_dir).sites)


def clean_companies(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The cleaned extract; its report of rows loaded, kept and discarded is written."""
    return run_clean(Pipeline(spark, source_dir, params), output_root(spark, "clean_companies"))


def cleaning_row_counts(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.cleaning_row_counts(Pipeline(spark, source_dir, params).extract, params)


def clean_sector_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.clean_sector_table(Registry(spark, source_dir).sector_census)


def segment_companies(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return seg_ops.segment_raw(_sites_with_companies(spark, source_dir), params).select(
        "cnpj", "segmento"
    )


def filter_active(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    seg = seg_ops.segment_raw(_sites_with_companies(spark, source_dir), params)
    return seg_ops.filter_active(seg).select("cnpj", "cnpj_basico", "situacao_cadastral", "segmento")


def lookup_cnae_section(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir, "cnae_fiscal").select(
        "cnpj", "cnae_fiscal", sectors.cnae_section("cnae_fiscal").alias("secao_cnae")
    )


def lookup_interest_sector(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    sec = sectors.cnae_section("cnae_fiscal")
    return _distinct_sites(spark, source_dir, "cnae_fiscal").select(
        "cnpj",
        sec.alias("secao_cnae"),
        sectors.interest_sector(sec, params.interest_sections).alias("setor_nome"),
    )


def lookup_census_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_sites(spark, source_dir, "cnae_fiscal").select(
        "cnpj", "cnae_fiscal", sectors.census_sector("cnae_fiscal").alias("secao_nome")
    )


def segmented_companies(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the gold table and its reports (cleaning counts, active summary,
    relevant-sector table); return the gold table as written."""
    out = output_root(spark, "segmented_companies")
    return run_segmented(Pipeline(spark, source_dir, params), out)


def segment_counts(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return seg_ops.segment_counts(Pipeline(spark, source_dir, params).segmented)


def segment_summary(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return seg_ops.segment_summary(Pipeline(spark, source_dir, params).segmented)



# ----------------------------------------------------------------- reference SQL

_SITES = "(SELECT DISTINCT * FROM estabelecimento)"
_COMPANIES = "(SELECT DISTINCT * FROM empresas)"
_NAT = q.strip("natureza_juridica")

# Cleaned and segmented extract, as CTEs after EXTRACT_CTES.
CLEAN_CTES = f"""{EXTRACT_CTES},
clean_base AS (
  SELECT *, {_NAT} AS nat_stripped, {q.opening_date('data_inicio_atividade')} AS opening
  FROM extract
  WHERE cnpj_basico IS NOT NULL AND ({_NAT} IS NULL OR {_NAT} NOT IN ({EXCLUDED}))
),
clean AS (
  SELECT cnpj_basico, {q.pad('cnpj', 14)} AS cnpj_completo, cnae_fiscal_principal,
         cnae_fiscal_secundaria, situacao_cadastral, opening AS data_inicio_atividade,
         municipio, uf, bairro, cep, logradouro, numero, complemento, correio_eletronico,
         {q.phone('ddd1')} AS ddd1, {q.phone('telefone1')} AS telefone1, razao_social,
         {q.code('nat_stripped')} AS natureza_juridica, qualificacao_responsavel,
         {q.code('porte_empresa')} AS porte_empresa, {q.capital('capital_social')} AS capital_social,
         qtd_socios, municipio_nome, {q.years('opening')} AS anos_operacao
  FROM clean_base
),
segmented AS (
  SELECT *, {q.segment('situacao_cadastral', 'natureza_juridica', 'capital_social', 'porte_empresa')} AS segmento,
         {q.section('cnae_fiscal_principal')} AS secao_cnae,
         {q.interest_name(q.section('cnae_fiscal_principal'))} AS setor_nome
  FROM clean
)"""

CLEAN_COMPANIES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"
SEGMENTED_COMPANIES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM segmented"

NORMALIZE_TAX_ID_SQL = f"SELECT cnpj, {q.pad('cnpj', 14)} AS cnpj_completo FROM {_SITES}"

COMPOSE_TAX_ID_SQL = (
    f"SELECT cnpj, {q.pad('cnpj_basico', 8)} || {q.pad('cnpj_ordem', 4)} || {q.pad('cnpj_dv', 2)}"
    f" AS cnpj_completo FROM {_SITES}"
)

PARSE_OPENING_DATE_SQL = (
    f"SELECT cnpj, data_inicio_atividades, {q.opening_date('data_inicio_atividades')}"
    f" AS data_inicio_atividade FROM {_SITES}"
)

YEARS_IN_OPERATION_SQL = f"""
SELECT cnpj, d AS data_inicio_atividade, {q.years('d')} AS anos_operacao
FROM (SELECT cnpj, {q.opening_date('data_inicio_atividades')} AS d FROM {_SITES})"""

PARSE_CAPITAL_SQL = (
    f"SELECT cnpj_basico, capital_social AS capital_social_texto, {q.capital('capital_social')}"
    f" AS capital_social FROM {_COMPANIES}"
)

NORMALIZE_CODES_SQL = (
    f"SELECT cnpj_basico, {q.code('natureza_juridica')} AS natureza_juridica, "
    f"{q.code('porte_empresa')} AS porte_empresa FROM {_COMPANIES}"
)

NORMALIZE_PHONE_SQL = (
    f"SELECT cnpj, {q.phone('ddd1')} AS ddd1, {q.phone('telefone1')} AS telefone1 FROM {_SITES}"
)

CONFORM_COLUMNS_SQL = f"""
SELECT cnpj, data_inicio_atividades AS data_inicio, cnae_fiscal AS cnae_fiscal_principal,
       0.0 AS capital_social, 'Desconhecido' AS municipio_nome,
       {q.years(q.opening_date('data_inicio_atividades'))} AS anos_operacao
FROM estabelecimento"""

DROP_UNUSED_COLUMNS_SQL = """
SELECT cnpj_basico, cnpj, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia, situacao_cadastral,
       data_situacao_cadastral, data_inicio_atividades, cnae_fiscal, cnae_fiscal_secundaria,
       tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio, ddd1,
       telefone1, correio_eletronico
FROM estabelecimento"""

CLEANING_ROW_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT (SELECT count(*) FROM extract) AS rows_loaded, (SELECT count(*) FROM clean) AS rows_kept,
       (SELECT count(*) FROM extract) - (SELECT count(*) FROM clean) AS rows_discarded"""

CLEAN_SECTOR_TABLE_SQL = f"""
SELECT municipio_nome, secao_nome, coalesce(TRY_CAST({q.decimal('n_empresas')} AS BIGINT), 0) AS n_empresas,
       ano_referencia
FROM cempre_setores WHERE secao_nome IS DISTINCT FROM 'Total'"""

_SEGMENTED_SITES = f"""
SELECT s.cnpj, s.cnpj_basico, s.situacao_cadastral,
       {q.segment('s.situacao_cadastral', q.code('c.natureza_juridica'), q.capital('c.capital_social'), q.code('c.porte_empresa'))} AS segmento
FROM {_SITES} s LEFT JOIN {_COMPANIES} c ON c.cnpj_basico = s.cnpj_basico"""

SEGMENT_COMPANIES_SQL = f"SELECT cnpj, segmento FROM ({_SEGMENTED_SITES})"

FILTER_ACTIVE_SQL = f"SELECT * FROM ({_SEGMENTED_SITES}) WHERE segmento <> 'Inativa'"

LOOKUP_CNAE_SECTION_SQL = f"SELECT cnpj, cnae_fiscal, {q.section('cnae_fiscal')} AS secao_cnae FROM {_SITES}"

LOOKUP_INTEREST_SECTOR_SQL = (
    f"SELECT cnpj, {q.section('cnae_fiscal')} AS secao_cnae, "
    f"{q.interest_name(q.section('cnae_fiscal'))} AS setor_nome FROM {_SITES}"
)

LOOKUP_CENSUS_SECTOR_SQL = (
    f"SELECT cnpj, cnae_fiscal, {q.census_name('cnae_fiscal')} AS secao_nome FROM {_SITES}"
)

SEGMENT_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT count(*) FILTER (WHERE segmento = 'High Ticket') AS high_ticket,
       count(*) FILTER (WHERE segmento = 'Low Ticket') AS low_ticket FROM segmented"""

SEGMENT_SUMMARY_SQL = f"""WITH {CLEAN_CTES}
SELECT municipio_nome, segmento, count(*) AS quantidade FROM segmented
WHERE segmento <> 'Inativa' AND municipio_nome IS NOT NULL GROUP BY 1, 2"""
