"""Data-quality jobs: each check alone and the full validation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.operators import quality as ops
from leadscope.operators import registry_checks
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.plans import sqltext as q
from leadscope.plans.market import TAM_CTES
from leadscope.plans.pipeline import Pipeline
from leadscope.plans.stages import FINDINGS, from_stored_segmented
from leadscope.session import output_root
from leadscope.sources.marts import read_table, write_table
from leadscope.sources.registry import Registry

P = DEFAULT_PARAMS


def check_volumes(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    pipe = Pipeline(spark, source_dir, params)
    return ops.check_volumes(pipe.segmented, pipe.registry.expected_ranges)


def check_segment_share(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.check_segment_share(Pipeline(spark, source_dir, params).segmented, params)


def check_score_bounds(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.check_score_bounds(Pipeline(spark, source_dir, params).leads, params)


def check_duplicate_keys(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return ops.check_duplicate_keys(Pipeline(spark, source_dir, params).leads)


def validate_outputs(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the findings of a run (volumes, segment mix, lead bounds, duplicates, verdict)."""
    out = output_root(spark, "validate_outputs")
    pipe = from_stored_segmented(Pipeline(spark, source_dir, params), out)
    path = f"{out}/{FINDINGS}"
    report = ops.validation_report(pipe.segmented, pipe.leads, pipe.registry.expected_ranges, params)
    write_table(report, path)
    return read_table(spark, path)


QUARANTINE, REGISTRY_REPORT = "quarantine", "registry_quality"
REGISTRY_REPORT_SCHEMA = "tabela string, regra string, linhas long, falhas long"


def registry_quality_report(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Test a raw snapshot before a refresh: set failing rows aside and count them per rule.

    Every failing row goes to the quarantine table once for each rule that it breaks.
    """
    out = output_root(spark, "registry_quality_report")
    checks = registry_checks.registry_checks(Registry(spark, source_dir), params)
    failing, counts = registry_checks.quarantine(checks)
    write_table(failing, f"{out}/{QUARANTINE}")
    findings = []
    for check, seen in zip(checks, counts):
        found = seen.get
        findings += [(check.table, name, found["linhas"], found[name]) for name in check.rules]
    write_table(spark.createDataFrame(findings, REGISTRY_REPORT_SCHEMA), f"{out}/{REGISTRY_REPORT}")
    return read_table(spark, f"{out}/{REGISTRY_REPORT}")


# ----------------------------------------------------------------- reference SQL

_LO, _HI = P.segment_share_bounds

CHECK_VOLUMES_SQL = f"""WITH {TAM_CTES},
counts AS (SELECT municipio_nome, count(*) AS n FROM segmented GROUP BY 1)
SELECT 'volume' AS "check", r.municipio_nome AS subject, CAST(coalesce(c.n, 0) AS DOUBLE) AS observed,
       CAST(r.min AS DOUBLE) AS lo, CAST(r.max AS DOUBLE) AS hi,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'no rows' WHEN c.n < r.min THEN 'below'
            WHEN c.n > r.max THEN 'above' ELSE 'within' END AS status
FROM faixas_esperadas r LEFT JOIN counts c ON c.municipio_nome = r.municipio_nome"""

CHECK_SEGMENT_SHARE_SQL = f"""WITH {TAM_CTES},
share AS (
  SELECT 100.0 * count(*) FILTER (WHERE segmento = 'High Ticket')
         / nullif(count(*) FILTER (WHERE segmento IS DISTINCT FROM 'Inativa'), 0) AS observed
  FROM segmented
)
SELECT 'segment_share' AS "check", 'High Ticket' AS subject, observed, {_LO} AS lo, {_HI} AS hi,
       CASE WHEN observed IS NULL THEN 'error' WHEN observed < {_LO} THEN 'below'
            WHEN observed > {_HI} THEN 'above' ELSE 'pass' END AS status
FROM share"""

CHECK_SCORE_BOUNDS_SQL = f"""WITH {TAM_CTES},
b AS (SELECT min(score) AS lo_s, max(score) AS hi_s FROM leads)
SELECT 'score_min' AS "check", 'score' AS subject, CAST(lo_s AS DOUBLE) AS observed,
       CAST({P.qualification_cut} AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
       CASE WHEN lo_s IS NULL OR lo_s >= {P.qualification_cut} THEN 'pass' ELSE 'warning' END AS status FROM b
UNION ALL
SELECT 'score_max', 'score', CAST(hi_s AS DOUBLE), CAST(NULL AS DOUBLE), 100.0,
       CASE WHEN hi_s IS NULL OR hi_s <= 100 THEN 'pass' ELSE 'warning' END FROM b"""

CHECK_DUPLICATE_KEYS_SQL = f"""WITH {TAM_CTES},
d AS (SELECT count(*) - count(DISTINCT cnpj_basico) - (CASE WHEN count(*) FILTER (WHERE cnpj_basico IS NULL) > 0 THEN 1 ELSE 0 END) AS extra FROM leads)
SELECT 'duplicate_keys' AS "check", 'cnpj_basico' AS subject, CAST(extra AS DOUBLE) AS observed,
       CAST(NULL AS DOUBLE) AS lo, 0.0 AS hi, CASE WHEN extra = 0 THEN 'pass' ELSE 'warning' END AS status
FROM d"""


def _strip_with(sql: str) -> str:
    """The body of a check statement after the shared CTEs."""
    return sql.split(f"WITH {TAM_CTES},", 1)[1]


VALIDATE_OUTPUTS_SQL = f"""WITH {TAM_CTES},
vol AS (WITH {_strip_with(CHECK_VOLUMES_SQL)}),
shr AS (WITH {_strip_with(CHECK_SEGMENT_SHARE_SQL)}),
bnd AS (WITH {_strip_with(CHECK_SCORE_BOUNDS_SQL)}),
dup AS (WITH {_strip_with(CHECK_DUPLICATE_KEYS_SQL)}),
allf AS (SELECT * FROM vol UNION ALL SELECT * FROM shr UNION ALL SELECT * FROM bnd UNION ALL SELECT * FROM dup)
SELECT * FROM allf
UNION ALL
SELECT 'overall', 'all', CAST(count(*) FILTER (WHERE status NOT IN ('within', 'pass')) AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CASE WHEN count(*) FILTER (WHERE status NOT IN ('within', 'pass')) = 0 THEN 'pass' ELSE 'warning' END
FROM allf"""


def _rule(table: str, name: str, broken: str) -> str:
    return f"""SELECT '{table}' AS tabela, '{name}' AS regra, count(*) AS linhas,
       count(*) FILTER (WHERE {broken}) AS falhas FROM (SELECT DISTINCT * FROM {table})"""


_NO_COMPANY = "cnpj_basico NOT IN (SELECT cnpj_basico FROM empresas)"
_OPENING = q.opening_date("data_inicio_atividades")
REGISTRY_QUALITY_REPORT_SQL = " UNION ALL ".join((
    _rule("estabelecimento", "sem_empresa", _NO_COMPANY),
    _rule("estabelecimento", "abertura_ilegivel", f"{_OPENING} IS NULL"),
    _rule("estabelecimento", "abertura_futura", f"{_OPENING} > DATE '{P.as_of}'"),
    _rule("estabelecimento", "sem_secao", f"{q.section('cnae_fiscal')} IS NULL"),
    _rule("empresas", "sem_estabelecimento", "cnpj_basico NOT IN (SELECT cnpj_basico FROM estabelecimento)"),
    _rule("empresas", "capital_ilegivel", f"{q.decimal('replace(capital_social, chr(44), chr(46))')} IS NULL"),
    _rule("socios", "sem_empresa", _NO_COMPANY),
))
