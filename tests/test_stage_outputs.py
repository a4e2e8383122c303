"""What jobs write beside the rows that they return."""

import duckdb
import pytest

from conftest import data_dir, multiset
from leadscope.plans import clean, extract
from leadscope.plans.pipeline import Pipeline
from leadscope.plans.stages import CLEANING_COUNTS
from leadscope.session import output_root
from leadscope.sources.marts import read_table


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_cleaning_reports_its_row_counts(spark, folder):
    kept = clean.clean_companies(spark, folder).count()
    report = read_table(spark, f"{output_root(spark, 'clean_companies')}/{CLEANING_COUNTS}").first()
    loaded = Pipeline(spark, folder).extract.count()
    assert tuple(report) == (loaded, kept, loaded - kept) and kept > 0


def test_partners_are_restricted_to_the_selected_roots(spark, folder):
    extract.semi_join_selected_roots(spark, folder)
    roots = {r[0] for r in extract.distinct_roots(spark, folder).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{folder}/socios.parquet'").fetchall()
    got = read_table(spark, output_root(spark, "semi_join_selected_roots"), extract.SELECTED_PARTNERS)
    assert multiset(got.collect()) == multiset(r for r in rows if r[0] in roots) and got.count()


def test_registry_projections(spark, folder):
    sites, companies, partners = extract.scan_registry(spark, folder)
    assert companies.columns == ["cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                                 "porte_empresa", "capital_social"]
    assert partners.columns == ["cnpj_basico"] and len(sites.columns) == 17
    total, = duckdb.sql(f"SELECT count(*) FROM '{folder}/socios.parquet'").fetchall()[0]
    assert partners.count() == total and {t for _, t in companies.dtypes} == {"string"}
