"""Physical-plan checks: no Python UDFs, pushed filters, pruned scans, broadcast
dimensions, partial limits before the lead shuffle."""

import pytest

from conftest import data_dir
from leadscope.operators import score
from leadscope.plans.pipeline import Pipeline


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("sf0.01"))


def test_no_python_udf_anywhere(pipe):
    for df in (pipe.extract, pipe.segmented, pipe.scored, pipe.leads, pipe.tam, pipe.sector_ranking):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_site_filters_reach_the_scan(pipe):
    text = plan_text(pipe.extract)
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line and "matriz_filial" in line)
    assert "EqualTo(matriz_filial,1)" in pushed and "EqualTo(situacao_cadastral,02)" in pushed


def test_site_scan_reads_only_needed_columns(pipe):
    text = plan_text(pipe.extract)
    schema = next(line for line in text.splitlines() if "ReadSchema" in line and "matriz_filial" in line)
    assert "nome_fantasia" not in schema and "ddd2" not in schema and "cnpj_ordem" not in schema


def test_dimension_is_broadcast(pipe):
    assert "BroadcastHashJoin" in plan_text(pipe.extract)


def test_best_row_uses_partial_group_limit(pipe):
    leads = score.best_row_per_company(score.filter_qualified(pipe.scored, pipe.params))
    assert "WindowGroupLimit" in plan_text(leads)


def test_partner_count_combines_map_side(pipe):
    from leadscope.operators.extract import partner_counts
    text = plan_text(partner_counts(pipe.registry.partners))
    assert "partial_count" in text


def test_partners_are_restricted_before_they_are_counted(pipe):
    tree = plan_text(pipe.extract).split("\n\n")[0].splitlines()  # from the last step to the first
    semi = next(n for n, line in enumerate(tree) if "LeftSemi" in line)
    above = [line for line in tree[:semi] if "HashAggregate" in line]
    assert "HashAggregate" in tree[semi - 1] and len(above) >= 4  # distinct rows, then their count
