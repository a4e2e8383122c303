"""Laws of the pipeline over the real tables; results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, multiset
from leadscope.operators import market, score
from leadscope.plans.pipeline import Pipeline
from leadscope.sources.registry import Registry


@pytest.fixture(scope="module")
def pipe(spark):
    return Pipeline(spark, data_dir("sf0.01"))


def test_one_lead_per_root_and_bounds(pipe):
    leads = pipe.leads
    agg = leads.agg(F.count("*").alias("n"), F.countDistinct("cnpj_basico").alias("roots"),
                    F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert agg.n == agg.roots and agg.lo >= 61 and agg.hi <= 100


def test_tam_sums_to_scored_rows(pipe):
    scored = pipe.scored.filter(F.col("municipio_nome").isNotNull()).count()
    assert pipe.tam.agg(F.sum("quantidade")).first()[0] == scored
    ltv = score.label_distribution(pipe.scored).agg(F.sum("quantidade")).first()[0]
    assert ltv == pipe.scored.filter(F.col("score_label").isNotNull()).count()


def test_sector_totals_sum_to_extract(pipe):
    total = market.sector_totals(pipe.census).agg(F.sum("n_empresas")).first()[0]
    assert total == pipe.extract.count()
    shares = market.sector_share(market.sector_totals(pipe.census)).agg(F.sum("pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9


def test_ltv_by_sector_matches_tam(pipe):
    a = market.ltv_by_sector(pipe.scored, pipe.params).agg(F.sum("ltv_total")).first()[0]
    b = pipe.tam.agg(F.sum("ltv_total_estimado")).first()[0]
    assert a == b


def test_results_do_not_depend_on_partitioning(spark, pipe):
    reg = Registry(spark, data_dir("sf0.01"))
    shuffled = Pipeline(spark, data_dir("sf0.01"))
    shuffled.registry = type("R", (), {})()
    for name in ("sites", "companies", "partners", "municipalities", "expected_ranges", "sector_census", "movements"):
        setattr(shuffled.registry, name, getattr(reg, name).repartition(13, F.rand(7)))
    assert multiset(shuffled.leads.collect()) == multiset(pipe.leads.collect())
    assert multiset(shuffled.tam.collect()) == multiset(pipe.tam.collect())
    positions = score.leads_by_score(pipe.leads)
    again = score.leads_by_score(shuffled.leads)
    assert multiset(positions.collect()) == multiset(again.collect())
    n = positions.count()
    assert sorted(r.posicao for r in positions.collect()) == list(range(1, n + 1))
