"""Prospects beside the lead list, survival and registry rules, on rows built by the tests."""

import datetime as dt
import json

from conftest import data_dir
from leadscope import DEFAULT_PARAMS as P
from leadscope import schemas
from leadscope.operators import market, registry_checks
from leadscope.operators.size_class import learned_size_class
from leadscope.plans.quality import registry_quality_report
from leadscope.session import output_root
from leadscope.sources.marts import read_table
from leadscope.sources.registry import Registry


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def partner(company, of):
    return {"cnpj_basico": company, "identificador_socio": "1", "cnpj_cpf_socio": f"{of}000199"}


def site(root, order, kind, city, status="02", **more):
    return {"cnpj_basico": root, "cnpj": f"{root}{order}00", "matriz_filial": kind, "municipio": city,
            "situacao_cadastral": status, "uf": "SP"} | more


def test_survival_leaves_out_unclear_and_young_cohorts(spark):
    def opened(order, day, closing=None, status="08"):
        return site("00000001", order, "1", "9", status if closing else "02", cnae_fiscal="4711302",
                    data_inicio_atividades=day, data_situacao_cadastral=closing)

    sites = table(
        spark, schemas.SITES, opened("01", "20200101"), opened("02", "20200101", "20201231"), opened("03", "20200101", "20210101"),
        opened("04", "20200101", "20191231"), opened("05", "20200101", "0"), opened("06", "20250101"), opened("07", "20270101"))
    got = {r.ano: tuple(r)[1:] for r in market.company_survival_by_year(sites, P.with_(as_of=dt.date(2026, 5, 1))).collect()}
    # Closed on day 365 is not survived, on day 366 it is; closed before opening or on no day is not judged.
    assert got == {2020: ("G", 5, 200 / 3, 100 / 3, 100 / 3), 2025: ("G", 1, None, None, None)}


def test_a_row_may_break_two_rules(spark, scratch):
    table(spark, schemas.SITES,
          site("00000001", "0001", "1", "9", cnae_fiscal="4711302", data_inicio_atividades="20200101"),
          *[site("00000002", "0001", "1", "9", cnae_fiscal="04", data_inicio_atividades="20300101")] * 2,
          ).write.parquet(f"{scratch}/estabelecimento.parquet")
    table(spark, schemas.COMPANIES, {"cnpj_basico": "00000001", "capital_social": "1,5"}, {"cnpj_basico": "00000003", "capital_social": "NaN"},
          ).write.parquet(f"{scratch}/empresas.parquet")
    table(spark, schemas.PARTNERS, {"cnpj_basico": "00000001"}).write.parquet(f"{scratch}/socios.parquet")
    got = {(r.tabela, r.regra): (r.linhas, r.falhas) for r in registry_quality_report(spark, scratch).collect()}
    assert got == {
        ("estabelecimento", "sem_empresa"): (2, 1), ("estabelecimento", "abertura_ilegivel"): (2, 0),
        ("estabelecimento", "abertura_futura"): (2, 1), ("estabelecimento", "sem_secao"): (2, 1),
        ("empresas", "sem_estabelecimento"): (2, 1), ("empresas", "capital_ilegivel"): (2, 1), ("socios", "sem_empresa"): (1, 0)}
    aside = read_table(spark, f"{output_root(spark, 'registry_quality_report')}/quarantine")
    assert sorted((r.tabela, r.regra, r.cnpj_basico) for r in aside.collect()) == [
        ("empresas", "capital_ilegivel", "00000003"), ("empresas", "sem_estabelecimento", "00000003"),
        ("estabelecimento", "abertura_futura", "00000002"), ("estabelecimento", "sem_empresa", "00000002"),
        ("estabelecimento", "sem_secao", "00000002")]


def test_checks_name_all_tables(spark):
    checks = registry_checks.registry_checks(Registry(spark, data_dir("sf0.001")), P)
    assert [(c.table, len(c.rules)) for c in checks] == [("estabelecimento", 4), ("empresas", 2), ("socios", 1)]


def test_size_class_is_learned_from_other_companies(spark):
    # Made-up companies: of form 2054, most are large; of form 2062, few are.
    def rows(size_of_first):
        made = [(f"{n:08d}", "5" if n % 10 < (9 if n % 2 else 1) else "1", "2054" if n % 2 else "2062") for n in range(1000)]
        made = [(r, size_of_first if r == "00000000" else s, "High Ticket" if s == "5" else "Low Ticket", f, 1000.0) for r, s, f in made]
        return made + [("99999991", "0", "Low Ticket", "2054", 1000.0), ("99999992", "", "Low Ticket", None, None)]

    schema = "cnpj_basico string, porte_empresa string, segmento string, natureza_juridica string, capital_social double"
    one, two = (
        {r.cnpj_basico: r for r in learned_size_class(spark.createDataFrame(rows(s), schema), P).collect()} for s in "15"
    )
    assert len(one) == 1002 and one["00000000"].prob_porte_5 == two["00000000"].prob_porte_5
    unstated = one["99999991"]
    assert unstated.prob_porte_5 > 0.6 > 0.4 > one["00000002"].prob_porte_5
    assert abs(unstated.ltv_esperado - 3600 - 44400 * unstated.prob_porte_5) < 1e-6
    assert 0 < one["99999992"].prob_porte_5 < 1 and one["00000002"].ltv_esperado == 3600
