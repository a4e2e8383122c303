"""Boundary and dirty values of the column rules, on rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadscope import DEFAULT_PARAMS as P
from leadscope.functions import codes, rules, sectors
from leadscope.operators import extract, market, score


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_tax_id(spark):
    got = one_col(spark, ["191.0", "123456789012345", None, "01234567000136"], codes.normalize_tax_id)
    assert got == ["00000000000191", "123456789012345", None, "01234567000136"]
    df = spark.createDataFrame([("12", "1", "5.0"), ("1", None, "1")], "a string, b string, c string")
    assert [r[0] for r in df.select(codes.compose_tax_id("a", "b", "c")).collect()] == ["00000012000105", None]


def test_opening_date_and_age(spark):
    got = one_col(spark, ["20240229", "20230229", "0", "", "2024-02-29", "2O150312", None], codes.parse_opening_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]
    as_of = dt.date(2026, 5, 1)
    d730, d729 = as_of - dt.timedelta(days=730), as_of - dt.timedelta(days=729)
    ages = one_col(spark, [d730, d729, None, dt.date(2027, 5, 1)], lambda c: codes.years_in_operation(c, as_of), "date")
    assert ages[0] == 2.0 and ages[1] < 2.0 and ages[2] is None and ages[3] < 0


def test_capital(spark):
    got = one_col(spark, ["500000,00", "499999,996", "1.234,56", "abc", "NaN", None, "", " 12,5 ", "0,125"], codes.parse_capital)
    assert got == [500000.0, 500000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 12.5, 0.12]


def test_codes(spark):
    got = one_col(spark, ["05", "5.0", " 05", "03085", "2062.0", "x", None, "", "5.5"], codes.normalize_code)
    assert got == ["5", "5", "5", "3085", "2062", "", "", "", ""]


def test_phone(spark):
    got = one_col(spark, ["13.0", "013", "32221234.0", "3222-1234", None, ""], codes.normalize_phone)
    assert got == [13, 13, 32221234, None, None, None]


def test_municipality_code(spark):
    assert one_col(spark, ["926", "0926", " 926 ", "04410"], codes.normalize_municipality_code) == ["926", "926", "926", "4410"]


def test_sector_lookups(spark):
    vals = ["0111301", "4711302", "9700500", "0400000", None, "111301", "9900000"]
    assert one_col(spark, vals, sectors.cnae_section) == ["A", "G", "T", None, None, "C", "U"]
    assert one_col(spark, vals, sectors.census_sector) == [
        "Agricultura e Pecuária", "Comércio", "Outros", "Outros", "Outros", "Indústria de Transformação", "Outros"]
    interest = one_col(spark, vals, lambda c: sectors.interest_sector(sectors.cnae_section(c)))
    assert interest == ["Outros", "Comércio", "Outros", "Outros", "Outros", "Indústria de Transformação", "Outros"]


def test_segment_rules(spark):
    rows = [
        ("02", "2062", 500000.0, "1"), ("02", "2135", 0.0, "5"), ("02", "2062", 499999.99, "1"),
        ("02", "2135", 9000000.0, "1"), ("08", "2062", 9e6, "5"), (None, "2062", 9e6, "5"),
        (" 02 ", "", 0.0, ""), ("ativa", "2054", 1e6, "1"), ("02\t", None, None, None),
    ]
    df = spark.createDataFrame(rows, "st string, nat string, cap double, size string")
    got = [r[0] for r in df.select(rules.segment("st", "nat", "cap", "size", P)).collect()]
    assert got == ["High Ticket", "High Ticket", "Low Ticket", "Low Ticket", "Inativa", "Inativa",
                   "Low Ticket", "High Ticket", "Low Ticket"]


def test_score_rules(spark):
    rows = [
        ("02", 5.0, "C", 3, "High Ticket"), ("02", 1.0, "A", 0, "Low Ticket"),
        ("ativa", 5.0, "C", 3, "High Ticket"), ("02", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "st string, yrs double, sec string, n long, seg string")
    got = [r[0] for r in df.select(rules.propensity_score("st", "yrs", "sec", "n", "seg", P)).collect()]
    assert got == [100, 30, 70, 30]


@pytest.mark.parametrize("s, label, order, band", [
    (0, "Frio", 1, "00-10"), (10, "Frio", 1, "00-10"), (11, "Frio", 1, "11-20"), (30, "Frio", 1, "21-30"),
    (31, "Morno", 2, "31-40"), (60, "Morno", 2, "51-60"), (61, "Quente", 3, "61-70"), (80, "Quente", 3, "71-80"),
    (81, "Hot Lead", 4, "81-90"), (90, "Hot Lead", 4, "81-90"), (100, "Hot Lead", 4, "91-100"),
    (-1, None, None, None), (101, None, None, None),
])
def test_bins(spark, s, label, order, band):
    df = spark.createDataFrame([(s,)], "s int")
    r = df.select(rules.score_label("s"), rules.score_ordinal(rules.score_label("s")), rules.score_band("s")).first()
    assert tuple(r) == (label, order, band)


def test_legal_form_exclusions(spark):
    rows = [("1", "3085"), ("2", None), ("3", "03085"), ("4", " 3085"), ("5", "3085.0"), ("6", "2062")]
    df = spark.createDataFrame(rows, "cnpj_basico string, natureza_juridica string")
    assert sorted(r[0] for r in extract.exclude_legal_forms(df, P).collect()) == ["3", "4", "5", "6"]
    kept = {r[0]: r[1] for r in extract.exclude_legal_forms_keep_null(df, P).collect()}
    assert kept == {"2": None, "3": "03085", "5": "3085.0", "6": "2062"}


def test_lookup_municipality_forms(spark):
    dim = spark.createDataFrame([("SANTOS", "0926"), ("NOVA", "7738"), ("NOVA", "0475")], "municipio_nome string, rf string")
    sites = spark.createDataFrame([("a", "926"), ("b", " 0926 "), ("c", "9999"), ("d", "475"), ("e", "7738")], "cnpj string, municipio string")
    got = {r.cnpj: r.municipio_nome for r in extract.lookup_municipality(sites, dim, P).collect()}
    assert got == {"a": "SANTOS", "b": "SANTOS", "c": "OUTROS", "d": "NOVA", "e": "NOVA"}


def test_best_row_and_ties(spark):
    rows = [("r1", "r1-b", 75), ("r1", "r1-a", 90), ("r2", "r2-b", 80), ("r2", "r2-a", 80)]
    df = spark.createDataFrame(rows, "cnpj_basico string, cnpj_completo string, score int").withColumns(
        {"municipio": F.lit("x"), "cnae_fiscal_principal": F.lit("y")})
    got = {r.cnpj_basico: r.cnpj_completo for r in score.best_row_per_company(df).collect()}
    assert got == {"r1": "r1-a", "r2": "r2-a"}


def test_mean_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([("M", "Low Ticket", s, "Quente") for s in (65, 65, 65, 70)],
                               "municipio_nome string, segmento string, score int, score_label string")
    r = market.tam_by_municipality(df, P).first()
    assert r.score_medio == 66.2 and r.quantidade == 4 and r.ltv_total_estimado == 4 * 3600


def test_empty_extract_keeps_schema(spark):
    from leadscope import schemas
    sites = spark.createDataFrame([], schemas.SITES)
    companies = spark.createDataFrame([], schemas.COMPANIES)
    partners = spark.createDataFrame([], schemas.PARTNERS)
    dim = spark.createDataFrame([("X", "1", "1", "SP", "1", "2")], schemas.MUNICIPALITIES)
    out = extract.extract_companies(sites, companies, partners, dim, P)
    assert out.columns == list(schemas.EXTRACT_COLUMNS) and out.count() == 0
