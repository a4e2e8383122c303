"""How likely a company is of the large size class, learned from companies that state theirs.

The estimate is the share of the class among companies of the same legal form and
a capital of the same magnitude. Where these are few, it leans on the legal form
alone, and that in turn on all companies. Only counts are learned, so the companies
are aggregated once and everything after that works on a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions import rules
from leadscope.params import Params

# Spellings of "no size class stated" after normalising.
NOT_STATED = ("0", "")
# A share counts as if so many companies of the wider group were added to its own.
WIDER_GROUP = 20.0


def _is_stated(size: str) -> Column:
    return F.coalesce(~F.col(size).isin(*NOT_STATED), F.lit(False))


def _fold() -> Column:
    """A company's fold: the last character of its root."""
    return F.substring("cnpj_basico", -1, 1)


def _elsewhere(column: str, *keys: str) -> Column:
    """Sum of ``column`` over the cells with the same ``keys``, those of the own fold left out."""
    everywhere = F.sum(column).over(Window.partitionBy(*keys))
    return everywhere - F.sum(column).over(Window.partitionBy(*keys, "fold"))


def size_class_rates(companies: DataFrame, p: Params) -> DataFrame:
    """``prob_porte_5`` per ``legal_form``, ``digits`` (of the capital) and ``fold``.

    A fold's rates come from the other folds, so no company adds to its own.
    """
    stated = _is_stated("porte_empresa")
    cells = companies.groupBy("legal_form", "digits", "fold").agg(
        F.count_if(stated).alias("stated"),
        F.count_if(stated & F.col("porte_empresa").isin(*p.high_ticket_sizes)).alias("large"),
    )
    # The cells are counts per code and magnitude: few, however many companies there are.
    rate = (_elsewhere("large") + 0.5) / (_elsewhere("stated") + 1.0)
    for keys in (("legal_form",), ("legal_form", "digits")):
        rate = (_elsewhere("large", *keys) + WIDER_GROUP * rate) / (_elsewhere("stated", *keys) + WIDER_GROUP)
    return cells.select("legal_form", "digits", "fold", rate.alias("prob_porte_5"))


def learned_size_class(segmented: DataFrame, p: Params) -> DataFrame:
    """One row per company: its size class and segment, the learned probability, and its expected value.

    A company that states no size class is worth the Low Ticket value plus the
    difference to High Ticket times its probability, unless it is High Ticket already.
    """
    companies = segmented.select(
        "cnpj_basico", "porte_empresa", "segmento",
        F.coalesce("natureza_juridica", F.lit("")).alias("legal_form"),
        F.coalesce(F.length(F.floor("capital_social").cast("string")), F.lit(0)).alias("digits"),
        _fold().alias("fold"),
    ).distinct()
    low, high = (float(dict(p.ltv)[s]) for s in (rules.LOW_TICKET, rules.HIGH_TICKET))
    expected = (
        F.when(F.col("segmento") == rules.HIGH_TICKET, F.lit(high))
        .when(_is_stated("porte_empresa"), F.lit(low))
        .otherwise(F.lit(low) + F.lit(high - low) * F.col("prob_porte_5"))
    )
    return companies.join(size_class_rates(companies, p), ["legal_form", "digits", "fold"]).select(
        "cnpj_basico", "porte_empresa", "segmento", "prob_porte_5", expected.alias("ltv_esperado")
    )
