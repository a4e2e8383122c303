"""Rules that a raw registry snapshot should keep, tested before a refresh.

All rules of a table are tested in one pass over its distinct rows. Rows that break
any go to quarantine, once for each rule, and the same pass counts them. Findings
never fail the job.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadscope.functions import codes, sectors
from leadscope.params import Params
from leadscope.sources.registry import Registry

_KNOWN = "_known_root"


class Check(NamedTuple):
    """A table, its rows with ``_known_root`` (whether the table it refers to has the root), its rules."""

    table: str
    rows: DataFrame
    rules: dict[str, Column]


def _marked(table: DataFrame, other: DataFrame) -> DataFrame:
    roots = other.select("cnpj_basico").distinct().withColumn(_KNOWN, F.lit(True))
    return table.distinct().join(roots, "cnpj_basico", "left")


def registry_checks(reg: Registry, p: Params) -> list[Check]:
    """The rules of sites, companies and partners; each column is true where a row breaks the rule."""
    orphan = F.col(_KNOWN).isNull()
    opening = codes.parse_opening_date("data_inicio_atividades")
    capital = codes.parse_decimal(F.translate("capital_social", ",", "."))
    return [
        Check("estabelecimento", _marked(reg.sites, reg.companies), {
            "sem_empresa": orphan,
            "abertura_ilegivel": opening.isNull(),
            "abertura_futura": opening > F.lit(p.as_of),
            "sem_secao": sectors.cnae_section("cnae_fiscal").isNull(),
        }),
        Check("empresas", _marked(reg.companies, reg.sites), {
            "sem_estabelecimento": orphan,
            "capital_ilegivel": capital.isNull(),
        }),
        Check("socios", _marked(reg.partners, reg.companies), {"sem_empresa": orphan}),
    ]


def quarantine(checks: list[Check]) -> tuple[DataFrame, list[Observation]]:
    """Failing rows of all tables with ``tabela`` and ``regra``, and the counts that writing them makes.

    The counts stand in the stage that writes the rows, where Spark counts each
    partition once even if an executor is lost.
    """
    parts, counts = [], []
    for check in checks:
        seen = Observation()
        broken = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in check.rules.items())))
        tested = check.rows.withColumn("_broken", broken).observe(
            seen,
            F.count(F.lit(1)).alias("linhas"),
            *(F.count_if(F.array_contains("_broken", name)).alias(name) for name in check.rules),
        )
        parts.append(tested.select(
            F.lit(check.table).alias("tabela"), F.explode("_broken").alias("regra"),
            *[c for c in check.rows.columns if c != _KNOWN],
        ))
        counts.append(seen)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), counts
