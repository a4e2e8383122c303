"""Activity-code lookups as literal-map expressions (folded into the plan)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadscope import taxonomy
from leadscope.functions.codes import col_


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(pairs.items()))])


def division(cnae: Column | str) -> Column:
    """First two characters of the activity code, unpadded ('111301' -> '11')."""
    return F.substring(col_(cnae), 1, 2)


def cnae_section(cnae: Column | str) -> Column:
    """Section letter of the code's division; null for unmapped divisions or null."""
    return F.try_element_at(_literal_map(taxonomy.division_to_section()), division(cnae))


def census_sector(cnae: Column | str) -> Column:
    """Census sector name of the code's division; 'Outros' when unmapped."""
    name = F.try_element_at(_literal_map(taxonomy.division_to_census_name()), division(cnae))
    return F.coalesce(name, F.lit(taxonomy.OTHER))


def interest_sector(section: Column | str, sections: tuple[str, ...] | None = None) -> Column:
    """Name of a section of interest; 'Outros' for any other or null section."""
    names = dict(taxonomy.INTEREST_SECTOR_NAMES)
    if sections is not None:
        names = {k: v for k, v in names.items() if k in sections}
    return F.coalesce(F.try_element_at(_literal_map(names), col_(section)), F.lit(taxonomy.OTHER))
