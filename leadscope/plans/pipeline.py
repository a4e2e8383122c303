"""The stage graph of one run, built lazily over one snapshot.

``Pipeline`` exposes each stage (extract, cleaned, segmented, scored, leads,
market tables) as a DataFrame plan. Nothing runs until a job writes or
collects; Catalyst sees the whole chain, so filters reach the scans and
unused columns are never read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadscope import schemas
from leadscope.operators import clean, extract, market, score, segment
from leadscope.params import DEFAULT_PARAMS, Params
from leadscope.sources.registry import Registry


class Pipeline:
    """Lazy stage plans of a run: registry snapshot + parameters.

    ``extract_table`` may replace the computed extract by one already written,
    so later stages start from the stored stage output. ``age`` picks another
    snapshot in the same folder (see ``Registry``).
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        params: Params = DEFAULT_PARAMS,
        extract_table: DataFrame | None = None,
        segmented_table: DataFrame | None = None,
        regional: bool = True,
        age: str = "",
    ):
        self.spark = spark
        self.registry = Registry(spark, source_dir, age)
        self.params = params
        self._extract = extract_table
        self._segmented = segmented_table
        self.regional = regional

    @property
    def extract_is_stored(self) -> bool:
        """Whether the extract comes from a written table rather than the registry."""
        return self._extract is not None

    @cached_property
    def extract(self) -> DataFrame:
        if self._extract is not None:
            return self._extract
        r = self.registry
        dim = r.municipalities if self.regional else None
        return extract.extract_companies(r.sites, r.companies, r.partners, dim, self.params)

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean.clean_companies(self.extract, self.params)

    @cached_property
    def segmented(self) -> DataFrame:
        if self._segmented is not None:
            return self._segmented
        df = segment.enrich_with_sector(
            segment.segment_companies(self.cleaned, self.params), self.params
        )
        return df.select(*schemas.SEGMENTED_COLUMNS)

    @cached_property
    def scored(self) -> DataFrame:
        return score.score_rows(self.segmented, self.params)

    @cached_property
    def leads(self) -> DataFrame:
        return score.qualified_leads(self.scored, self.params)

    @cached_property
    def tam(self) -> DataFrame:
        return market.tam_by_municipality(self.scored, self.params)

    @cached_property
    def census(self) -> DataFrame:
        return market.sector_census(self.extract, self.params)

    @cached_property
    def relevant_sectors(self) -> DataFrame:
        """The census cleaned like an external census table (counts numeric, no totals)."""
        return clean.clean_sector_table(self.census)

    @cached_property
    def sector_ranking(self) -> DataFrame:
        return market.sector_ranking(self.relevant_sectors)

    @cached_property
    def score_distribution(self) -> DataFrame:
        return score.score_distribution_view(self.scored)
