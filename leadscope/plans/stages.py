"""Stage runners shared by the stage jobs and the monthly refresh.

Each runner writes its outputs whole (overwrite) below ``out`` and returns
the main output read back from storage, so the next stage starts from the
stored table rather than from a re-computation of the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadscope.operators import clean, quality, score, segment
from leadscope.operators import market
from leadscope.params import Params
from leadscope.plans.pipeline import Pipeline
from leadscope.sources.marts import publish_marts, read_table, write_table

EXTRACT = "empresas_raw"
CENSUS = "caged_saldo_setores"
RELEVANT_SECTORS = "setor_relevante"
SEGMENTED = "empresas_segmentadas"
SCORED = "work/scored"
CLEANING_COUNTS = "reports/cleaning_row_counts"
ACTIVE_SUMMARY = "reports/segment_summary"
MARTS = "marts"
FINDINGS = "findings"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(df.sparkSession, path)


def run_extract(pipe: Pipeline, out: str) -> DataFrame:
    return write_and_read(pipe.extract, f"{out}/{EXTRACT}")


def from_stored_extract(pipe: Pipeline, out: str) -> Pipeline:
    """Write the extract once and return a pipeline whose later stages read it.

    Jobs that use the extract along several paths (marts, census, checks)
    then scan the registry once instead of once per path.
    """
    extract = run_extract(pipe, out)
    return Pipeline(
        pipe.spark, pipe.registry.source_dir, pipe.params, extract_table=extract,
        regional=pipe.regional,
    )


def from_stored_segmented(pipe: Pipeline, out: str) -> Pipeline:
    """Write the extract and the gold table once; later stages read the gold table."""
    pipe = from_stored_extract(pipe, out)
    seg = write_and_read(pipe.segmented, f"{out}/{SEGMENTED}")
    return Pipeline(
        pipe.spark, pipe.registry.source_dir, pipe.params, extract_table=pipe.extract,
        segmented_table=seg, regional=pipe.regional,
    )


def run_census(pipe: Pipeline, out: str) -> DataFrame:
    """Census of the uncleaned extract and its cleaned copy (relevant-sector table)."""
    census = write_and_read(pipe.census, f"{out}/{CENSUS}")
    write_table(clean.clean_sector_table(census), f"{out}/{RELEVANT_SECTORS}")
    return census


def run_segmented(pipe: Pipeline, out: str, with_census: bool = True) -> DataFrame:
    """Gold table plus its reports: cleaning counts and active rows per segment."""
    if not pipe.extract_is_stored:
        pipe = from_stored_extract(pipe, out)
    seg = write_and_read(pipe.segmented, f"{out}/{SEGMENTED}")
    write_table(clean.cleaning_row_counts(pipe.extract, pipe.params), f"{out}/{CLEANING_COUNTS}")
    write_table(segment.segment_summary(seg), f"{out}/{ACTIVE_SUMMARY}")
    if with_census:
        write_table(pipe.relevant_sectors, f"{out}/{RELEVANT_SECTORS}")
    return seg


def run_clean(pipe: Pipeline, out: str) -> DataFrame:
    """The cleaned extract, with the rows that cleaning loaded, kept and discarded."""
    if not pipe.extract_is_stored:
        pipe = from_stored_extract(pipe, out)
    write_table(clean.cleaning_row_counts(pipe.extract, pipe.params), f"{out}/{CLEANING_COUNTS}")
    return pipe.cleaned


def reports(scored: DataFrame, sectors: DataFrame, p: Params) -> tuple[dict, dict]:
    """The four reporting tables of a run, and its four dashboard files in their order."""
    leads, tam = score.qualified_leads(scored, p), market.tam_by_municipality(scored, p)
    tables = {
        "leads_qualificados": leads,
        "tam_por_municipio": tam,
        "setores_ranking": market.sector_ranking(sectors),
        "distribuicao_score": score.score_distribution_view(scored),
    }
    files = {
        "leads_qualificados": score.in_lead_order(leads),
        "tam_por_municipio": market.in_group_order(tam),
        "setores_ranking": market.in_sector_order(sectors),
        "distribuicao_score": scored,
    }
    return tables, files


def store_scored(pipe: Pipeline, out: str) -> tuple[Pipeline, DataFrame]:
    """The scored rows, computed once and stored, and the pipeline with its stored extract."""
    if not pipe.extract_is_stored:
        pipe = from_stored_extract(pipe, out)
    return pipe, write_and_read(pipe.scored, f"{out}/{SCORED}")


def run_score_and_publish(
    pipe: Pipeline, out: str, relevant_sectors: DataFrame | None = None, with_files: bool = True
) -> DataFrame:
    """Score once, then publish the four marts and the dashboard files in one step."""
    pipe, scored = store_scored(pipe, out)
    sectors = pipe.relevant_sectors if relevant_sectors is None else relevant_sectors
    tables, files = reports(scored, sectors, pipe.params)
    publish_marts(tables, f"{out}/{MARTS}", files if with_files else None)
    return read_table(pipe.spark, f"{out}/{MARTS}", "leads_qualificados")


def run_validate(pipe: Pipeline, out: str, segmented: DataFrame, leads: DataFrame) -> DataFrame:
    report = quality.validation_report(
        segmented, leads, pipe.registry.expected_ranges, pipe.params
    )
    return write_and_read(report, f"{out}/{FINDINGS}")
