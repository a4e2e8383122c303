"""Regional extract: active head offices in the target geography, with company
attributes, partner counts and municipality names.

Shuffle layout: the selected sites, the companies and the partner counts all
meet on ``cnpj_basico``. Partner rows are first restricted to the selected roots, then
reduced to one count per root *before* they meet the sites, with map-side partial
aggregation, so a root with a huge partner list never lands whole in one task.
The target geography is a small dimension, which the planner broadcasts by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope import schemas
from leadscope.functions.codes import normalize_municipality_code, strip_blanks
from leadscope.params import Params
from leadscope.sources.registry import scan_companies, scan_sites

UNKNOWN_MUNICIPALITY = "OUTROS"
_CODE = "_municipio_code"


def target_codes(dim: DataFrame, p: Params) -> DataFrame:
    """Normalised tax-authority code -> municipality name, one row per code.

    Namesakes in different states keep their own codes and share the name.
    """
    return (
        dim.select(normalize_municipality_code("rf").alias(_CODE), "municipio_nome")
        .groupBy(_CODE)
        .agg(F.min("municipio_nome").alias("municipio_nome"))
    )


def head_offices(sites: DataFrame, p: Params) -> DataFrame:
    """Sites whose raw status and head-office flag equal the parameters exactly.

    Both predicates compare the stored column with a literal, so they reach the
    Parquet scan as pushed filters.
    """
    return sites.filter(
        (F.col("matriz_filial") == F.lit(p.head_office_flag))
        & (F.col("situacao_cadastral") == F.lit(p.extract_status))
    )


def filter_region_head_offices(sites: DataFrame, dim: DataFrame, p: Params) -> DataFrame:
    """Active head offices whose municipality code, stripped of blanks and leading
    zeros, is a target code. All site columns, repeats kept."""
    codes = target_codes(dim, p)
    return head_offices(sites, p).join(
        codes.select(_CODE),
        normalize_municipality_code(sites["municipio"]) == codes[_CODE],
        "left_semi",
    )


def exclude_legal_forms(companies: DataFrame, p: Params) -> DataFrame:
    """Companies whose raw legal form is non-null and none of the excluded codes
    (compared as raw text, so '03085' and ' 3085' stay)."""
    nat = F.col("natureza_juridica")
    return companies.filter(nat.isNotNull() & ~nat.isin(*p.excluded_legal_forms))


def exclude_legal_forms_keep_null(df: DataFrame, p: Params) -> DataFrame:
    """Strip the legal form, then drop excluded codes; a null legal form stays."""
    if "natureza_juridica" not in df.columns:
        return df
    df = df.withColumn("natureza_juridica", strip_blanks("natureza_juridica"))
    nat = F.col("natureza_juridica")
    return df.filter(nat.isNull() | ~nat.isin(*p.excluded_legal_forms))


def distinct_roots(selected_sites: DataFrame) -> DataFrame:
    """Distinct company roots of the selected sites."""
    return selected_sites.select("cnpj_basico").distinct()


def semi_join_selected_roots(table: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of ``table`` whose root is selected; no row is multiplied."""
    return table.join(roots, "cnpj_basico", "left_semi")


def partner_counts(partners: DataFrame) -> DataFrame:
    """Distinct partner rows per root (rows, not people; exact copies count once).

    The distinct spreads a root's rows over tasks by all columns; the count per
    root is then combined map-side before its shuffle.
    """
    return (
        partners.distinct()
        .groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("qtd_socios"))
    )


def join_partner_counts(sites: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach ``qtd_socios``; 0 when the root has no partner rows."""
    return sites.join(counts, "cnpj_basico", "left").withColumn(
        "qtd_socios", F.coalesce(F.col("qtd_socios"), F.lit(0).cast("long"))
    )


def join_sites_companies(sites: DataFrame, companies: DataFrame) -> DataFrame:
    """Sites with their company attributes; sites without a company disappear.

    Companies equal in root are copies and sites equal in id are copies, so
    whole-row ``distinct`` (a hash aggregate) keeps one row per key.
    """
    comp = companies.select("cnpj_basico", *schemas.COMPANY_ATTRIBUTES).distinct()
    return sites.distinct().join(comp, "cnpj_basico", "inner")


def lookup_municipality(sites: DataFrame, dim: DataFrame, p: Params) -> DataFrame:
    """Add ``municipio_nome`` by normalised code, else 'OUTROS'.

    A raw code equal to a dimension code also matches after normalisation, so
    the normalised join covers the exact-match fallback as well.
    """
    codes = target_codes(dim, p)
    named = sites.join(
        codes, normalize_municipality_code(sites["municipio"]) == codes[_CODE], "left"
    ).drop(_CODE)
    return named.withColumn(
        "municipio_nome", F.coalesce(F.col("municipio_nome"), F.lit(UNKNOWN_MUNICIPALITY))
    )


def extract_companies(
    sites: DataFrame,
    companies: DataFrame,
    partners: DataFrame,
    dim: DataFrame | None,
    p: Params,
) -> DataFrame:
    """The regional extract: one row per selected site, 23 columns.

    With ``dim=None`` there is no regional filter (every active head office of
    the country) and ``municipio_nome`` is null.

    For a region, the selected roots (a second scan, of four site columns) restrict the
    partners before these are counted, so the rest of the country is never shuffled.
    """
    sel = head_offices(scan_sites(sites), p).drop("matriz_filial")
    if dim is not None:
        codes = target_codes(dim, p)
        sel = sel.join(
            codes, normalize_municipality_code(sel["municipio"]) == codes[_CODE], "inner"
        ).drop(_CODE)
        partners = semi_join_selected_roots(
            partners, distinct_roots(filter_region_head_offices(sites, dim, p))
        )
    else:
        sel = sel.withColumn("municipio_nome", F.lit(None).cast("string"))
    comp = exclude_legal_forms(scan_companies(companies), p)
    # Copies of a site or of a company give copies of the joined row; a
    # whole-row distinct (hash aggregate, combined map-side) keeps one.
    joined = sel.join(comp, "cnpj_basico", "inner").distinct()
    out = join_partner_counts(joined, partner_counts(partners))
    return out.select(*schemas.EXTRACT_COLUMNS)


def count_by_municipality(extract: DataFrame) -> DataFrame:
    """Rows per municipality name with a 1-based size rank (ties by name).

    The rank runs over the aggregate, one row per municipality, never over
    site rows.
    """
    counts = (
        extract.filter(F.col("municipio_nome").isNotNull())
        .groupBy("municipio_nome")
        .agg(F.count(F.lit(1)).alias("quantidade"))
    )
    w = Window.orderBy(F.desc("quantidade"), F.asc("municipio_nome"))
    return counts.withColumn("posicao", F.row_number().over(w))
