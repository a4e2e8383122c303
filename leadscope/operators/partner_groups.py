"""Groups of company roots linked by shared partners (connected components).

Roots and partner identities form a bipartite graph. Labels propagate by the
minimum in alternating aggregations (identity <- its roots, root <- its
identities). Each round also lets all roots sharing a label take the
smallest candidate any of them found (tree hooking) and jumps every label to
its label's label (pointer jumping), so long chains collapse in few rounds;
rounds repeat until no label changes. No pair of roots is ever emitted: a
partner shared by a million companies is one group key whose minimum is
combined map-side. The label table is checkpointed every round to keep the
lineage short. So is every table of one row per key before it is joined to the
rows of that key: both sides then arrive by a shuffle of their own, and adaptive
execution can deal the rows of a huge group or a ubiquitous partner to several tasks.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.session import cut_lineage
from leadscope.sources.registry import scan_partners

log = logging.getLogger(__name__)

# Masked id of a partner with no personal id: it identifies nobody.
NO_ID = "***000000**"


class NotConvergedError(RuntimeError):
    """Label propagation did not settle within the allowed rounds."""


def partner_links(partners: DataFrame) -> DataFrame:
    """Distinct (root, partner identity) pairs; identity = id text and name, both non-null."""
    cpf, name = F.col("cnpj_cpf_socio"), F.col("nome_socio")
    return (
        partners.filter(cpf.isNotNull() & name.isNotNull() & (cpf != F.lit(NO_ID)))
        .select("cnpj_basico", cpf.alias("_pid_doc"), name.alias("_pid_name"))
        .distinct()
    )


def partner_company_groups(partners: DataFrame, max_rounds: int = 200) -> DataFrame:
    """One row per distinct root: ``grupo`` (smallest root of its group) and its size."""
    ident = ["_pid_doc", "_pid_name"]
    links = partner_links(partners)
    # Only an identity found at two or more roots links anything; the rounds
    # run over those links, and every other root is a group of its own.
    shared = cut_lineage(
        links.groupBy(*ident)
        .agg(F.count(F.lit(1)).alias("_roots"))
        .filter(F.col("_roots") >= 2)
        .select(*ident)
    )
    links = links.join(shared, ident, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    labels = cut_lineage(
        links.select("cnpj_basico").distinct().withColumn("grupo", F.col("cnpj_basico"))
    )
    for round_no in range(1, max_rounds + 1):
        ident_label = cut_lineage(
            links.join(labels, "cnpj_basico")
            .groupBy(*ident)
            .agg(F.min("grupo").alias("_ilabel"))
        )
        candidate = (
            links.join(ident_label, ident)
            .groupBy("cnpj_basico")
            .agg(F.min("_ilabel").alias("_cand"))
        )
        # Tree hooking: every root whose label is L may take the smallest
        # candidate found by any root labelled L, so whole trees move at once.
        with_cand = labels.join(candidate, "cnpj_basico", "left").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        tree = cut_lineage(with_cand.groupBy("grupo").agg(F.min("_cand").alias("_tree")))
        stepped = (
            with_cand.join(tree, "grupo", "left")
            .select(
                "cnpj_basico",
                F.least(
                    F.col("grupo"),
                    F.coalesce(F.col("_cand"), F.col("grupo")),
                    F.coalesce(F.col("_tree"), F.col("grupo")),
                ).alias("grupo"),
                F.col("grupo").alias("_old"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Pointer jumping: a root takes the label of its label, if smaller.
        parent = stepped.select(F.col("cnpj_basico").alias("_p"), F.col("grupo").alias("_pg"))
        jumped = F.least(F.col("grupo"), F.coalesce(F.col("_pg"), F.col("grupo")))
        updated = cut_lineage(
            stepped.join(parent, stepped["grupo"] == parent["_p"], "left").select(
                "cnpj_basico", jumped.alias("grupo"), (jumped < F.col("_old")).alias("_moved")
            )
        )
        stepped.unpersist()
        with_cand.unpersist()
        moved = updated.filter(F.col("_moved")).limit(1).count()
        log.info("partner groups: round %d, labels still moving: %s", round_no, bool(moved))
        labels = updated.drop("_moved")
        if moved == 0:
            break
    else:
        links.unpersist()
        raise NotConvergedError(f"partner groups still changing after {max_rounds} rounds")
    links.unpersist()
    roots = scan_partners(partners).distinct()
    labels = roots.join(labels, "cnpj_basico", "left").select(
        "cnpj_basico", F.coalesce(F.col("grupo"), F.col("cnpj_basico")).alias("grupo")
    )
    sizes = cut_lineage(labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamanho_grupo")))
    return labels.join(sizes, "grupo").select("cnpj_basico", "grupo", "tamanho_grupo")
