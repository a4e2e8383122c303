"""Parquet stage tables, and the reporting marts with their dashboard files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.sources.csv import write_csv
from leadscope.sources.versions import complete, latest_version, new_version

# The four reporting tables and what each holds.
MART_TABLES = (
    "leads_qualificados",   # one best qualified row per company root
    "tam_por_municipio",    # addressable market per municipality and segment
    "setores_ranking",      # census rows ranked across municipalities
    "distribuicao_score",   # twelve-column projection of every scored row
)
AGGREGATE_TABLES = ("tam_por_municipio", "setores_ranking")
#: Folder of the dashboard files within a version of the marts.
FILES = "csv"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` in one step; return the version written."""
    version = new_version(path)
    if partition_by:
        # Tasks of even size: a large state is split, small ones share a task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(version)
    complete(df.sparkSession, version)
    return version


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """The latest complete table at ``path``, or the table ``name`` of those published there."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(f"{version}/{name}" if name else version)


def publish(tables: dict[str, DataFrame], target: str, files: dict[str, DataFrame] | None = None) -> None:
    """Replace all tables, and all CSV ``files``, under ``target`` in one step.

    Readers see the last run's until everything is written, so what they read is
    always from one run.
    """
    spark = next(iter((tables | (files or {})).values())).sparkSession
    version = new_version(target)
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
    for name, df in (files or {}).items():
        write_csv(df, f"{version}/{FILES}/{name}", byte_order_mark=True)
    complete(spark, version)


def dashboard_file(spark: SparkSession, target: str, name: str) -> str:
    """Folder of the CSV files ``name`` that were published last under ``target``."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published at {target}")
    return f"{version}/{FILES}/{name}"


def mart_counts(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, row_count) of the reporting tables as they stand under ``target``."""
    return reduce(DataFrame.unionByName, (
        read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_TABLES
    ))


def publish_marts(
    tables: dict[str, DataFrame], target: str, files: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Replace the four reporting tables, and any dashboard files, together; return the counts read back."""
    publish({name: tables[name] for name in MART_TABLES}, target, files)
    return mart_counts(next(iter(tables.values())).sparkSession, target)


def publish_aggregates(spark: SparkSession, source: str, target: str) -> None:
    """Copy the market-size and census-ranking tables from ``source`` to ``target``."""
    publish({name: read_table(spark, source, name) for name in AGGREGATE_TABLES}, target)
