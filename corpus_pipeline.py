"""From raw documents to a training mix, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.common import table, written
from tributary.llm.decontaminate import clean_documents
from tributary.llm.lines import drop_repeated_lines
from tributary.llm.mixing import mix
from tributary.llm.quality import good_documents
from tributary.llm.simhash import one_per_group


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that stand in many documents from all but one, and count characters anew."""
    kept = drop_repeated_lines(docs)
    return kept.selectExpr(*("cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return clean_documents(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Say how often each document is seen in training; those never drawn go."""
    return mix(docs).where("copies > 0")


STAGES = [("quality", keep_good), ("lines", drop_lines), ("near-duplicates", drop_copies), ("benchmark", drop_leaks), ("mixing", mix_sources)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before wrote."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
