"""Prepare a document corpus for training: five stages from raw documents to piece ids.

Each stage takes (spark, documents, folder of tables) and returns the documents that
go on, with the same columns; the last one adds the piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwatch.llm.decontamination import without_benchmark_items
from callwatch.llm.fuzzy_lines import without_repeated_lines
from callwatch.llm.near_duplicates import without_near_duplicates
from callwatch.llm.quality_classifier import good_documents
from callwatch.llm.sentence_pieces import with_pieces
from callwatch.llm.tables import read, scratch, written

STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("piece encoding", with_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every stage starts from its predecessor's written table."""
    return STAGES[-1][1](spark, _after(STAGES[:-1], spark, sf_dir), sf_dir)


def _after(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """The written documents after some stages. What a stage started from and wrote on its way is removed behind it."""
    if not stages:
        return read(spark, sf_dir, "documents")
    name, stage = stages[-1]
    with scratch(spark):
        return written(stage(spark, _after(stages[:-1], spark, sf_dir), sf_dir), name.replace(" ", "-"), keep=True)
