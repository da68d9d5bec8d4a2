"""All stages of the corpus pipeline on a small corpus with null, empty and repeated texts; removal of intermediate tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callwatch.llm.tables import numbered, scratch, written
from callwatch.session import shared_dir
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: real documents, and some of them again next to documents without text."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = data_dir("sf0.001")
    documents = spark.read.parquet(f"{given}/documents.parquet")
    good = spark.read.parquet(f"{given}/labels.parquet").where("quality = 1").select("doc_id").limit(3)
    again = documents.join(good, "doc_id").withColumn("doc_id", F.col("doc_id") + 1_000_000).select(*documents.columns)
    empty = again.withColumn("doc_id", F.col("doc_id") * 2)
    parts = [documents, again, empty.withColumn("text", F.lit(None).cast("string")), empty.withColumn("text", F.lit(""))]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    whole.withColumn("row", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_keeps_the_columns_and_drops_copies(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = documents.columns, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        documents = written(stage(spark, documents, tables), "stage")
        counts.append(documents.count())
        assert documents.columns == columns + (["piece_ids"] if name == "piece encoding" else [])
        assert documents.where("row != 'clash'").isEmpty()
    assert counts == sorted(counts, reverse=True) and counts[-1] > 50
    texts = documents.groupBy(F.coalesce("text", F.lit("")).alias("text")).count()
    assert texts.where("count > 1").isEmpty()
    assert documents.where("text != '' AND size(piece_ids) = 0").isEmpty()


def test_an_empty_corpus_stays_empty(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables).count() == 0


def test_tables_of_finished_stages_are_removed(spark, tables, monkeypatch):
    def stage(spark, documents, folder):
        return numbered(documents).drop("row_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first of two", stage), ("second of two", stage), ("last", lambda spark, documents, folder: documents)])
    folder = os.path.join(shared_dir(spark), "runs")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    found = corpus_pipeline.run(spark, tables)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["second-of-two"]
    assert found.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_scratch_tables_are_removed_at_the_end(spark):
    with scratch(spark):
        passing = written(spark.range(3), "passing")
        kept = written(passing, "kept", keep=True)
        paths = [df.inputFiles()[0].removeprefix("file://") for df in (passing, kept)]
        assert all(map(os.path.exists, paths))
    assert [os.path.exists(p) for p in paths] == [False, True]
    assert kept.count() == 3
