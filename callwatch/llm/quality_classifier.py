"""A quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned features, all nodes of a level at once.
A finished model is a few small arrays (complete binary trees, node k's children
at 2k+1 and 2k+2), which a batch of documents walks down together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from callwatch.llm import textblocks as tb
from callwatch.llm.statistics import COUNTS, describe, with_statistics
from callwatch.llm.tables import held_out, read

#: Labelled documents to learn from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: A score from here on predicts a good document.
THRESHOLD = 0.3


class Trees(NamedTuple):
    """``feature`` and ``cut``: trees x inner nodes; ``leaf``: trees x leaves; values above a cut go right."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        rows, each = np.arange(len(features))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(features), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (features[rows, self.feature[each, node]] > self.cut[each, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[each, node - inner].sum(axis=1))))


def features(counts: list[np.ndarray]) -> np.ndarray:
    """Ratios that do not depend on a text's length, and its length."""
    c = dict(zip(COUNTS, (np.asarray(x, float) for x in counts), strict=True))
    words, lines, letters, chars = (np.maximum(c[k], 1) for k in ("n_words", "n_lines", "n_letters", "n_chars"))
    by_word = ["word_chars", "n_symbols", "n_repeat_words", "n_distinct_words", "n_word_repeats", "n_exclaims", "n_stops", "n_marked_words", "n_bare_words"]
    return np.column_stack([
        *(c[k] / words for k in by_word),
        c["n_dup_lines"] / lines, c["n_words"] / lines, c["n_upper"] / letters,
        c["n_letters"] / chars, c["n_digits"] / chars, np.log1p(c["n_words"]),
    ])


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, bins: int = 64, rate: float = 0.15) -> Trees:
    """Boost ``trees`` trees on the logistic loss. Without rows the model scores 0.5 everywhere,
    with one label only it scores close to that label."""
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log((y.sum() + 0.5) / ((1 - y).sum() + 0.5))))
    if not len(y):
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(e, v) for e, v in zip(edges, x.T, strict=True)])
    width = x.shape[1]
    cells = binned + np.arange(width) * bins
    margin = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for v in (slope, bend))
            gain = g**2 / (h + 1) + (g[:, :, -1:] - g) ** 2 / (h[:, :, -1:] - h + 1) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + 1)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            column, place = best // (bins - 1), best % (bins - 1)
            worth = gain[np.arange(nodes), column, place] > 1e-6
            model.feature[t, first : first + nodes] = column
            model.cut[t, first : first + nodes] = np.where(worth, edges[column, place], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += model.leaf[t, leaf]
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``label`` (0 or 1) from the labelled documents outside the held-out fifth.

    Only the statistics of at most ``max_rows`` labelled documents reach the driver;
    a larger label table is thinned by a hash of the id. An id with several labels
    counts by their mean; null ids and labels are left out.
    """
    wanted = (
        labels.where(F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # Bounded by max_rows.
    chosen = documents.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    rows = with_statistics(chosen, keep=["label"]).select("row.label", *COUNTS).toPandas()
    return fit(features([rows[k].to_numpy() for k in COUNTS]), rows["label"].to_numpy(float))


def scored(df: DataFrame, model: Trees, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row`` and ``score``, the probability that the whole
    text is good. A null text scores like an empty one."""

    def score(block: tb.Block) -> list[pa.Array]:
        return [pa.array(model.scores(features(describe(block))))]

    return tb.map_texts(df, text, keep or df.columns, [StructField("score", DoubleType())], score)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from a model of the labelled ones, and the predicted label."""
    documents = read(spark, tables_dir, "documents")
    model = train(documents, read(spark, tables_dir, "labels"))
    return scored(documents, model, keep=["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents predicted to be good, with all their columns."""
    model = train(documents, read(spark, tables_dir, "labels"))
    return scored(documents, model).where(F.col("score") >= THRESHOLD).select("row.*")
