"""Quality rules as weak supervision.

Each rule looks at one aspect of a text and votes that it is fine, votes that it
is junk, or abstains. How far a vote can be trusted is not set by hand: from how
the votes of all texts agree, expectation-maximisation estimates how often each
rule gives each vote to good and to bad texts, and Bayes' rule turns a text's votes
into the probability that it is good. A text with one poor mark against strong
ones is kept, where a chain of must-pass filters would lose it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.statistics import with_statistics
from callwatch.llm.tables import read, written

GOOD, BAD, ABSTAIN = 1, -1, 0
MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.3


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _low_is_good(value: Column, good: float, bad: float) -> Column:
    return F.when(value <= good, GOOD).when(value > bad, BAD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Votes over the columns of ``with_statistics``."""
    mean_length = _share("word_chars", "n_words")
    return {
        "symbols": _low_is_good(_share("n_symbols", "n_words"), 0.05, 0.2),
        "marked_words": _low_is_good(_share("n_marked_words", "n_words"), 0.05, 0.2),
        "bare_words": _low_is_good(_share("n_bare_words", "n_words"), 0.05, 0.2),
        "capitals": _low_is_good(_share("n_upper", "n_letters"), 0.15, 0.4),
        "exclamations": _low_is_good(_share("n_exclaims", "n_words"), 0.05, 0.2),
        "word_repeats": _low_is_good(_share("n_word_repeats", "n_words"), 0.05, 0.2),
        "repeated_windows": _low_is_good(_share("n_repeat_words", "n_words"), 0.1, MAX_REPEATED_SHARE),
        "repeated_lines": _low_is_good(_share("n_dup_lines", "n_lines"), 0.1, 0.3),
        "word_length": F.when(mean_length.between(3, 12), GOOD).when(mean_length.between(2, 16), ABSTAIN).otherwise(BAD),
        "length": F.when(F.col("n_words") >= 50, GOOD).when(F.col("n_words") < MIN_WORDS, BAD).otherwise(ABSTAIN),
    }


def estimate_votes(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and their counts.

    Returns the log-odds that a text is good before any vote, and for each rule
    what a vote of -1, 0 or 1 adds to them. Starts from the view that a text with
    any vote against it is bad; votes count as independent given the text's class.
    """
    if not len(votes):
        return 0.0, np.zeros((votes.shape[1], 3))
    given = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    good = np.where((votes == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(steps):
        weights = np.stack([counts * good, counts * (1 - good)])
        # One text of each class with each vote is added, so that nothing is certain.
        rates = np.einsum("cp,prv->crv", weights, given) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        prior = np.log((weights[0].sum() + 1) / (weights[1].sum() + 1))
        evidence = np.log(rates[0] / rates[1])
        updated = 1 / (1 + np.exp(-(prior + np.einsum("prv,rv->p", given, evidence))))
        done = np.abs(updated - good).max() < 1e-9
        good = updated
        if done:
            break
    return float(prior), evidence


def judged(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: ``row``, the text's statistics, ``votes`` (by rule) and
    ``posterior``, the probability that the text is good.

    The rules' reliability comes from the votes of all rows, counted by Spark per
    distinct pattern of votes. A null or empty text counts as a text without words.
    An empty table gives an empty result.
    """
    named = rules()
    votes = F.struct(*(vote.cast("int").alias(name) for name, vote in named.items()))
    marked = written(with_statistics(df, text, keep).withColumn("votes", votes), "quality-votes")
    # At most three to the number of rules; in practice some dozens.
    patterns = marked.groupBy("votes").count().collect()
    table = np.array([[*p["votes"]] for p in patterns], int).reshape(-1, len(named))
    prior, evidence = estimate_votes(table, np.array([p["count"] for p in patterns], float))
    odds = F.lit(prior)
    for name, (bad, none, good) in zip(named, evidence.tolist(), strict=True):
        vote = F.col(f"votes.{name}")
        odds += F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(none)
    return marked.withColumn("posterior", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept:
    not if it is very short or mostly repeats itself, else if the rules make it
    more likely good than bad."""
    found = judged(read(spark, tables_dir, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= 0.5)).alias("kept"),
        "posterior",
    )
