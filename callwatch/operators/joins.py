"""Size-checked broadcast and the disposition enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.sources.lookup import lookup_pairs

# Largest side, in rows, that is ever broadcast; above it Spark plans a
# shuffle join (and adaptive execution may still pick a broadcast).
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most
    ``max_rows`` rows. The check reads at most max_rows + 1 rows, of
    ``bound_by`` when given: a frame known to have at least as many rows as
    ``df`` (its input before a distinct or filter), which is cheaper to count."""
    if df.isStreaming:
        return df
    n = (bound_by if bound_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(
    calls: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    on: str = "disposition",
    lookup_key: str = "disposition_code",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach the lookup's description to each call by exact code match.

    ``how="left"`` keeps calls with a null or unknown code (null description);
    ``how="inner"`` keeps only calls with a known code. Distinct lookup pairs
    are used, so a repeated lookup row does not inflate counts, while a code
    with two descriptions matches twice. Works for batch and streaming calls
    (stream-static join; stateless).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    pairs = lookup_pairs(lookup).withColumnRenamed(lookup_key, on)
    return calls.join(bounded_broadcast(pairs, max_broadcast_rows, bound_by=lookup), on=on, how=how)
