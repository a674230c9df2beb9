"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a side may have to be broadcast by :func:`broadcast_if_small`.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for both
    small lookups and large tables.  Beyond the bound the side is returned
    unhinted and the planner (with AQE's runtime sizes) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
