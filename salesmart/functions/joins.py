"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task; larger ones
# are joined with a shuffle (sort-merge or, under adaptive execution, whatever the
# runtime statistics favour).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when its row count is proven to be at most
    ``max_rows``; otherwise ``dim`` unchanged, so the join shuffles both sides.

    The count is one cheap action on the dimension alone; the fact side is not read.
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim
