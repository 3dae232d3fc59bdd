"""Merging cleaned export rows into a serving table keyed by ``row_id``.

For every row id the version with the latest ``loaded_at`` wins; among versions with
the same ``loaded_at``, the one whose ``export_file`` sorts last. When versions still
tie but differ in some column the row id is a conflict: it is set aside, with all its
tied versions, and is absent from the table. Rows without a row id are rejected.

The resolution is two grouped aggregations and no window, so a row id restated millions of
times costs one partial row per input partition. The first, of fingerprints alone, finds the
row ids in conflict: those whose latest versions have a largest fingerprint that is not also
their smallest. The second keeps the latest version of every other row id, and shuffles
nothing but the rows themselves.

Merging is idempotent, and applying batches in ``loaded_at`` order gives the table
that one merge of all rows gives, provided each merge also receives the conflicts
set aside by the previous one (``merge`` does, through ``MergeResult.conflicts``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.joins import broadcast_if_small
from salesmart.functions.rows import fingerprints
from salesmart.operators.cleaning import CLEAN_RAW_EXPORT_SQL
from salesmart.sources.storage import cut_lineage
from salesmart.sources.tables import CLEANED_COLUMNS

KEY = "row_id"
UPSERT_COLUMNS = ["row_id", "export_file", "loaded_at"] + [
    c for c in CLEANED_COLUMNS if c not in ("row_id", "export_file", "loaded_at")
]


@dataclass
class MergeResult:
    table: DataFrame
    conflicts: DataFrame
    rejected: DataFrame


def resolve_versions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winning version per row id and the row ids whose latest versions conflict.

    Returns (winners, conflicting versions); both have the upsert column order.
    """
    version = ["loaded_at", "export_file"]
    rest = [c for c in UPSERT_COLUMNS if c not in (KEY, *version)]
    keyed = rows.where(F.col(KEY).isNotNull()).select(*UPSERT_COLUMNS)
    one, other = fingerprints(*[F.col(c) for c in rest])
    # Of the latest versions, the largest fingerprint and (inverted) the smallest.
    marks = keyed.groupBy(KEY).agg(
        F.max(F.struct(*version, one.alias("one"), other.alias("other"))).alias("_high"),
        F.max(F.struct(*version, F.bitwise_not(one).alias("one"), F.bitwise_not(other).alias("other"))).alias("_low"))
    agreed = ((F.col("_high.one") == F.bitwise_not(F.col("_low.one")))
              & (F.col("_high.other") == F.bitwise_not(F.col("_low.other"))))
    conflicted = broadcast_if_small(cut_lineage(marks.where(~agreed).select(
        F.col(KEY).alias("_key"), F.col("_high.loaded_at").alias("_at"), F.col("_high.export_file").alias("_file"))))

    latest = keyed.groupBy(KEY).agg(F.max(F.struct(*version, *rest)).alias("_top"))
    winners = latest.join(conflicted, F.col(KEY) == F.col("_key"), "left_anti").select(KEY, "_top.*").select(*UPSERT_COLUMNS)

    # Rows read from files may lack the arrival time, so nulls are equal here.
    same_version = F.col("loaded_at").eqNullSafe(F.col("_at")) & F.col("export_file").eqNullSafe(F.col("_file"))
    conflicts = keyed.join(conflicted, (F.col(KEY) == F.col("_key")) & same_version, "left_semi")
    return winners, conflicts


def merge(current: DataFrame | None, updates: DataFrame,
          previous_conflicts: DataFrame | None = None) -> MergeResult:
    """The serving table after merging ``updates`` into ``current``."""
    incoming = updates.select(*UPSERT_COLUMNS)
    rejected = incoming.where(F.col(KEY).isNull())
    pool = incoming
    for extra in (current, previous_conflicts):
        if extra is not None:
            pool = pool.unionByName(extra.select(*UPSERT_COLUMNS))
    winners, conflicts = resolve_versions(pool)
    return MergeResult(table=winners, conflicts=conflicts, rejected=rejected)


def merge_audit(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: rows inserted (new row ids) and updated (row ids whose row changed).

    Computed by one aggregation over both tables keyed by row id, comparing a 64-bit
    hash of each row, so no row id is joined against a hot partner.
    """
    digest = F.xxhash64(*[F.col(c) for c in UPSERT_COLUMNS])
    tagged = after.select(KEY, F.lit(1).alias("_side"), digest.alias("_h"))
    if before is not None:
        tagged = tagged.unionByName(before.select(KEY, F.lit(0).alias("_side"), digest.alias("_h")))
    per_key = tagged.groupBy(KEY).agg(
        F.max(F.when(F.col("_side") == 0, 1)).alias("_old"),
        F.max(F.when(F.col("_side") == 1, 1)).alias("_new"),
        F.max(F.when(F.col("_side") == 0, F.col("_h"))).alias("_old_h"),
        F.max(F.when(F.col("_side") == 1, F.col("_h"))).alias("_new_h"),
    )
    return per_key.agg(
        F.count_if(F.col("_new").isNotNull() & F.col("_old").isNull()).alias("rows_inserted"),
        F.count_if(
            F.col("_new").isNotNull() & F.col("_old").isNotNull() & (F.col("_old_h") != F.col("_new_h"))
        ).alias("rows_updated"),
        F.count_if(F.col("_new").isNull() & F.col("_old").isNotNull()).alias("rows_removed"),
    )


# The merge of all cleaned rows stated in DuckDB SQL: the latest versions per row id,
# kept when they agree.
MERGE_CLEANED_SQL = f"""
WITH c AS ({CLEAN_RAW_EXPORT_SQL}),
latest AS (
  SELECT * FROM c WHERE row_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, export_file DESC) = 1),
d AS (SELECT DISTINCT * FROM latest)
SELECT {", ".join(UPSERT_COLUMNS)} FROM d
WHERE row_id IN (SELECT row_id FROM d GROUP BY row_id HAVING count(*) = 1)
"""
