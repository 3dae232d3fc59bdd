"""Refresh jobs for the dashboard and the BI report, the repair and upsert jobs, and SQL access.

The dashboard's four datasets and the BI report's six each come from one scan of the
serving table: a single grouping-sets aggregation computes, say, the overall,
per-month, per-sub-category and per-segment figures together (Spark expands each line
once per grouping set and aggregates map-side before the one shuffle). The small
aggregated result is checkpointed and split into the datasets.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, money, ratio_pct, round_away, ship_days
from salesmart.operators import repair, reports, upsert
from salesmart.operators.analytics import month_label
from salesmart.sources.storage import cut_lineage

log = logging.getLogger(__name__)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/")] + list(parts))
    return os.path.join(base, *parts)


def dashboard_datasets_one_scan(lines: DataFrame) -> dict[str, DataFrame]:
    """The four dashboard datasets from one grouping-sets aggregation of ``lines``."""
    year = F.year("order_date")
    month_key = F.concat(year.cast("string"), F.lit("-"), F.lpad(F.month("order_date").cast("string"), 2, "0"))
    display = F.concat(month_label(), F.lit(" "), year.cast("string"))
    days = ship_days()
    keyed = lines.select(
        month_key.alias("month_key"),
        display.alias("display_month"),
        "sub_category",
        "segment",
        "sales",
        "profit",
        days.alias("_days"),
    )
    agg = keyed.groupingSets(
        [[], ["month_key", "display_month"], ["sub_category"], ["segment"]],
        "month_key",
        "display_month",
        "sub_category",
        "segment",
    ).agg(
        F.grouping_id().alias("_gid"),
        exact_sum("sales").alias("_revenue"),
        exact_sum("profit").alias("_profit"),
        F.sum("_days").cast("decimal(28,0)").alias("_days_sum"),
        F.count("_days").alias("_days_n"),
    )
    small = cut_lineage(agg)
    keys = ["month_key", "display_month", "sub_category", "segment"]
    overall = _grouping_id(keys, [])
    monthly = _grouping_id(keys, ["month_key", "display_month"])
    by_sub = _grouping_id(keys, ["sub_category"])
    by_segment = _grouping_id(keys, ["segment"])
    kpis = _overall(small, overall).select(
        money(F.col("_revenue")).alias("total_revenue"),
        money(F.col("_profit")).alias("total_profit"),
        ratio_pct(F.col("_profit"), F.col("_revenue")).alias("profit_margin_pct"),
        round_away(F.try_divide(F.col("_days_sum"), F.col("_days_n")), 1).alias("avg_ship_days"),
    )
    monthly_sales = small.where(F.col("_gid") == monthly).select(
        "month_key", "display_month", money(F.col("_revenue")).alias("monthly_revenue")
    ).orderBy(F.col("month_key").asc_nulls_first())
    sub_profit = small.where(F.col("_gid") == by_sub).select(
        "sub_category", money(F.col("_profit")).alias("total_profit")
    ).orderBy(F.col("total_profit").desc(), "sub_category")
    segment_sales = small.where(F.col("_gid") == by_segment).select(
        "segment", money(F.col("_revenue")).alias("total_revenue")
    ).orderBy(F.col("total_revenue").desc(), "segment")
    return {
        "kpis": kpis,
        "monthly_sales": monthly_sales,
        "subcategory_profit": sub_profit,
        "segment_sales": segment_sales,
    }


def _overall(small: DataFrame, gid: int) -> DataFrame:
    """The overall grouping set's row; on empty input (no row at all) one row of nulls
    and zero counts, as a global aggregate gives. ``small`` is already materialised,
    so the check reads only the small aggregated result."""
    row = small.where(F.col("_gid") == gid)
    if row.isEmpty():
        return small.limit(0).unionByName(
            small.sparkSession.range(1).select(
                *[
                    (F.lit(0) if f.name.endswith("_n") else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in small.schema.fields
                ]
            )
        )
    return row


def _grouping_id(columns: list[str], grouped: list[str]) -> int:
    """Spark's grouping_id for a grouping set: a 1 bit for each column aggregated away,
    the first column being the most significant bit."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def report_datasets_one_scan(lines: DataFrame, years: Iterable[int] | None = None) -> dict[str, DataFrame]:
    """The BI report datasets from one grouping-sets aggregation of ``lines``.

    Equal to ``reports.report_datasets``, which runs one aggregation per dataset; here
    the serving table is read once, each line is expanded once per grouping set and
    aggregated map-side, and the small result is checkpointed and split. Segment
    shares take their denominator from the overall grouping set of the same result.
    """
    if years is not None:
        lines = reports.slice_years(lines, years)
    keys = ["order_year", "order_month", "category", "sub_category", "region", "state", "segment"]
    keyed = lines.select(
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        "category", "sub_category", "region", "state", "segment",
        "sales", "profit", "discount", ship_days().alias("_days"),
    )
    sets = {
        "kpi_cards": [],
        "monthly_trend": ["order_year", "order_month"],
        "subcategory_profit": ["category", "sub_category"],
        "geography_region": ["region"],
        "geography_state": ["state"],
        "segment_share": ["segment"],
    }
    agg = keyed.groupingSets(list(sets.values()), *keys).agg(
        F.grouping_id().alias("_gid"),
        exact_sum("sales").alias("_revenue"),
        exact_sum("profit").alias("_profit"),
        exact_sum("discount").alias("_discount_sum"),
        F.count("discount").alias("_discount_n"),
        F.sum("_days").cast("decimal(28,0)").alias("_days_sum"),
        F.count("_days").alias("_days_n"),
    )
    small = cut_lineage(agg)
    part = {name: small.where(F.col("_gid") == _grouping_id(keys, cols)) for name, cols in sets.items()}
    part["kpi_cards"] = _overall(small, _grouping_id(keys, []))
    revenue, profit = F.col("_revenue"), F.col("_profit")
    margin = ratio_pct(profit, revenue)
    discount = ratio_pct(F.col("_discount_sum"), F.col("_discount_n"))
    total = part["kpi_cards"].agg(F.max("_revenue")).scalar()

    def geography(name, level):
        return part[name].select(
            F.col(level).alias("location"),
            money(revenue).alias("total_revenue"),
            money(profit).alias("total_profit"),
            margin.alias("profit_margin_pct"),
            discount.alias("avg_discount_pct"),
        ).orderBy(F.col("total_revenue").desc(), "location")

    return {
        "kpi_cards": part["kpi_cards"].select(
            round_away(revenue, 0).alias("total_revenue"),
            round_away(profit, 0).alias("total_profit"),
            ratio_pct(profit, revenue, 1).alias("profit_margin_pct"),
            round_away(F.try_divide(F.col("_days_sum"), F.col("_days_n")), 1).alias("avg_ship_days"),
        ),
        "monthly_trend": part["monthly_trend"].select(
            "order_year",
            "order_month",
            money(revenue).alias("total_revenue"),
            money(profit).alias("total_profit"),
            F.coalesce(profit < 0, F.lit(False)).alias("is_loss_month"),
        ).orderBy("order_year", "order_month"),
        "subcategory_profit": part["subcategory_profit"].select(
            "category", "sub_category", money(profit).alias("total_profit")
        ).orderBy(F.col("total_profit").desc(), "category", "sub_category"),
        "geography_region": geography("geography_region", "region"),
        "geography_state": geography("geography_state", "state"),
        "segment_share": part["segment_share"].select(
            "segment",
            money(revenue).alias("total_revenue"),
            ratio_pct(revenue, total).alias("revenue_share_pct"),
        ).orderBy(F.col("total_revenue").desc(), "segment"),
    }


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each dataset as Parquet under ``out_dir/<name>`` (overwriting) and return
    (dataset, path, rows) as read back."""
    listing = []
    for name, df in datasets.items():
        path = _join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        listing.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(listing, "dataset string, path string, rows bigint")


def dashboard_refresh(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the four dashboard datasets from one read of ``lines``."""
    return write_datasets(lines.sparkSession, dashboard_datasets_one_scan(lines), out_dir)


def bi_report_refresh(lines: DataFrame, out_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Write the BI report datasets from one read of ``lines``, restricted to ``years``
    when given (the filter is applied before the aggregation; on the serving table it
    prunes partitions)."""
    return write_datasets(lines.sparkSession, report_datasets_one_scan(lines, years), out_dir)


def run_sql(lines: DataFrame, statement: str, view: str = "sales") -> DataFrame:
    """Run caller-supplied Spark SQL with ``lines`` exposed as the view ``sales``."""
    lines.createOrReplaceTempView(view)
    return lines.sparkSession.sql(statement)


# --------------------------------------------------------------------------- repair


def repair_job(lines: DataFrame, geography: DataFrame, customers: DataFrame, product_catalog: DataFrame,
               out_dir: str) -> DataFrame:
    """Write the lines with repaired labels (``order_lines``) and the number of values
    repaired per column (``repair_counts``), and return the lines as stored."""
    spark = lines.sparkSession
    repaired = repair.repair_order_lines(lines, geography, customers, product_catalog)
    path = _join(out_dir, "order_lines")
    repaired.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(repaired.schema).parquet(path)
    counts = repair.repair_counts(stored).collect()  # one row for each repaired column
    spark.createDataFrame(counts).coalesce(1).write.mode("overwrite").parquet(_join(out_dir, "repair_counts"))
    log.info("values repaired: %s", {r["column_name"]: r["repaired_values"] for r in counts})
    return stored


# --------------------------------------------------------------------------- upsert


def upsert_job(updates: DataFrame, out_dir: str, current_path: str | None = None,
               conflicts_path: str | None = None, merge_id: int = 1) -> dict:
    """Merge ``updates`` into the serving table at ``current_path`` (none: empty).

    Stores the updates first, as a merge reads them several times. Writes the merged table
    to a new folder (never over the table being read), the conflicting versions and the
    rejected rows (no row id) beside it, and records one row per merge in the load audit
    table with rows inserted, updated and removed.
    Returns the paths written.
    """
    spark = updates.sparkSession
    current = spark.read.parquet(current_path) if current_path else None
    previous_conflicts = spark.read.parquet(conflicts_path) if conflicts_path else None
    updates_path = _join(out_dir, f"updates_{merge_id:06d}")
    updates.write.mode("overwrite").parquet(updates_path)
    stored = spark.read.schema(updates.schema).parquet(updates_path)
    result = upsert.merge(current, stored, previous_conflicts)
    table_path = _join(out_dir, f"table_{merge_id:06d}")
    new_conflicts = _join(out_dir, f"conflicts_{merge_id:06d}")
    rejected_path = _join(out_dir, f"rejected_{merge_id:06d}")
    result.table.write.mode("overwrite").parquet(table_path)
    result.conflicts.write.mode("overwrite").parquet(new_conflicts)
    result.rejected.write.mode("overwrite").parquet(rejected_path)
    merged = spark.read.parquet(table_path)
    audit = upsert.merge_audit(current, merged).select(
        F.lit(merge_id).alias("merge_id"), F.current_timestamp().alias("merged_at"), "*"
    )
    # One partition per merge, replaced on a rerun of the same merge: a retried job
    # leaves one audit row, not two.
    (
        audit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("merge_id")
        .parquet(_join(out_dir, "load_audit"))
    )
    return {
        "table": table_path,
        "conflicts": new_conflicts,
        "rejected": rejected_path,
        "audit": _join(out_dir, "load_audit"),
    }
