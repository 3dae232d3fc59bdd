"""Reproducible synthetic order data of any size, generated as Spark jobs.

Every random draw is a pure function of (seed, purpose, row number), computed with a
64-bit hash, so the same seed and size give the same rows whatever the cluster layout,
partition count or task retries. Rows start from ``spark.range`` and grow by joins and
``explode``; nothing is built on the driver.

* Weighted choices (segments, ship modes) join each draw to the dimension's cumulative
  weight intervals; the dimension is broadcast after its size is checked.
* Uniform picks from a table that grows with the data (customers) give the table a
  dense row index (range partitioning, no global window) and equi-join on the drawn
  index.
* Distinct products per order are drawn without replacement by sequential selection:
  the j-th draw picks among the N - j products not yet taken, which keeps every set of
  products equally likely without enumerating order x product pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import broadcast_if_small
from salesmart.functions.rows import with_row_index

DEFAULT_SEED = 42

# Invented given names and family names for synthetic customers.
FIRST_NAMES = (
    "Alva", "Brin", "Cato", "Dara", "Elin", "Fenn", "Gala", "Hale", "Ines", "Jory",
    "Kael", "Lise", "Mira", "Nils", "Orla", "Pell", "Quin", "Rhea", "Sten", "Tova",
    "Ulla", "Vane", "Wren", "Yara",
)
LAST_NAMES = (
    "Ardane", "Belmor", "Corvik", "Dunhal", "Eskel", "Farrow", "Grell", "Hastor",
    "Ivren", "Jolt", "Kessal", "Lunde", "Marrow", "Norvik", "Oskar", "Pryde",
    "Quell", "Rasmor", "Selby", "Tarrant", "Ulven", "Vossel", "Wendt", "Yorke",
)

# Lines per order and their probabilities.
LINES_PER_ORDER_WEIGHTS = (0.45, 0.30, 0.15, 0.07, 0.03)
QUANTITY_RANGE = (1, 14)
DISCOUNT_MEAN = 0.10
DISCOUNT_RANGE = (0.0, 0.8)
MARGIN_SD = 0.08
DISCOUNT_MARGIN_FACTOR = 0.7
POSTAL_RANGE = (10000, 99999)
DEFAULT_DATE_RANGE = ("2019-01-01", "2022-12-31")

_MASK53 = (1 << 53) - 1


def uniform(seed: int, purpose: str, *ids: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, the purpose and the row ids."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, purpose: str, *ids: Column) -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, purpose + ":a", *ids)
    u2 = uniform(seed, purpose + ":b", *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def uniform_int(u: Column, low: Column | int, high: Column | int) -> Column:
    """Integer uniform in [low, high], both ends included, from a uniform draw."""
    low = F.lit(low) if isinstance(low, int) else low
    high = F.lit(high) if isinstance(high, int) else high
    return (low + F.floor(u * (high - low + 1))).cast("int")


def round2(x: Column) -> Column:
    return F.round(x, 2)


def cumulative_intervals(dim: DataFrame, key: str, weight: str = "weight") -> DataFrame:
    """The dimension with [_lo, _hi) intervals of its normalised cumulative weights.

    The last interval ends above 1 so that no draw falls outside. Meant for small,
    fixed dimensions (the caller checks the size before broadcasting).
    """
    order = Window.orderBy(key)
    running = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    w = dim.select(
        "*",
        F.sum(weight).over(running).alias("_cum"),
        F.sum(weight).over(total).alias("_total"),
        F.row_number().over(order).alias("_i"),
        F.count(F.lit(1)).over(total).alias("_n"),
    )
    return w.select(
        "*",
        ((F.col("_cum") - F.col(weight)) / F.col("_total")).alias("_lo"),
        F.when(F.col("_i") == F.col("_n"), F.lit(2.0)).otherwise(F.col("_cum") / F.col("_total")).alias("_hi"),
    ).drop("_cum", "_total", "_i", "_n")


def _pick_weighted(rows: DataFrame, draw: str, dim: DataFrame, key: str) -> DataFrame:
    intervals = broadcast_if_small(cumulative_intervals(dim, key))
    joined = rows.join(intervals, (F.col(draw) >= F.col("_lo")) & (F.col(draw) < F.col("_hi")))
    return joined.drop("_lo", "_hi", "weight", draw)


# --------------------------------------------------------------------------- customers


def generate_customers(segments: DataFrame, n: int = 793, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers: unique ids 'CG-' and zero-padded digits, an invented first and
    last name, and a segment drawn with ``segments.weight``."""
    spark = segments.sparkSession
    width = max(5, len(str(n)))
    i = F.col("id")
    firsts = F.array(*[F.lit(x) for x in FIRST_NAMES])
    lasts = F.array(*[F.lit(x) for x in LAST_NAMES])
    first = F.element_at(firsts, (F.floor(uniform(seed, "first_name", i) * len(FIRST_NAMES)) + 1).cast("int"))
    last = F.element_at(lasts, (F.floor(uniform(seed, "last_name", i) * len(LAST_NAMES)) + 1).cast("int"))
    base = spark.range(n).select(
        "id",
        F.concat(F.lit("CG-"), F.lpad((i + 1).cast("string"), width, "0")).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        uniform(seed, "segment", i).alias("_u_segment"),
    )
    picked = _pick_weighted(base, "_u_segment", segments.select("segment", "weight"), "segment")
    return picked.select("customer_id", "customer_name", "segment")


# --------------------------------------------------------------------------- orders


def _places(geography: DataFrame):
    """Regions, states within a region and cities within a state, each indexed."""
    geo = geography.select("country", "region", "state", "city").distinct()
    regions = geo.select("region").distinct()
    regions = regions.select(
        "region",
        (F.row_number().over(Window.orderBy("region")) - 1).alias("_region_idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n_regions"),
    )
    states = geo.select("region", "state").distinct()
    states = states.select(
        "region",
        "state",
        (F.row_number().over(Window.partitionBy("region").orderBy("state")) - 1).alias("_state_idx"),
        F.count(F.lit(1)).over(Window.partitionBy("region")).alias("_n_states"),
    )
    cities = geo.select(
        "region",
        "state",
        "city",
        "country",
        (F.row_number().over(Window.partitionBy("region", "state").orderBy("city", "country")) - 1).alias(
            "_city_idx"
        ),
        F.count(F.lit(1)).over(Window.partitionBy("region", "state")).alias("_n_cities"),
    )
    return regions, states, cities


def generate_orders(ship_modes: DataFrame, geography: DataFrame, customers: DataFrame,
                    n_orders: int = 5009, seed: int = DEFAULT_SEED,
                    date_range: tuple[str, str] = DEFAULT_DATE_RANGE) -> DataFrame:
    """``n_orders`` order headers: date, weighted ship mode and lead time, a uniform
    customer and a delivery place drawn region, then state, then city."""
    spark = customers.sparkSession
    start, end = date_range
    days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    i = F.col("id")
    orders = spark.range(n_orders).select(
        "id",
        F.concat(F.lit("ORD-"), F.lpad((i + 1).cast("string"), 10, "0")).alias("order_id"),
        F.date_add(F.to_date(F.lit(start)), F.floor(uniform(seed, "order_date", i) * days).cast("int")).alias(
            "order_date"
        ),
        uniform(seed, "ship_mode", i).alias("_u_mode"),
        uniform(seed, "customer", i).alias("_u_customer"),
        uniform(seed, "region", i).alias("_u_region"),
        uniform(seed, "state", i).alias("_u_state"),
        uniform(seed, "city", i).alias("_u_city"),
        uniform_int(uniform(seed, "postal", i), *POSTAL_RANGE).cast("string").alias("postal_code"),
        uniform(seed, "lead_time", i).alias("_u_lead"),
    )
    modes = ship_modes.select("ship_mode", "weight", "min_days", "max_days")
    orders = _pick_weighted(orders, "_u_mode", modes, "ship_mode")
    orders = orders.withColumn(
        "ship_date",
        F.date_add("order_date", uniform_int(F.col("_u_lead"), F.col("min_days"), F.col("max_days"))),
    ).drop("min_days", "max_days", "_u_lead")

    indexed = with_row_index(customers.select("customer_id", "customer_name", "segment"), ["customer_id"],
                             name="_customer_idx")
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    orders = orders.withColumn("_customer_idx", F.floor(F.col("_u_customer") * n_customers).cast("bigint"))
    orders = orders.join(indexed, "_customer_idx").drop("_customer_idx", "_u_customer")

    regions, states, cities = _places(geography)
    orders = orders.join(
        broadcast_if_small(regions),
        F.floor(F.col("_u_region") * F.col("_n_regions")) == F.col("_region_idx"),
    )
    orders = orders.join(
        broadcast_if_small(states.withColumnRenamed("region", "_r")),
        (F.col("region") == F.col("_r")) & (F.floor(F.col("_u_state") * F.col("_n_states")) == F.col("_state_idx")),
    )
    orders = orders.join(
        broadcast_if_small(cities.withColumnRenamed("region", "_r2").withColumnRenamed("state", "_s2")),
        (F.col("region") == F.col("_r2"))
        & (F.col("state") == F.col("_s2"))
        & (F.floor(F.col("_u_city") * F.col("_n_cities")) == F.col("_city_idx")),
    )
    return orders.select(
        "id",
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    )


# --------------------------------------------------------------------------- lines


def _distinct_indices(draws: Column, n_items: int) -> Column:
    """Distinct indices in [0, n_items) from an array of uniforms by sequential
    selection: draw j picks among the items not yet taken, then skips over those."""

    def step(acc: Column, u: Column) -> Column:
        candidate = F.floor(u * (F.lit(n_items) - F.size(acc))).cast("int")
        shifted = F.aggregate(
            F.array_sort(acc), candidate, lambda x, taken: F.when(x >= taken, x + 1).otherwise(x)
        )
        return F.array_append(acc, shifted)

    return F.aggregate(draws, F.array().cast("array<int>"), step)


def generate_order_lines(orders: DataFrame, product_catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand order headers into 1-5 lines of distinct products with quantities,
    prices, clipped discounts and profits; 21 export columns.

    ``orders`` needs ``id`` (the order number) beside the header columns, as
    ``generate_orders`` returns it. row_id is ``id * 10 + line``: unique and increasing
    within an order.
    """
    catalog = with_row_index(product_catalog, ["product_id"], name="_product_idx", partitions=1)
    n_products = product_catalog.count()
    o = F.col("id")
    cum = [sum(LINES_PER_ORDER_WEIGHTS[: k + 1]) for k in range(len(LINES_PER_ORDER_WEIGHTS))]
    u_lines = uniform(seed, "lines", o)
    n_lines = F.lit(len(cum))
    for k in reversed(range(len(cum) - 1)):
        n_lines = F.when(u_lines < F.lit(cum[k]), F.lit(k + 1)).otherwise(n_lines)
    n_lines = F.least(n_lines, F.lit(n_products))
    draws = F.transform(
        F.sequence(F.lit(1), n_lines), lambda j: uniform(seed, "product", o, j.cast("bigint"))
    )
    with_products = orders.select("*", F.posexplode(_distinct_indices(draws, n_products)).alias("_line", "_product_idx"))
    lines = with_products.join(broadcast_if_small(catalog), "_product_idx")
    line = F.col("_line").cast("bigint")
    quantity = uniform_int(uniform(seed, "quantity", o, line), *QUANTITY_RANGE).cast("bigint")
    price = round2(F.col("min_price") + uniform(seed, "price", o, line) * (F.col("max_price") - F.col("min_price")))
    sales = round2(price * quantity)
    raw_discount = F.lit(DISCOUNT_MEAN) + F.col("discount_sd") * normal(seed, "discount", o, line)
    discount = round2(F.least(F.greatest(raw_discount, F.lit(DISCOUNT_RANGE[0])), F.lit(DISCOUNT_RANGE[1])))
    margin = F.col("base_margin") + F.lit(MARGIN_SD) * normal(seed, "margin", o, line)
    with_values = lines.select(
        "*",
        quantity.alias("quantity"),
        sales.alias("sales"),
        discount.alias("discount"),
    )
    profit = round2(F.col("sales") * (margin - F.lit(DISCOUNT_MARGIN_FACTOR) * F.col("discount")))
    return with_values.select(
        (o * 10 + line + 1).cast("bigint").alias("row_id"),
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
        "product_id",
        "category",
        "sub_category",
        "product_name",
        F.col("sales").cast("double"),
        "quantity",
        F.col("discount").cast("double"),
        profit.cast("double").alias("profit"),
    )


def generate_dataset(spark: SparkSession, segments: DataFrame, ship_modes: DataFrame, geography: DataFrame,
                     product_catalog: DataFrame, n_customers: int = 793, n_orders: int = 5009,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers, orders and lines in one plan: synthetic order lines of any size."""
    customers = generate_customers(segments, n_customers, seed)
    orders = generate_orders(ship_modes, geography, customers, n_orders, seed)
    return generate_order_lines(orders, product_catalog, seed)
