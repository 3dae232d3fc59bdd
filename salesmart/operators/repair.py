"""Labels of order lines restored from the reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns with a reference value, in the order in which repairs are listed.
REPAIRED = ("country", "region", "customer_name", "segment", "product_name", "category", "sub_category")


def _reference(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The table's reference values as one struct ``name`` per key."""
    values = [c for c in REPAIRED if c in table.columns]
    return table.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(*values)).alias(name))


def _same_label(a: Column, b: Column) -> Column:
    return F.lower(F.trim(a)) == F.lower(F.trim(b))


def repair_order_lines(lines: DataFrame, geography: DataFrame, customers: DataFrame,
                       product_catalog: DataFrame) -> DataFrame:
    """``lines`` with missing labels filled in and misspelt case and outer spaces restored, and
    ``repaired_columns``, the names of the columns that changed.

    Country and region come from the line's state and city, name and segment from its
    customer, and the product's labels from its product id, all compared exactly. A label that
    really differs from its reference stays, as does every label without one. Should a
    reference table hold several rows for a key, the first in value order counts.
    """
    sources = {
        "place": (geography, ["state", "city"]),
        "customer": (customers.select("customer_id", "customer_name", "segment"), ["customer_id"]),
        "product": (product_catalog.select("product_id", "product_name", "category", "sub_category"), ["product_id"]),
    }
    found, reference = lines, {}
    for name, (table, keys) in sources.items():
        struct = f"_{name}"
        found = found.join(_reference(table, keys, struct), keys, "left")
        reference |= {c: F.col(struct)[c] for c in REPAIRED if c in table.columns}

    def changes(c: str) -> Column:
        old, new = F.col(c), reference[c]
        return new.isNotNull() & F.coalesce((old != new) & _same_label(old, new), old.isNull())

    repaired = {c: F.when(changes(c), reference[c]).otherwise(F.col(c)).alias(c) for c in REPAIRED}
    names = F.array_compact(F.array(*[F.when(changes(c), F.lit(c)) for c in REPAIRED]))
    return found.select(*[repaired.get(c, F.col(c)) for c in lines.columns], names.alias("repaired_columns"))


def repair_counts(repaired: DataFrame) -> DataFrame:
    """How many values were repaired, one row for each of the seven columns."""
    counts = repaired.agg(*[F.count_if(F.array_contains("repaired_columns", c)).alias(c) for c in REPAIRED])
    return counts.unpivot([], list(REPAIRED), "column_name", "repaired_values")


def _repaired_sql(column: str, source: str) -> str:
    return (f"{source}.{column} IS NOT NULL AND (l.{column} IS NULL OR (l.{column} <> {source}.{column} "
            f"AND lower(trim(l.{column})) = lower(trim({source}.{column}))))")


_SOURCES = dict(zip(REPAIRED, ("g", "g", "c", "c", "p", "p", "p")))
_CHANGES = {c: _repaired_sql(c, s) for c, s in _SOURCES.items()}

REPAIR_ORDER_LINES_SQL = f"""
SELECT l.* REPLACE ({', '.join(f'CASE WHEN {_CHANGES[c]} THEN {s}.{c} ELSE l.{c} END AS {c}' for c, s in _SOURCES.items())}),
       list_filter([{', '.join(f"CASE WHEN {_CHANGES[c]} THEN '{c}' END" for c in REPAIRED)}], lambda x: x IS NOT NULL)
           AS repaired_columns
FROM order_lines l
LEFT JOIN (SELECT DISTINCT country, region, state, city FROM geography) g ON l.state = g.state AND l.city = g.city
LEFT JOIN customers c ON l.customer_id = c.customer_id
LEFT JOIN product_catalog p ON l.product_id = p.product_id
"""
