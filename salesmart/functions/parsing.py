"""Column expressions that turn export text into typed values without failing the job.

All are built-in Spark expressions (regular expressions, ``try_to_date``,
``try_cast``), so they run inside whole-stage code generation; nothing here calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.measures import col_of

# Text values that mean "missing" in an export (the defaults of common CSV readers).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Accepted date spellings: month/day/four-digit year with slashes, or year-month-day
# with hyphens; leading zeros optional. Anything else, outer spaces included, is null.
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# A number: optional sign, digits with an optional fraction (or a fraction alone),
# optional exponent. Thousands separators, percent signs, brackets and words are not.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number written out, perhaps with a zero fraction; its digits are the first group.
WHOLE = r"^([+-]?[0-9]+)([.]0*)?\z"

# Largest magnitude below 2^63 that a double can hold exactly enough to become a bigint.
_MAX_WHOLE = 9.2e18


def is_missing(c: str | Column) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_tokens(c: str | Column) -> Column:
    """The text itself, or null when it is a missing token. Matching is exact."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_export_date(c: str | Column) -> Column:
    """Calendar date from 'M/d/yyyy' or 'yyyy-M-d' text; impossible dates give null."""
    c = col_of(c)
    return (
        F.when(c.rlike(SLASH_DATE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(DASH_DATE), F.try_to_date(c, "yyyy-M-d"))
    )


# Outer white space removed before numbers are read.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(c: str | Column) -> Column:
    """Remove outer white space of every kind (Spark's one-argument ``trim`` removes
    only blanks)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


# Largest finite double; a longer exponent ('1e999') reads as infinity.
_MAX_DOUBLE = 1.7976931348623157e308


def number_from_stripped(t: Column) -> Column:
    """Double value of already stripped numeric text; junk gives null.

    The pattern rejects the words 'inf' and 'nan'; an exponent overflow ('1e999') still
    reads as infinity, which ``finite`` removes.
    """
    return F.when(t.rlike(NUMBER), F.nanvl(t.try_cast("double"), F.lit(None)))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else null."""
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def parse_number(c: str | Column) -> Column:
    """Double value of numeric text after removing outer space; junk and infinities
    give null."""
    return finite(number_from_stripped(strip_space(c)))


def whole_number(value: Column) -> Column:
    """A double as bigint when it is a whole number in range, else null."""
    return F.when(
        (value == F.floor(value)) & (F.abs(value) < F.lit(_MAX_WHOLE)), value.cast("bigint")
    )


def whole_from_stripped(t: Column, value: Column) -> Column:
    """Bigint value of already stripped text. Digits are read as they stand, since a double
    would merge neighbouring numbers beyond 2^53; ``value``, the text's double, serves only
    for exponents ('1e1')."""
    return F.when(t.rlike(WHOLE), F.regexp_extract(t, WHOLE, 1).try_cast("bigint")).otherwise(whole_number(value))


def parse_whole(c: str | Column) -> Column:
    """Bigint value of whole-number text ('3', '3.0', '1e1'); '2.5' and junk give null."""
    return whole_from_stripped(strip_space(c), parse_number(c))


POSTAL_NUMBER = r"^[0-9]+([.]0*)?\z"


def normalize_postal(c: str | Column) -> Column:
    """'0' for a missing code; whole numbers without leading zeros or a zero fraction
    ('02134' -> '2134', '10001.0' -> '10001'); any other text unchanged. Never null."""
    c = col_of(c)
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    no_leading = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return (
        F.when(is_missing(c), F.lit("0"))
        .when(c.rlike(POSTAL_NUMBER), no_leading)
        .otherwise(c)
    )


# DuckDB fragments stating the same rules, used by the SQL statements that sit beside
# the operators as their independent check.
MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def sql_token_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END"


def sql_is_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL}))"


def sql_parse_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
    )


def sql_parse_number(c: str) -> str:
    t = _sql_stripped(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _sql_stripped(c: str) -> str:
    return rf"regexp_replace({c}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"


def sql_is_whole(c: str) -> str:
    return f"regexp_full_match({_sql_stripped(c)}, '[+-]?[0-9]+([.]0*)?')"


def sql_parse_whole(c: str) -> str:
    x = sql_parse_number(c)
    digits = f"ltrim(regexp_extract({_sql_stripped(c)}, '^[+-]?[0-9]+'), '+')"
    return (f"CASE WHEN {sql_is_whole(c)} THEN TRY_CAST({digits} AS BIGINT) "
            f"WHEN {x} = floor({x}) AND abs({x}) < 9.2e18 THEN ({x})::BIGINT END")


def sql_normalize_postal(c: str) -> str:
    return (
        f"CASE WHEN {sql_is_missing(c)} THEN '0' "
        f"WHEN regexp_full_match({c}, '[0-9]+([.]0*)?') "
        f"THEN coalesce(nullif(ltrim(regexp_extract({c}, '^[0-9]+'), '0'), ''), '0') "
        f"ELSE {c} END"
    )
