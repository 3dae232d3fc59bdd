"""Random texts through the Spark parsers and the plain-Python statement of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import parsing
from tests import cleaning_brute_force as bf

NUMBER_ALPHABET = "0123456789+-.eE ,%()abcdfinNA\t"
DATE_ALPHABET = "0123456789/- aT"

numberish = st.one_of(
    st.text(alphabet=NUMBER_ALPHABET, max_size=12),
    st.sampled_from(sorted(bf.TOKENS)),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**6, 10**6).map(lambda i: f" {i}.0 "),
)
dateish = st.one_of(
    st.text(alphabet=DATE_ALPHABET, max_size=12),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2031)),
    st.builds(lambda m, d, y: f"{y}-{m:02d}-{d:02d}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2031)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numberish, min_size=1, max_size=40))
def test_numbers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(
        parsing.parse_number(parsing.null_tokens("v")).alias("x"),
        parsing.parse_whole(parsing.null_tokens("v")).alias("w"),
        parsing.normalize_postal("v").alias("p"),
    ).collect()
    for text, row in zip(texts, got):
        want = bf.parse_num(bf.token_null(text))
        assert row["x"] == want, (text, row["x"], want)
        assert row["w"] == bf.whole(bf.token_null(text)), (text, row["w"])
        assert row["p"] == bf.postal(text), (text, row["p"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dateish, min_size=1, max_size=40))
def test_dates_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parsing.parse_export_date(F.col("v"))).collect()]
    for text, day in zip(texts, got):
        assert day == bf.parse_date(text), (text, day)
