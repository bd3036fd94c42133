"""Column functions against their Python definitions, on generated text."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from qavault.functions.columns import WHITESPACE, hash_key, parse_timestamp_lenient, round_mean_half_up, strip_and_cap

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60) | st.sampled_from(
    ["  Ann  ", " x　", "\t\n", "😀" * 45, "", "a b "])


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20), st.integers(min_value=1, max_value=45))
def test_strip_and_cap_is_python_strip_then_cut(spark, values, cap):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_and_cap("s", cap)).collect()]
    assert got == [v.strip()[:cap] for v in values]


def test_whitespace_set_is_pythons():
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=20))
def test_hash_key_is_sha256_of_decimal_text(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [bytes(r[0]) for r in df.select(hash_key("id")).collect()]
    assert got == [hashlib.sha256(str(i).encode()).digest() for i in ids]


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=-10 ** 15, max_value=10 ** 15), st.integers(min_value=1, max_value=10 ** 6))
def test_half_up_mean_is_exact(spark, total, count):
    from decimal import ROUND_HALF_UP, Decimal
    from pyspark.sql import functions as F

    got = spark.range(1).select(round_mean_half_up(F.lit(total), F.lit(count))).first()[0]
    want = float((Decimal(total) / Decimal(count)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want


def test_lenient_timestamps(spark):
    # made-up export texts: good, fractional, space-separated, impossible and junk
    rows = ["2020-01-02T03:04:05.678", "2020-01-02 03:04:05", "2021-02-30T00:00:00", "", "yesterday",
            "2020-01-02T03:04", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_timestamp_lenient("s")).collect()]
    assert [g is not None for g in got] == [True, True, False, False, False, False, False]
    assert got[0].microsecond == 678000


def test_load_time_defaults_to_query_start(spark):
    from qavault.operators.vault import load_time_column

    df = spark.range(5)
    rows = df.select(load_time_column(None, df).alias("t")).distinct().collect()
    assert len(rows) == 1 and rows[0].t is not None
