"""Sources, sinks and SQL jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import hashlib

import pytest

from duck_oracle import duck, rows_equal
from qavault import jobs
from qavault.sources import reference_sql as S
from qavault.streaming import reference_sql as ST

CASES = {
    "csv_roundtrip": S.CSV_ROUNDTRIP,
    "jdbc_roundtrip": S.JDBC_ROUNDTRIP,
    "sql_query": S.SQL_QUERY,
    "sql_sha256_function": S.SQL_SHA256_FUNCTION,
    "stream_tag_usage": ST.STREAM_TAG_USAGE,
    "stream_post_comment_counts": ST.STREAM_POST_COMMENT_COUNTS,
}


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = duck(folder).execute(CASES[name])
    want = cur.fetchall()
    assert list(df.columns) == [d[0] for d in cur.description]
    ok, why = rows_equal(got, want)
    assert ok, why


def test_sha256_is_hashlib(spark):
    # made-up names: padded, non-Latin, an emoji and a null
    names = ["  Ann  ", "Zoë", "日本語", "🚀", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    from qavault.sources.sql import register_sha256

    register_sha256(spark)
    got = [r[0] for r in spark.sql("SELECT sha256(n) FROM {df}", df=df).collect()]
    want = [None if n is None else hashlib.sha256(n.encode()).digest() for n in names]
    assert [None if g is None else bytes(g) for g in got] == want


def test_csv_keeps_awkward_text(spark, tmp_path):
    from qavault.sources.raw import read_csv, write_csv
    from pyspark.sql import types as T

    # made-up comments with commas, quotes, newlines, a trailing backslash,
    # outer spaces, NA-like words and an empty text
    texts = ['a, b', 'say "hi"', "two\nlines", "ends with \\", "  padded  ", "NA", "nan", "", None, "日本"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "Id bigint, Text string")
    path = str(tmp_path / "c")
    write_csv(df, path, ("Text", "Id"), files=3)
    back = {r.Id: r.Text for r in read_csv(spark, path, {"Id": T.LongType()}).collect()}
    want = {i: (None if t in ("NA", "nan", "", None) else t) for i, t in enumerate(texts)}
    assert back == want
