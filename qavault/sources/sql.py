"""SQL over the vault: named views, bound parameters and a SHA-256 function."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHA256_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION sha256(input STRING) RETURNS BINARY "
    "RETURN unhex(sha2(input, 256))"
)


def register_sha256(spark: SparkSession) -> None:
    """Offer ``sha256(text)``: the 32-byte digest of the UTF-8 text, null for null.

    It is a SQL function, so Catalyst inlines it: no Python runs per row.
    """
    spark.sql(SHA256_FUNCTION)


def expose(tables: Mapping[str, DataFrame]) -> None:
    """Make each table queryable by its name as a temporary view of the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller-supplied SQL (CTEs welcome) over ``tables`` exposed by name.

    ``args`` binds named parameter markers such as ``:limit``; values are
    never pasted into the SQL text.
    """
    expose(tables)
    register_sha256(spark)
    return spark.sql(query, args=dict(args or {}))
