"""Staging: bind raw export columns by name and clean them for the vault.

Raw exports arrive either typed (Parquet) or as text (CSV). Every helper here
looks at the actual column type and produces the same cleaned value either
way, so one loader serves both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.functions.columns import parse_timestamp_lenient, strip_and_cap

# Header repairs: the posts export misspells two date headers.
HEADER_REPAIRS = {"CreaionDate": "CreationDate", "LasActivityDate": "LastActivityDate"}


def find_column(df: DataFrame, name: str) -> str | None:
    """The actual column of ``df`` whose name equals ``name`` ignoring case."""
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None


def find_any(df: DataFrame, names: Iterable[str]) -> str | None:
    for n in names:
        c = find_column(df, n)
        if c is not None:
            return c
    return None


def repair_headers(df: DataFrame) -> DataFrame:
    """Rename the misspelt headers of the posts export to their proper names.

    A correctly spelt header that is already present wins.
    """
    renames = {}
    for bad, good in HEADER_REPAIRS.items():
        actual = find_column(df, bad)
        if actual is not None and find_column(df, good) is None:
            renames[actual] = good
    return df.withColumnsRenamed(renames) if renames else df


def source_column(df: DataFrame, names: str | Iterable[str], dtype: T.DataType) -> Column:
    """The first present column among ``names``, or a typed null if none is."""
    names = [names] if isinstance(names, str) else list(names)
    actual = find_any(df, names)
    if actual is None:
        return F.lit(None).cast(dtype)
    return F.col(f"`{actual}`")


def _dtype(df: DataFrame, names: str | Iterable[str]) -> T.DataType | None:
    names = [names] if isinstance(names, str) else list(names)
    actual = find_any(df, names)
    return None if actual is None else df.schema[actual].dataType


def integer_value(df: DataFrame, names: str | Iterable[str]) -> Column:
    """A source value as bigint; text such as '3.0' or '2.9' is cut toward zero.

    Null stays null here; defaults are applied by the caller.
    """
    dt = _dtype(df, names)
    c = source_column(df, names, T.LongType())
    if dt is None or isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(dt, T.StringType):
        return F.when(F.btrim(c) != "", F.btrim(c).cast("decimal(38,6)").cast("bigint"))
    return c.cast("decimal(38,6)").cast("bigint")


def text_value(df: DataFrame, names: str | Iterable[str]) -> Column:
    dt = _dtype(df, names)
    c = source_column(df, names, T.StringType())
    return c if dt is None or isinstance(dt, T.StringType) else c.cast("string")


def timestamp_strict(df: DataFrame, names: str | Iterable[str]) -> Column:
    """A timestamp value; malformed text fails the query (ANSI cast)."""
    dt = _dtype(df, names)
    c = source_column(df, names, T.TimestampNTZType())
    if dt is None or isinstance(dt, T.TimestampNTZType):
        return c
    if isinstance(dt, T.StringType):
        return F.when(c != "", F.regexp_replace(c, "T", " ").cast("timestamp_ntz"))
    return c.cast("timestamp_ntz")


def timestamp_lenient(df: DataFrame, names: str | Iterable[str]) -> Column:
    """A timestamp value; malformed text becomes null and never fails."""
    dt = _dtype(df, names)
    c = source_column(df, names, T.TimestampNTZType())
    if dt is None or isinstance(dt, T.TimestampNTZType):
        return c
    if isinstance(dt, T.StringType):
        return parse_timestamp_lenient(c)
    return c.cast("timestamp_ntz")


def clean_text(df: DataFrame, names: str | Iterable[str], cap: int | None, default: str) -> Column:
    """Strip white space, cut to ``cap`` code points; null becomes ``default``."""
    return F.coalesce(strip_and_cap(text_value(df, names), cap), F.lit(default))


def clean_integer(df: DataFrame, names: str | Iterable[str], default: int = 0) -> Column:
    return F.coalesce(integer_value(df, names), F.lit(default).cast("bigint"))


def drop_missing_keys(df: DataFrame, key: str, zero_is_missing: bool = True) -> DataFrame:
    """Keep rows whose key is present; id 0 also counts as missing by default."""
    cond = F.col(key).isNotNull()
    if zero_is_missing:
        cond = cond & (F.col(key) != 0)
    return df.where(cond)
