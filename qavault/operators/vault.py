"""Generic Data Vault builders driven by small declarative specs.

A hub holds one row per business key, a satellite the cleaned attributes of
that key, and a link one row per relationship between two hubs. Each builder
is a single ``select`` over a source DataFrame (plus existence joins for
links), so Catalyst prunes every unused source column at the scan and the
whole table is produced in one pass.

Hash keys are the SHA-256 digest of the decimal text of an id, with no entity
prefix; a link's own key digests the two ids joined by ``_``. Because a key
depends only on the id, links never look keys up: they check that the parent
id exists with an integer semi join and hash afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.functions.columns import composite_hash_key, hash_key
from qavault.operators import staging as S
from qavault.operators.joins import DEFAULT_MIN_ROWS, hot_keys, keep_existing, row_count_if_large

LoadTime = dt.datetime | str | Callable[[DataFrame], Column] | None


def load_time_column(load_date: LoadTime, df: DataFrame) -> Column:
    """The ``load_date`` column: a fixed time, a per-row expression of ``df``,
    or, for ``None``, the local time at which the query starts (one value for
    every row of the query)."""
    if load_date is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if callable(load_date):
        return load_date(df).cast("timestamp_ntz")
    if isinstance(load_date, dt.datetime):
        load_date = load_date.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(load_date)).cast("timestamp_ntz")


@dataclass(frozen=True)
class Attribute:
    """One satellite column and how to clean it from the source.

    ``kind`` is ``int`` (null becomes ``default``, 0 by default), ``text``
    (stripped, cut to ``cap`` code points, null becomes ``default``),
    ``timestamp`` (copied; malformed text fails) or ``timestamp_lenient``
    (malformed text becomes null).
    """

    name: str
    sources: tuple[str, ...]
    kind: str
    cap: int | None = None
    default: object = None

    def column(self, df: DataFrame) -> Column:
        if self.kind == "int":
            value = S.clean_integer(df, self.sources, 0 if self.default is None else int(self.default))
        elif self.kind == "text":
            value = S.clean_text(df, self.sources, self.cap, "" if self.default is None else str(self.default))
        elif self.kind == "timestamp":
            value = S.timestamp_strict(df, self.sources)
        elif self.kind == "timestamp_lenient":
            value = S.timestamp_lenient(df, self.sources)
        else:
            raise ValueError(f"unknown attribute kind {self.kind!r}")
        return value.alias(self.name)

    @property
    def dtype(self) -> T.DataType:
        return {"int": T.LongType(), "text": T.StringType()}.get(self.kind, T.TimestampNTZType())


@dataclass(frozen=True)
class HubSpec:
    entity: str
    key: str = "Id"
    source_name: str = ""

    @property
    def table(self) -> str:
        return f"hub_{self.entity}"

    @property
    def hash_column(self) -> str:
        return f"{self.entity}_hk"

    @property
    def business_key(self) -> str:
        return f"{self.entity}_business_key"


@dataclass(frozen=True)
class SatelliteSpec:
    entity: str
    attributes: tuple[Attribute, ...]
    key: str = "Id"

    @property
    def table(self) -> str:
        return f"sat_{self.entity}"

    @property
    def hash_column(self) -> str:
        return f"{self.entity}_hk"


@dataclass(frozen=True)
class LinkEnd:
    """One end of a link: its column, the source id it digests and its hub.

    ``check`` makes the link keep only rows whose id exists in the parent hub's
    source; ``zero_is_missing`` also drops the sentinel id 0.
    """

    column: str
    source: str
    hub: str
    check: bool = True
    zero_is_missing: bool = True


@dataclass(frozen=True)
class LinkSpec:
    name: str
    ends: tuple[LinkEnd, LinkEnd]
    source_name: str
    own_key: bool = True
    distinct_pairs: bool = False
    extra_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def table(self) -> str:
        return f"link_{self.name}"

    @property
    def key_column(self) -> str | None:
        return f"{self.name}_hk" if self.own_key else None


def build_hub(df: DataFrame, spec: HubSpec, load_date: LoadTime) -> DataFrame:
    """One hub row per source row: hash key, business key, load time, source."""
    key = S.integer_value(df, spec.key)
    return df.select(
        hash_key(key).alias(spec.hash_column),
        key.alias(spec.business_key),
        load_time_column(load_date, df).alias("load_date"),
        F.lit(spec.source_name).alias("source"),
    )


def build_satellite(df: DataFrame, spec: SatelliteSpec, load_date: LoadTime) -> DataFrame:
    """One satellite row per source row with every attribute cleaned."""
    key = S.integer_value(df, spec.key)
    return df.select(
        hash_key(key).alias(spec.hash_column),
        load_time_column(load_date, df).alias("load_date"),
        *[a.column(df) for a in spec.attributes],
    )


def link_candidates(df: DataFrame, spec: LinkSpec, load_date: LoadTime | None = None) -> DataFrame:
    """The child rows offered to a link as integer ends ``_a`` and ``_b``.

    A per-row ``load_date`` travels along as ``_lt``.
    """
    a, b = spec.ends
    cols = [S.integer_value(df, a.source).alias("_a"), S.integer_value(df, b.source).alias("_b")]
    if callable(load_date):
        cols.append(load_time_column(load_date, df).alias("_lt"))
    return df.select(*cols, *spec.extra_columns)


def build_link(df: DataFrame, spec: LinkSpec, parents: Mapping[str, DataFrame],
               load_date: LoadTime, hot_share: float | None = None,
               min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Link rows for every child row whose checked ends exist.

    ``parents`` maps a hub entity to its source DataFrame (with an ``Id``
    column). With ``hot_share`` set and at least ``min_rows`` child rows, each
    checked end first finds its hot keys and checks them by broadcast (see
    ``qavault.operators.joins``).
    """
    total = row_count_if_large(df, min_rows) if hot_share else 0
    skewed = bool(hot_share) and total >= min_rows and total > 0
    rows = link_candidates(df, spec, load_date)
    for name, end in zip(("_a", "_b"), spec.ends):
        if not end.check and not end.zero_is_missing:
            continue
        rows = S.drop_missing_keys(rows, name, end.zero_is_missing)
        if end.check:
            parent = parents[end.hub]
            parent_ids = parent.select(S.integer_value(parent, "Id").alias("_id"))
            hot = hot_keys(rows, name, hot_share, total=total) if skewed else None
            rows = keep_existing(rows, name, parent_ids, "_id", hot)
    if spec.distinct_pairs:
        if callable(load_date):
            rows = rows.groupBy("_a", "_b").agg(F.min("_lt").alias("_lt"))
        else:
            rows = rows.select("_a", "_b").distinct()
    return link_rows(rows, spec, load_date)


def link_rows(pairs: DataFrame, spec: LinkSpec, load_date: LoadTime) -> DataFrame:
    """Link rows for pairs of existing ids ``_a`` and ``_b``; a per-row load time comes as ``_lt``."""
    lt = F.col("_lt") if callable(load_date) else load_time_column(load_date, pairs)
    a, b = spec.ends
    own = [composite_hash_key("_a", "_b").alias(spec.key_column)] if spec.own_key else []
    return pairs.select(*own, hash_key("_a").alias(a.column), hash_key("_b").alias(b.column),
                        lt.alias("load_date"), F.lit(spec.source_name).alias("source"))


def empty_link(df: DataFrame, spec: LinkSpec) -> DataFrame:
    """The link's schema with no rows, derived lazily from ``df``."""
    a, b = spec.ends
    cols = []
    if spec.own_key:
        cols.append(F.lit(None).cast("binary").alias(spec.key_column))
    cols += [F.lit(None).cast("binary").alias(a.column), F.lit(None).cast("binary").alias(b.column),
             F.lit(None).cast("timestamp_ntz").alias("load_date"), F.lit(None).cast("string").alias("source")]
    return df.select(*cols).where(F.lit(False))
