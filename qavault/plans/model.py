"""The Q&A community Data Vault: six hubs, six satellites and seven links.

``build_vault`` turns the seven raw exports into the vault tables as lazy
DataFrames. Nothing is written here; ``qavault.plans.refresh`` checks and
publishes them. Links depend only on the staged parent ids, never on written
tables, so load order cannot change any table.

Source names in the ``source`` column follow the export file names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.functions.columns import composite_hash_key, hash_key, strip_and_cap
from qavault.operators import staging as S
from qavault.operators.vault import (
    Attribute,
    HubSpec,
    LinkEnd,
    LinkSpec,
    LoadTime,
    SatelliteSpec,
    build_hub,
    build_link,
    build_satellite,
    empty_link,
    load_time_column,
)

# Raw export tables and the file names they are recorded under.
SOURCE_NAMES = {
    "tags": "tags.csv",
    "users": "users.csv",
    "posts": "posts.csv",
    "comments": "comments.csv",
    "badges": "badges.csv",
    "votes": "votes.csv",
    "post_links": "postLinks.csv",
}

ENTITY_SOURCE = {
    "tag": "tags",
    "user": "users",
    "post": "posts",
    "comment": "comments",
    "badge": "badges",
    "vote": "votes",
}

ENTITIES = ("user", "post", "comment", "vote", "badge", "tag")

HUBS = {e: HubSpec(e, "Id", SOURCE_NAMES[ENTITY_SOURCE[e]]) for e in ENTITIES}


def _text(name: str, cap: int | None, default: str, *sources: str) -> Attribute:
    return Attribute(name, sources or (name,), "text", cap, default)


def _int(name: str, *sources: str) -> Attribute:
    return Attribute(name, sources or (name,), "int")


# Satellite attributes with their length caps in code points. Missing user
# text is stored as the text '0'; missing text elsewhere as ''.
SATELLITES = {
    "user": SatelliteSpec("user", (
        _int("reputation"),
        _text("displayname", 40, "0"),
        Attribute("lastaccessdate", ("lastaccessdate",), "timestamp"),
        _text("websiteurl", 200, "0"),
        _text("location", 100, "0"),
        _text("aboutme", 800, "0"),
        _int("views"),
        _int("upvotes"),
        _int("downvotes"),
        _int("accountid"),
        _text("profileimageurl", 200, "0"),
        _text("emailhash", 32, "0"),
    )),
    "post": SatelliteSpec("post", (
        _int("posttypeid"),
        _int("score"),
        _int("viewcount"),
        _text("body", None, ""),
        _text("title", 250, ""),
        _text("tags", 250, ""),
        _int("answercount"),
        _int("commentcount"),
        _int("favoritecount"),
        _int("owneruserid"),
    )),
    "comment": SatelliteSpec("comment", (
        _int("score"),
        _text("text", 600, ""),
        _text("userdisplayname", 30, ""),
    )),
    "vote": SatelliteSpec("vote", (
        _int("votetypeid"),
        _int("bountyamount"),
    )),
    "badge": SatelliteSpec("badge", (
        _text("name", 50, ""),
    )),
    "tag": SatelliteSpec("tag", (
        _text("tagname", 35, ""),
        _int("count"),
        _int("excerptpostid"),
        _int("wikipostid"),
    )),
}

# Creation times kept by the extended vault for event-time analytics.
EVENT_TIME = {
    "post": Attribute("creationdate", ("CreationDate", "CreaionDate"), "timestamp_lenient"),
    "comment": Attribute("creationdate", ("CreationDate",), "timestamp"),
}


def _end(column: str, source: str, hub: str, check: bool = True, zero: bool = True) -> LinkEnd:
    return LinkEnd(column, source, hub, check, zero)


# Links: (source table, spec). The first end is the first id of the own key.
LINKS = {
    "post_user": ("posts", LinkSpec("post_user", (
        _end("post_hk", "Id", "post", check=False, zero=False),
        _end("user_hk", "OwnerUserId", "user")), SOURCE_NAMES["posts"])),
    "post_post": ("post_links", LinkSpec("post_post", (
        _end("source_post_hk", "PostId", "post", zero=False),
        _end("target_post_hk", "RelatedPostId", "post", zero=False)),
        SOURCE_NAMES["post_links"], distinct_pairs=True)),
    "post_comment": ("comments", LinkSpec("post_comment", (
        _end("post_hk", "PostId", "post"),
        _end("comment_hk", "Id", "comment", check=False, zero=False)), SOURCE_NAMES["comments"])),
    "post_tag": ("posts", LinkSpec("post_tag", (
        _end("post_hk", "Id", "post", check=False, zero=False),
        _end("tag_hk", "Id", "tag", check=False, zero=False)), SOURCE_NAMES["posts"],
        distinct_pairs=True)),
    "user_vote": ("votes", LinkSpec("user_vote", (
        _end("user_hk", "UserId", "user"),
        _end("vote_hk", "Id", "vote", check=False, zero=False)), SOURCE_NAMES["votes"])),
    "post_vote": ("votes", LinkSpec("post_vote", (
        _end("post_vote_hk", "PostId", "post", zero=False),
        _end("vote_hk", "Id", "vote", check=False, zero=False)), SOURCE_NAMES["votes"], own_key=False)),
    "user_badge": ("badges", LinkSpec("user_badge", (
        _end("user_hk", "UserId", "user"),
        _end("badge_hk", "Id", "badge", check=False, zero=False)), SOURCE_NAMES["badges"])),
}

# A link the extended vault adds: each comment to the user who wrote it.
USER_COMMENT = ("comments", LinkSpec("user_comment", (
    _end("user_hk", "UserId", "user"),
    _end("comment_hk", "Id", "comment", check=False, zero=False)), SOURCE_NAMES["comments"]))

HUB_TABLES = tuple(f"hub_{e}" for e in ENTITIES)
SAT_TABLES = tuple(f"sat_{e}" for e in ENTITIES)
LINK_TABLES = ("link_post_user", "link_post_comment", "link_user_badge", "link_user_vote",
               "link_post_vote", "link_post_post", "link_post_tag")
MODEL_TABLES = HUB_TABLES + SAT_TABLES + LINK_TABLES
EXTENDED_TABLES = MODEL_TABLES + ("link_user_comment",)


# The column each table is bucketed on when a store keeps tables bucketed:
# hubs and satellites on their hash key, links on the end that is the child
# row's own id (unique per row, so no bucket can be skewed), so that a child's
# satellite, hub and link join bucket to bucket without a shuffle.
BUCKET_COLUMNS = {
    **{f"hub_{e}": f"{e}_hk" for e in ENTITIES},
    **{f"sat_{e}": f"{e}_hk" for e in ENTITIES},
    "link_post_user": "post_hk",
    "link_post_comment": "comment_hk",
    "link_user_badge": "badge_hk",
    "link_user_vote": "vote_hk",
    "link_post_vote": "vote_hk",
    "link_post_post": "post_post_hk",
    "link_post_tag": "post_tag_hk",
    "link_user_comment": "comment_hk",
}


@dataclass(frozen=True)
class TableRules:
    """Integrity rules of one vault table."""

    primary_key: tuple[str, ...] | None
    foreign_keys: tuple[tuple[str, str], ...]  # (column, hub table)
    nullable: tuple[str, ...] = ()  # columns allowed to hold null


def table_rules(name: str) -> TableRules:
    """Primary key and foreign keys of a model table."""
    if name.startswith("hub_"):
        return TableRules((f"{name[4:]}_hk",), ())
    if name.startswith("sat_"):
        e = name[4:]
        # a post's creation time is null when its export text is malformed
        nullable = ("creationdate",) if e == "post" else ()
        return TableRules((f"{e}_hk", "load_date"), ((f"{e}_hk", f"hub_{e}"),), nullable)
    link = all_links()[name[5:]][1]
    fks = tuple((end.column, f"hub_{end.hub}") for end in link.ends)
    return TableRules((link.key_column,) if link.own_key else None, fks)


@dataclass(frozen=True)
class Column:
    """A column of a vault table, with its type in Spark and in PostgreSQL."""

    name: str
    data_type: T.DataType
    postgres_type: str
    primary_key: bool = False
    nullable: bool = False


def table_columns(name: str, extended: bool = False) -> list[Column]:
    """The columns of a model table, in order."""
    keys = table_rules(name).primary_key or ()

    def column(column_name: str, data_type: T.DataType, cap: int | None = None, nullable: bool = False) -> Column:
        kind = {"binary": "bytea", "bigint": "bigint", "timestamp_ntz": "timestamp"}.get(
            data_type.simpleString(), f"varchar({cap})" if cap else "text")
        return Column(column_name, data_type, kind, column_name in keys, nullable)

    loaded = [column("load_date", T.TimestampNTZType()), column("source", T.StringType(), 255)]
    if name.startswith("hub_"):
        hub = HUBS[name[4:]]
        return [column(hub.hash_column, T.BinaryType()), column(hub.business_key, T.LongType()), *loaded]
    if name.startswith("sat_"):
        spec = SATELLITES[name[4:]]
        attributes = spec.attributes + ((EVENT_TIME[spec.entity],) if extended and spec.entity in EVENT_TIME else ())
        return [column(spec.hash_column, T.BinaryType()), loaded[0], *[column(a.name, a.dtype, a.cap, True) for a in attributes]]
    link = all_links()[name[5:]][1]
    hashes = ([link.key_column] if link.own_key else []) + [end.column for end in link.ends]
    return [*[column(c, T.BinaryType()) for c in hashes], *loaded]


def all_links() -> dict[str, tuple[str, LinkSpec]]:
    return {**LINKS, "user_comment": USER_COMMENT}


def dependants(table: str, tables: tuple[str, ...] = EXTENDED_TABLES) -> set[str]:
    """Tables that refer to ``table`` through a foreign key."""
    return {t for t in tables if any(hub == table for _, hub in table_rules(t).foreign_keys)}


def post_tag_names(posts: DataFrame) -> DataFrame:
    """One row per tag piece of every post of a raw export: ``post_id`` and ``tag_name``.

    The stored tags (stripped, cut to 250 code points) are split at every
    ``><``; empty pieces are dropped before each piece loses its leading and
    trailing ``<`` and ``>``, so ``<>`` yields the name ''. A tag repeated in
    a post gives two rows.
    """
    stored = F.coalesce(strip_and_cap(S.text_value(posts, "Tags"), 250), F.lit(""))
    key = S.integer_value(posts, "Id")
    pieces = posts.select(key.alias("post_id"), stored.alias("_tags")).where(F.col("_tags") != "")
    return (pieces.select("post_id", F.explode(F.split("_tags", "><")).alias("_piece"))
            .where(F.col("_piece") != "")
            .select("post_id", F.btrim("_piece", F.lit("<>")).alias("tag_name")))


def build_post_tag_link(posts: DataFrame, tags: DataFrame, load_date: LoadTime) -> DataFrame:
    """Distinct (post, tag) pairs where a post's tag name equals a stored tag name.

    The tag list is small and does not grow with the data, but its size is
    not assumed: Spark's adaptive planner broadcasts it when it is below the
    broadcast threshold and shuffles otherwise. Pieces are de-duplicated per
    post before the join, so a repeated tag costs nothing extra.
    """
    spec = LINKS["post_tag"][1]
    names = post_tag_names(posts).distinct()
    stored = tags.select(S.integer_value(tags, "Id").alias("tag_id"),
                         F.coalesce(strip_and_cap(S.text_value(tags, "TagName"), 35), F.lit("")).alias("tag_name"))
    pairs = names.join(stored, "tag_name").select(F.col("post_id").alias("_a"), F.col("tag_id").alias("_b"))
    if callable(load_date):
        times = posts.select(S.integer_value(posts, "Id").alias("_a"),
                             load_time_column(load_date, posts).alias("_lt"))
        pairs = pairs.distinct().join(times, "_a")
        lt = F.col("_lt")
    else:
        pairs = pairs.distinct()
        lt = load_time_column(load_date, pairs)
    return pairs.select(
        composite_hash_key("_a", "_b").alias(spec.key_column),
        hash_key("_a").alias("post_hk"), hash_key("_b").alias("tag_hk"),
        lt.alias("load_date"), F.lit(spec.source_name).alias("source"))


class LazyTables(Mapping):
    """A mapping whose tables are built on first access and then kept.

    Queries over the vault usually read two or three of its tables; building
    only those keeps planning time independent of the model's size.
    """

    def __init__(self, names: Iterable[str], build):
        self._names = tuple(names)
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def lazy_vault_tables(sources: Mapping[str, DataFrame], load_date: LoadTime | Mapping[str, LoadTime],
                      extended: bool = False, hot_share: float | None = None) -> LazyTables:
    """The vault as a ``LazyTables`` mapping: each table is planned when first used."""
    names = EXTENDED_TABLES if extended else MODEL_TABLES
    return LazyTables(names, lambda n: build_vault(sources, load_date, extended=extended,
                                                   hot_share=hot_share, only=[n])[n])


def _load_time(load_date: LoadTime | Mapping[str, LoadTime], source: str) -> LoadTime:
    if isinstance(load_date, Mapping):
        return load_date[source]
    return load_date


class WithEmptyDefaults(Mapping):
    """Sources where an absent export reads as an empty table with just ``Id``.

    Lets a build of a few tables run when only the exports they read exist.
    """

    def __init__(self, sources: Mapping[str, DataFrame], spark):
        self._sources = sources
        self._spark = spark
        self._empty: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._sources:
            return self._sources[name]
        if name not in SOURCE_NAMES:
            raise KeyError(name)
        if self._empty is None:
            self._empty = self._spark.createDataFrame([], "Id bigint")
        return self._empty

    def __iter__(self):
        return iter(SOURCE_NAMES)

    def __len__(self) -> int:
        return len(SOURCE_NAMES)


class _Staged(Mapping):
    """Sources with the posts headers repaired, each staged when first used."""

    def __init__(self, sources: Mapping[str, DataFrame]):
        self._sources = sources
        self._done: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._done:
            df = self._sources[name]
            self._done[name] = S.repair_headers(df) if name == "posts" else df
        return self._done[name]

    def __iter__(self):
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)


def stage_sources(sources: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Repair the posts headers; other sources pass through unchanged."""
    return _Staged(sources)


class _Parents(Mapping):
    """Hub entity to its staged source, looked up when a link checks it."""

    def __init__(self, src: Mapping[str, DataFrame]):
        self._src = src

    def __getitem__(self, entity: str) -> DataFrame:
        return self._src[ENTITY_SOURCE[entity]]

    def __iter__(self):
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


def build_vault(sources: Mapping[str, DataFrame], load_date: LoadTime | Mapping[str, LoadTime],
                extended: bool = False, hot_share: float | None = None,
                only: Iterable[str] | None = None, min_rows: int | None = None) -> dict[str, DataFrame]:
    """The vault tables as lazy DataFrames, keyed by table name.

    ``load_date`` is one time for every table, or a mapping from source name
    to its time (a fixed time or a per-row expression). With ``extended`` the
    post-tag link is filled, ``link_user_comment`` is added and the post and
    comment satellites gain ``creationdate``. ``hot_share`` turns on the
    skew-aware existence check of ``qavault.operators.joins`` for links with
    at least ``min_rows`` source rows. ``only`` restricts the build to the
    named tables.
    """
    src = stage_sources(sources)
    order = EXTENDED_TABLES if extended else MODEL_TABLES
    wanted = set(order if only is None else only)
    skew = {} if min_rows is None else {"min_rows": min_rows}
    out: dict[str, DataFrame] = {}
    for e in ENTITIES:
        if f"hub_{e}" not in wanted and f"sat_{e}" not in wanted:
            continue
        df = src[ENTITY_SOURCE[e]]
        lt = _load_time(load_date, ENTITY_SOURCE[e])
        out[f"hub_{e}"] = build_hub(df, HUBS[e], lt)
        spec = SATELLITES[e]
        if extended and e in EVENT_TIME:
            spec = SatelliteSpec(spec.entity, spec.attributes + (EVENT_TIME[e],), spec.key)
        out[f"sat_{e}"] = build_satellite(df, spec, lt)
    parents = _Parents(src)
    for name, (source, spec) in LINKS.items():
        if spec.table not in wanted:
            continue
        lt = _load_time(load_date, source)
        if name == "post_tag":
            out[spec.table] = (build_post_tag_link(src["posts"], src["tags"], lt) if extended
                               else empty_link(src["posts"], spec))
        else:
            out[spec.table] = build_link(src[source], spec, parents, lt, hot_share, **skew)
    if extended and "link_user_comment" in wanted:
        source, spec = USER_COMMENT
        out[spec.table] = build_link(src[source], spec, parents, _load_time(load_date, source),
                                     hot_share, **skew)
    return {t: out[t] for t in order if t in out}
