"""Loads that bring a published vault up to date, and point-in-time satellite reads.

A later export is merged into the vault instead of replacing it. Hub and link
keys are inserted once, with the time of the load that first brought them, and a
satellite gains a version ``(hash key, load time)`` only where the cleaned
attributes differ from the key's latest. Only new rows are written; they are
checked and then published together. Replaying an export therefore adds nothing, and a
run stopped before it publishes leaves the vault as it was.

A row can name a parent that no export has brought yet, such as a comment whose
post is still to come. Its two ids wait in a table beside the link, and the load
that brings the parent makes the link.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.functions.columns import composite_hash_key, hash_key
from qavault.operators import staging as S
from qavault.operators.vault import LoadTime, build_hub, build_satellite, link_candidates, link_rows, load_time_column
from qavault.plans.model import ENTITY_SOURCE, HUBS, LINKS, MODEL_TABLES, SATELLITES, stage_sources, table_columns
from qavault.plans.refresh import check_written
from qavault.sources.store import VaultStore


def _compared(df: DataFrame, attributes: Iterable[str]) -> Column:
    """The attributes in a short form that differs where they do: a digest stands for the texts."""
    texts = [c for c in attributes if isinstance(df.schema[c].dataType, T.StringType)]
    digest = F.sha2(F.concat(*[F.coalesce(F.sha2(c, 256), F.lit("-")) for c in texts]), 256)
    return F.struct(*[c for c in attributes if c not in texts], *([F.unhex(digest).alias("_texts")] if texts else []))


def latest_versions(sat: DataFrame, key: str) -> DataFrame:
    """The latest version of every key: ``key`` and its attributes, as ``_compared`` gives them, in ``_latest``.

    One aggregation per key with ``max_by``, so no window sorts the table and no long text is shuffled.
    """
    attrs = [c for c in sat.columns if c not in (key, "load_date")]
    return (sat.select(key, "load_date", _compared(sat, attrs).alias("_version"))
            .groupBy(key).agg(F.max_by("_version", "load_date").alias("_latest")))


def _pair_key(a: Column, b: Column) -> Column:
    """One digest for the two hash keys of a link without a key of its own."""
    return F.unhex(F.sha2(F.concat(a, b), 256))


def _entity_news(store: VaultStore, export: DataFrame, load_date: LoadTime, entity: str) -> dict[str, DataFrame]:
    """The hub keys and satellite versions that ``export`` adds to the vault."""
    hub_spec, sat_spec = HUBS[entity], SATELLITES[entity]
    hk = hub_spec.hash_column
    # compared by id, which is far shorter than its hash key
    present = store.read(hub_spec.table).select(F.col(hub_spec.business_key).alias("_id"))
    hub = build_hub(export.join(present, S.integer_value(export, hub_spec.key) == F.col("_id"), "left_anti"), hub_spec, load_date)
    sat = build_satellite(export, sat_spec, load_date)
    latest = latest_versions(store.read(sat_spec.table), hk)
    changed = (sat.join(latest, hk, "left")
               .where(F.col("_latest").isNull() | ~_compared(sat, [a.name for a in sat_spec.attributes]).eqNullSafe(F.col("_latest")))
               .select(*sat.columns))
    return {hub_spec.table: hub, sat_spec.table: changed}


def _merge(store: VaultStore, load: str, counts: Mapping[str, int], waiting: Iterable[str] = ()) -> dict[str, int]:
    """Check a load's rows and publish them beside the present ones; the lists of ``waiting`` replace theirs."""
    names = [n for n in counts if n not in waiting]
    check_written(store, load, names, beside=True)
    store.publish(load, waiting, beside=[n for n in names if counts[n]])
    return {n: counts[n] for n in names}


def _create_missing(store: VaultStore, names: Iterable[str]) -> None:
    for name in names:
        store.create(name, T.StructType([T.StructField(c.name, c.data_type) for c in table_columns(name)]))


def incremental_load(store: VaultStore, export: DataFrame, load_date: LoadTime, entity: str = "user") -> dict[str, int]:
    """Merge one export of ``entity`` into the vault, without its links; return the rows added per table."""
    _create_missing(store, (HUBS[entity].table, SATELLITES[entity].table))
    return _merge(store, *store.write(_entity_news(store, export, load_date, entity)))


def delta_load(store: VaultStore, exports: Mapping[str, DataFrame], load_date: LoadTime) -> dict[str, int]:
    """Merge exports of any of the seven tables into the vault; return the rows added per table.

    An export may hold all rows or only new and changed ones. A vault without
    tables is filled from nothing. A null or repeated id, except in
    ``post_links``, fails the load and leaves the vault as it was.
    """
    _create_missing(store, MODEL_TABLES)
    src = stage_sources(exports)
    entities = [e for e, source in ENTITY_SOURCE.items() if source in exports]
    news: dict[str, DataFrame] = {}
    for e in entities:
        news |= _entity_news(store, src[ENTITY_SOURCE[e]], load_date, e)
    load, counts = store.write(news)
    written = store.written(load, news)

    def known(entity: str) -> DataFrame:
        hub = HUBS[entity]
        ids = store.read(hub.table).select(hub.business_key)
        return ids.unionByName(written[hub.table].select(hub.business_key)) if hub.table in written else ids

    links: dict[str, DataFrame] = {}
    lists = store.table_names()
    for source, spec in LINKS.values():
        if spec.name == "post_tag":
            continue
        pairs = link_candidates(src[source], spec).select("_a", "_b") if source in exports else None
        wait = f"waiting_{spec.name}"
        if wait in lists:
            earlier = store.read(wait)
            pairs = earlier if pairs is None else pairs.unionByName(earlier)
        if pairs is None:
            continue
        for name, end in zip(("_a", "_b"), spec.ends):
            pairs = S.drop_missing_keys(pairs, name, end.zero_is_missing)
        pairs = pairs.distinct().withColumn("_known", F.lit(True))
        for name, end in zip(("_a", "_b"), spec.ends):
            if end.check:  # the other end is the row's own id
                found = known(end.hub).toDF(name).withColumn("_found", F.lit(True))
                pairs = (pairs.join(found, name, "left")
                         .withColumn("_known", F.col("_known") & F.col("_found").isNotNull()).drop("_found"))
        present = store.read(spec.table)
        if spec.own_key:
            key, present = composite_hash_key("_a", "_b"), present.select(F.col(spec.key_column).alias("_key"))
        else:
            key = _pair_key(hash_key("_a"), hash_key("_b"))
            present = present.select(_pair_key(*[F.col(end.column) for end in spec.ends]).alias("_key"))
        # the other hash keys are made after the join, which then shuffles the ids in their place
        made = pairs.where("_known").select("_a", "_b", key.alias("_key")).join(present, "_key", "left_anti")
        links[spec.table] = link_rows(made, spec, load_date)
        links[wait] = pairs.where("NOT _known").select("_a", "_b")
    try:
        counts |= store.write(links, load)[1]
    except Exception:
        store.abandon(load, news)
        raise
    return _merge(store, load, counts, waiting=[n for n in links if n.startswith("waiting_")])


def rows_per_load(store: VaultStore, times: Mapping[str, LoadTime], names: Iterable[str] = MODEL_TABLES) -> DataFrame:
    """One row per table with the number of its rows loaded at each of ``times``, in columns of their names."""
    parts = []
    for name in names:
        df = store.read(name)
        parts.append(df.agg(*[F.count_if(F.col("load_date") == load_time_column(at, df)).cast("bigint").alias(c) for c, at in times.items()])
                     .select(F.lit(name).alias("table_name"), *times))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def as_of(store: VaultStore, times: Sequence, entity: str = "user",
          columns: Sequence[str] = ("reputation", "displayname")) -> DataFrame:
    """Each key's satellite version as it stood at each of ``times``.

    One row per (as_of, key) that has a version with ``load_date <= as_of``:
    the latest such version. The times are a short list given by the caller;
    each is one filter and one aggregation, and the results are unioned.
    """
    hub_spec, sat_spec = HUBS[entity], SATELLITES[entity]
    hk = hub_spec.hash_column
    sat = store.read(sat_spec.table)
    hub = store.read(hub_spec.table).select(hk, hub_spec.business_key)
    parts = []
    for t in times:
        at = load_time_column(t, sat)
        chosen = (sat.where(F.col("load_date") <= at).groupBy(hk)
                  .agg(F.max_by(F.struct("load_date", *columns), F.col("load_date")).alias("_v")))
        parts.append(chosen.select(at.alias("as_of"), hk, *[F.col(f"_v.{c}").alias(c)
                                                          for c in ("load_date", *columns)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.join(hub, hk)
            .select("as_of", hub_spec.business_key, "load_date", *columns))
