"""Integrity checks and audits of raw exports and vault tables.

Every check returns a small DataFrame of counts. Parquet enforces neither keys
nor NOT NULL, so these checks run before a vault is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.functions.columns import is_malformed_timestamp, strip_ws
from qavault.operators import staging as S
from qavault.operators.vault import link_candidates
from qavault.plans.model import LINKS, MODEL_TABLES, TableRules, table_rules


class IntegrityError(RuntimeError):
    """A check found violations; nothing was published."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _labelled(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, in the given order."""
    return _union([_labelled(df.agg(F.count(F.lit(1)).alias("row_count")), table_name=name)
                   for name, df in tables.items()])


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How well the text and number columns of ``tables`` are filled; one pass over each table.

    ``(table_name, column_name, row_count, filled_count, lowest, highest)``:
    ``filled_count`` leaves out null, '', '0' and 0; ``lowest`` and
    ``highest`` are of a number's values or a text's lengths in code points.
    """
    parts = []
    for name, df in tables.items():
        values = {f.name: f.dataType for f in df.schema if isinstance(f.dataType, (T.LongType, T.StringType))}
        measures = [F.count(F.lit(1)).alias("_rows")]
        for i, (c, kind) in enumerate(values.items()):
            text = isinstance(kind, T.StringType)
            size = F.length(c).cast("bigint") if text else F.col(c)
            filled = ~F.col(c).isin("", "0") if text else F.col(c) != 0
            measures += [F.count_if(filled).alias(f"_f{i}"), F.min(size).alias(f"_l{i}"), F.max(size).alias(f"_h{i}")]
        if values:
            stacked = ", ".join(f"'{c}', _rows, _f{i}, _l{i}, _h{i}" for i, c in enumerate(values))
            parts.append(df.agg(*measures).selectExpr(
                f"'{name}' AS table_name", f"stack({len(values)}, {stacked}) AS (column_name, row_count, filled_count, lowest, highest)"))
    return _union(parts)


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number of rows whose key is shared with another row (``violations``).

    Partial aggregation counts keys map-side, so a hot key costs one row per
    task before the shuffle.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))


def any_null(df: DataFrame, allowed: Sequence[str] = ()) -> Column:
    """True for rows with a null in any column outside ``allowed`` (one expression)."""
    checked = [f"`{c}` IS NULL" for c in df.columns if c not in allowed]
    return F.expr(" OR ".join(checked)) if checked else F.lit(False)


def _null_sql(df: DataFrame, allowed: Sequence[str]) -> str:
    checked = [f"`{c}` IS NULL" for c in df.columns if c not in allowed]
    return " OR ".join(checked) if checked else "false"


def _orphan_keys_sql(table: str, column: str, hub: str, hk: str) -> str:
    """Distinct values of ``column`` with no hub row, and how many rows hold each.

    Rows are counted per value first (map-side), so a hot parent key is one
    row per task and the join with the hub sees each value once.
    """
    return (f"SELECT p._k, p._n FROM (SELECT `{column}` AS _k, count(*) AS _n FROM {{{table}}} "
            f"GROUP BY `{column}`) p LEFT ANTI JOIN (SELECT `{hk}` AS _h FROM {{{hub}}}) h ON p._k = h._h")


def _foreign_key_sql(name: str, foreign_keys, tables: Mapping[str, DataFrame]) -> str:
    """Rows of ``name`` with at least one end missing from its hub, without a skewed join.

    One key: the rows holding orphan values. Two keys: rows orphaned at either
    end, ``Na + Nb - Nab``, where ``Nab`` semi-joins the rows with the two
    orphan-value sets, which are empty in a sound vault and broadcast when small.
    """
    orphans = [_orphan_keys_sql(name, c, hub, tables[hub].columns[0]) for c, hub in foreign_keys]
    # one-row aggregates joined side by side, so all of it stays one query plan
    sums = [f"(SELECT coalesce(sum(_n), 0) AS _s{i} FROM ({o}))" for i, o in enumerate(orphans)]
    if len(foreign_keys) == 1:
        return f"SELECT '{name}' AS table_name, 'foreign_key' AS rule, CAST(_s0 AS BIGINT) AS violations FROM {sums[0]}"
    # a null end is an orphan end; other values are orphans when in the orphan set
    both = " AND ".join(f"(`{c}` IS NULL OR `{c}` IN (SELECT _k FROM ({o}) WHERE _k IS NOT NULL))"
                        for (c, _), o in zip(foreign_keys, orphans))
    overlap = f"(SELECT count(*) AS _both FROM {{{name}}} WHERE {both})"
    return (f"SELECT '{name}' AS table_name, 'foreign_key' AS rule, CAST(_s0 + _s1 - _both AS BIGINT) AS violations "
            f"FROM {sums[0]} CROSS JOIN {sums[1]} CROSS JOIN {overlap}")


def _suspects(tables: Mapping[str, DataFrame], rules) -> list[str]:
    """The tables that break a rule, or might: in doubt a table is named.

    Every row offers its own key and the keys it refers to. All of them meet in
    one aggregation by key, combined before the shuffle, so a key that a tenth
    of all votes refer to is one row per task. A 64-bit hash
    stands for each key, which makes the shuffle less than half as large. Two keys with one
    hash put a table in doubt; they could hide a row without a parent only if that
    row's key were one of them, a chance of one in 10^11 with 10^8 parents.
    """
    names = list(tables)
    offered = []
    for i, name in enumerate(names):
        r: TableRules = rules(name)
        keys = [(names.index(hub), c, "reference") for c, hub in r.foreign_keys]
        if r.primary_key and len(r.primary_key) > 1:  # versions of a key, which must differ in their time
            keys = [(keys[0][0] if keys else -1 - i, r.primary_key[0], "version")]
        elif r.primary_key:
            keys.insert(0, (i, r.primary_key[0], "own"))
        keys = keys or [(-1 - i, tables[name].columns[0], "none")]  # then only nulls are looked for
        at = F.col(r.primary_key[1]) if r.primary_key and len(r.primary_key) > 1 else F.lit(None).cast("timestamp_ntz")
        nulls = any_null(tables[name], r.nullable)
        rows = [F.struct(F.lit(of).alias("of"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("key"), F.lit(role).alias("role"), at.alias("at"),
                         F.lit(1 << i).cast("bigint").alias("bit"), (nulls if j == 0 else F.lit(False)).alias("nulls")) for j, (of, c, role) in enumerate(keys)]
        df = tables[name]
        offered.append(df.select(rows[0].alias("r")).select("r.*") if len(rows) == 1 else df.select(F.inline(F.array(*rows))))

    def bits(condition: Column) -> Column:
        return F.bit_or(F.when(condition, F.col("bit")).otherwise(0))

    role = F.col("role")
    per_key = _union(offered).groupBy("of", "key").agg(
        F.count_if(role == "own").alias("own"), bits(role == "own").alias("owner"),
        F.count_if(role == "version").alias("versions"), bits(role == "version").alias("versioned"),
        F.min("at").alias("first"), F.max("at").alias("last"), bits(role != "own").alias("users"), bits(F.col("nulls")).alias("nulls"))
    clash = (F.col("versions") > 2) | ((F.col("versions") == 2) & F.col("first").eqNullSafe(F.col("last")))
    found = per_key.select(
        F.when(F.col("own") > 1, F.col("owner")).otherwise(0)
        .bitwiseOR(F.when(clash, F.col("versioned")).otherwise(0))
        .bitwiseOR(F.when((F.col("own") == 0) & (F.col("of") >= 0), F.col("users")).otherwise(0))
        .bitwiseOR(F.col("nulls")).alias("bits")).agg(F.bit_or("bits")).first()[0] or 0
    return [n for i, n in enumerate(names) if found >> i & 1]


def constraint_violations(tables: Mapping[str, DataFrame], rules=table_rules) -> DataFrame:
    """``(table_name, rule, violations)`` for primary keys, foreign keys and NOT NULL.

    ``primary_key`` counts rows sharing their key with another row (absent for
    a table without a key), ``foreign_key`` counts rows whose hub key has no
    hub row, ``not_null`` counts rows with a null in any column. One
    aggregation by key finds the tables that can hold violations; only these
    are counted in detail.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for name in tables:
        r = rules(name)
        counts |= {(name, rule): 0 for rule, applies in
                   (("primary_key", r.primary_key), ("foreign_key", r.foreign_keys), ("not_null", True)) if applies}
    suspects = _suspects(tables, rules)
    if suspects:
        counts |= {(v.table_name, v.rule): v.violations for v in _counted_violations(tables, suspects, rules).collect()}
    return spark.createDataFrame([(*k, n) for k, n in counts.items()], "table_name string, rule string, violations bigint")


def _counted_violations(tables: Mapping[str, DataFrame], names: Sequence[str], rules) -> DataFrame:
    """The violations of the named tables, row by row."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name in names:
        r: TableRules = rules(name)
        nulls = _null_sql(tables[name], r.nullable)
        if r.primary_key:
            keys = ", ".join(f"`{k}`" for k in r.primary_key)
            parts.append(
                f"SELECT '{name}' AS table_name, stack(2, 'primary_key', pk, 'not_null', nn) AS (rule, violations) "
                f"FROM (SELECT CAST(coalesce(sum(CASE WHEN _n > 1 THEN _n END), 0) AS BIGINT) AS pk, "
                f"CAST(coalesce(sum(_nulls), 0) AS BIGINT) AS nn "
                f"FROM (SELECT count(*) AS _n, count_if({nulls}) AS _nulls FROM {{{name}}} GROUP BY {keys}))")
        else:
            parts.append(f"SELECT '{name}' AS table_name, 'not_null' AS rule, CAST(count_if({nulls}) AS BIGINT) AS violations FROM {{{name}}}")
        if r.foreign_keys:
            parts.append(_foreign_key_sql(name, r.foreign_keys, tables))
    return spark.sql("\nUNION ALL\n".join(parts), **dict(tables))


def require_no_violations(violations: DataFrame) -> DataFrame:
    """Raise ``IntegrityError`` when any count is non-zero; return the rows otherwise."""
    rows = violations.collect()
    bad = [r for r in rows if r.violations]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise IntegrityError(f"integrity violations: {detail}")
    return violations.sparkSession.createDataFrame(rows, violations.schema)


def link_load_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Account for every source row offered to each loaded link.

    ``missing`` rows have a null (or, where 0 means missing, zero) key,
    ``orphan`` rows name no parent, ``repeated`` rows repeat an earlier kept
    pair of a de-duplicated link; ``kept`` is the link's row count, so
    ``input_rows = kept + missing + orphan + repeated``.
    """
    src = {k: (S.repair_headers(v) if k == "posts" else v) for k, v in sources.items()}
    entity_source = {"user": "users", "post": "posts", "comment": "comments", "vote": "votes",
                     "badge": "badges", "tag": "tags"}
    parts = []
    for name in ("post_user", "post_comment", "user_badge", "user_vote", "post_vote", "post_post"):
        source, spec = LINKS[name]
        rows = link_candidates(src[source], spec)
        checked = [(col, end) for col, end in zip(("_a", "_b"), spec.ends) if end.check]
        if len(checked) == 1:
            counts = _single_key_report(rows, *checked[0], src[entity_source[checked[0][1].hub]])
        else:
            counts = _pair_report(rows, checked, src, entity_source)
        parts.append(_labelled(counts, link_name=f"link_{name}"))
    return _union(parts)


def _single_key_report(rows: DataFrame, col: str, end, parent: DataFrame) -> DataFrame:
    """Report counts for a link with one checked key.

    Rows are counted per key value first (map-side, so a hot key is one row
    per task), then each distinct value is classified against the parent.
    """
    per_key = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ids = parent.select(S.integer_value(parent, "Id").alias(col), F.lit(True).alias("_e"))
    miss = F.col(col).isNull()
    if end.zero_is_missing:
        miss = miss | (F.col(col) == 0)
    kind = F.when(miss, "missing").when(F.col("_e").isNull(), "orphan").otherwise("kept")
    classified = per_key.join(ids, col, "left").select(kind.alias("_k"), "_n")
    return classified.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("_k") == "kept", F.col("_n"))), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("_k") == "missing", F.col("_n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_k") == "orphan", F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan"),
        F.lit(0).cast("bigint").alias("repeated"))


def _pair_report(rows: DataFrame, checked, src, entity_source) -> DataFrame:
    """Report counts for a de-duplicated link with two checked ends.

    Rows are counted per ordered pair first, so repeated rows and repeated
    pairs cost one row per task before any join.
    """
    per_pair = rows.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    missing = F.lit(False)
    orphan = F.lit(False)
    for i, (col, end) in enumerate(checked):
        miss = F.col(col).isNull()
        if end.zero_is_missing:
            miss = miss | (F.col(col) == 0)
        missing = missing | miss
        parent = src[entity_source[end.hub]]
        ids = parent.select(S.integer_value(parent, "Id").alias(col), F.lit(True).alias(f"_e{i}"))
        per_pair = per_pair.join(ids, col, "left")
        orphan = orphan | F.col(f"_e{i}").isNull()
    kind = F.when(missing, "missing").when(orphan, "orphan").otherwise("kept")
    classified = per_pair.select(kind.alias("_k"), "_n")
    return classified.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count_if(F.col("_k") == "kept").cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("_k") == "missing", F.col("_n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_k") == "orphan", F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan"),
        F.coalesce(F.sum(F.when(F.col("_k") == "kept", F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("repeated"))


# Columns whose text the satellites cut, with the caps in code points.
TEXT_CAPS = {
    "users": {"DisplayName": 40, "WebsiteUrl": 200, "Location": 100, "AboutMe": 800,
              "ProfileImageUrl": 200, "EmailHash": 32},
    "posts": {"Title": 250, "Tags": 250},
    "comments": {"Text": 600, "UserDisplayName": 30},
    "badges": {"Name": 50},
    "tags": {"TagName": 35},
}
POST_DATE_COLUMNS = ("CreaionDate", "LasActivityDate", "LastEditDate", "ClosedDate", "CommunityOwnedDate")
KEYED_SOURCES = ("users", "posts", "comments", "badges", "votes", "tags")


def staging_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rule, violations)`` over the raw exports.

    ``null_id`` and ``repeated_id`` (every row whose Id occurs more than once)
    for each keyed export; ``malformed_date`` for the posts date texts;
    ``too_long`` for text longer than its cap after stripping white space.
    """
    parts = []
    for t in ("users", "posts", "comments", "badges", "votes", "tags", "post_links"):
        if t not in sources:
            continue
        df = sources[t]
        aggs: list[tuple[str, str, Column]] = []
        if t in KEYED_SOURCES:
            aggs.append(("Id", "null_id", F.count_if(F.col("Id").isNull())))
        if t == "posts":
            for c in POST_DATE_COLUMNS:
                actual = S.find_column(df, c)
                if actual is not None:
                    aggs.append((c, "malformed_date", F.count_if(is_malformed_timestamp(F.col(actual)))))
        for c, cap in TEXT_CAPS.get(t, {}).items():
            actual = S.find_column(df, c)
            if actual is not None:
                aggs.append((c, "too_long", F.count_if(F.length(strip_ws(F.col(actual))) > cap)))
        if aggs:
            one = df.agg(*[a.alias(f"_v{i}") for i, (_, _, a) in enumerate(aggs)])
            stack = ", ".join(f"'{c}', '{r}', `_v{i}`" for i, (c, r, _) in enumerate(aggs))
            parts.append(one.selectExpr(f"'{t}' as table_name",
                                        f"stack({len(aggs)}, {stack}) as (column_name, rule, violations)"))
        if t in KEYED_SOURCES:
            rep = duplicate_key_rows(df.where(F.col("Id").isNotNull()), ["Id"])
            parts.append(rep.select(F.lit(t).alias("table_name"), F.lit("Id").alias("column_name"),
                                    F.lit("repeated_id").alias("rule"), "violations"))
    return _union(parts).select("table_name", "column_name", "rule",
                                F.col("violations").cast("bigint").alias("violations"))


def require_valid_sources(sources: Mapping[str, DataFrame]) -> None:
    """Fail when any keyed export has a null or repeated Id."""
    keyed = {t: sources[t] for t in KEYED_SOURCES if t in sources}
    parts = []
    for t, df in keyed.items():
        parts.append(_labelled(df.agg(F.count_if(F.col("Id").isNull()).cast("bigint").alias("violations")),
                               table_name=t, rule="null_id"))
        parts.append(_labelled(duplicate_key_rows(df.where(F.col("Id").isNotNull()), ["Id"]),
                               table_name=t, rule="repeated_id"))
    require_no_violations(_union(parts))


def require_values(df: DataFrame, column: str) -> None:
    """Fail when ``column`` is null in any row."""
    if not df.where(F.col(column).isNull()).isEmpty():
        raise IntegrityError(f"{column} must not be null")


def present_tables(names: Sequence[str], expected: Sequence[str] = MODEL_TABLES) -> list[tuple[str, bool]]:
    """``(table_name, present)`` for every expected table."""
    have = set(names)
    return [(t, t in have) for t in expected]

