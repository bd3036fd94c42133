"""Loading the vault: full refresh, single-entity loads, truncation and reports.

A load builds its tables lazily (``qavault.plans.model``), writes them to a
``VaultStore``, checks keys, foreign keys and NOT NULL on the
written files, and only then publishes them. A failed check raises and
removes the unpublished rows, so the previous vault stays readable and
unchanged. Because every table is a pure function of the input and the load
time, rerunning a load, or restarting one that was stopped, yields the same
vault.

Checking the written files rather than the lazy plans means the expensive
work (parsing, hashing, existence joins) runs once, and the written tables
cut the lineage: a lost executor during the checks only re-reads Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.operators.quality import (
    IntegrityError,
    constraint_violations,
    require_no_violations,
    row_counts,
)
from qavault.plans import analytics as A
from qavault.plans.model import (
    EXTENDED_TABLES,
    MODEL_TABLES,
    LazyTables,
    TableRules,
    WithEmptyDefaults,
    build_vault,
    dependants,
    table_columns,
    table_rules,
)
from qavault.sources.store import VaultStore

# Skew-aware existence checks for links: a key holding 1% of the child
# rows is checked by broadcast instead of by shuffle.
HOT_SHARE = 0.01


def check_written(store: VaultStore, load: str, names: Iterable[str], beside: bool = False) -> None:
    """Fail, and remove the load, if its rows break a key, foreign key or NOT NULL rule.

    Hubs that the load doesn't bring are those published now. With ``beside``
    the load adds to the published tables: its hubs are then checked together
    with their present rows, and other tables by their new rows alone.
    """
    written = store.written(load, names)
    try:
        present = set(store.table_names())
        needed = {hub for n in written for _, hub in table_rules(n).foreign_keys if hub in present}
        checked = dict(written)
        for hub in needed | {n for n in written if n.startswith("hub_")}:
            if hub not in written:
                checked[hub] = store.read(hub)
            elif beside:
                checked[hub] = written[hub].unionByName(store.read(hub))

        def rules(name):
            r = table_rules(name)
            return TableRules(r.primary_key, tuple((c, h) for c, h in r.foreign_keys if h in checked), r.nullable)

        require_no_violations(constraint_violations(checked, rules))
    except Exception:
        store.abandon(load, written)
        raise


def write_checked(store: VaultStore, tables: Mapping[str, DataFrame], counts: dict | None = None) -> Mapping[str, DataFrame]:
    """Write ``tables``, check them, publish them in place of the present ones; return them as read back.

    When ``counts`` is given it receives the row count of every table, taken while it was written.
    """
    load, written = store.write(tables)
    check_written(store, load, tables)
    store.publish(load, tables)
    if counts is not None:
        counts.update(written)
    return LazyTables(tables, lambda name: store.written(load, [name])[name])


def full_refresh(store: VaultStore, sources: Mapping[str, DataFrame], load_date,
                 extended: bool = False, hot_share: float | None = HOT_SHARE) -> DataFrame:
    """Replace the whole vault from the seven raw exports; return row counts.

    Hubs, satellites and links are written as one load, checked, and
    published together; the returned ``(table_name, row_count)`` rows were
    counted as the tables were written.
    """
    tables = build_vault(sources, load_date, extended=extended, hot_share=hot_share)
    counts: dict[str, int] = {}
    write_checked(store, tables, counts=counts)
    names = EXTENDED_TABLES if extended else MODEL_TABLES
    return store.spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")


def create_schema(store: VaultStore, extended: bool = False) -> DataFrame:
    """Drop and recreate every model table, empty; describe their columns.

    Tables outside the model stay as they are. One row per column:
    ``(table_name, column_name, data_type, postgres_type, primary_key,
    nullable, row_count)``, where ``postgres_type`` is the column's type in a
    PostgreSQL copy of the vault.
    """
    names = EXTENDED_TABLES if extended else MODEL_TABLES
    store.drop(names)
    rows = []
    for name in names:
        columns = table_columns(name, extended)
        store.create(name, T.StructType([T.StructField(c.name, c.data_type) for c in columns]))
        rows += [(name, c.name, c.data_type.simpleString(), c.postgres_type, c.primary_key, c.nullable) for c in columns]
    described = store.spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, postgres_type string, primary_key boolean, nullable boolean")
    return described.join(F.broadcast(row_count_audit(store, names)), "table_name")  # one row per table


def postgres_schema(extended: bool = False) -> list[str]:
    """The statements that create the vault's tables, with their keys, in PostgreSQL; hubs come first."""
    statements = []
    for name in EXTENDED_TABLES if extended else MODEL_TABLES:
        columns, rules = table_columns(name, extended), table_rules(name)
        lines = [f"{c.name} {c.postgres_type}" + ("" if c.nullable else " NOT NULL") for c in columns]
        if rules.primary_key:
            lines.append(f"PRIMARY KEY ({', '.join(rules.primary_key)})")
        lines += [f"FOREIGN KEY ({c}) REFERENCES {hub}" for c, hub in rules.foreign_keys]
        statements.append(f"CREATE TABLE {name} (\n    " + ",\n    ".join(lines) + "\n)")
    return statements


def row_count_audit(store: VaultStore, names: Iterable[str] = MODEL_TABLES) -> DataFrame:
    """``(table_name, row_count)`` of every named table; a missing one fails."""
    names, present = list(names), store.table_names()
    missing = [n for n in names if n not in present]
    if missing:
        raise IntegrityError(f"missing vault tables: {', '.join(missing)}")
    return row_counts({n: store.read(n) for n in names})


def load_entity(store: VaultStore, sources: Mapping[str, DataFrame], load_date, entity: str,
                links: Iterable[str] = (), hot_share: float | None = HOT_SHARE) -> Mapping[str, DataFrame]:
    """Load one entity's hub and satellite, plus the named links, as one version."""
    wanted = [f"hub_{entity}", f"sat_{entity}", *links] if entity else list(links)
    tables = build_vault(with_missing(sources), load_date, hot_share=hot_share, only=wanted)
    return write_checked(store, tables)


def with_missing(sources: Mapping[str, DataFrame], spark=None) -> Mapping[str, DataFrame]:
    """Sources for ``build_vault``; an absent export stands in as an empty one."""
    if spark is None:
        spark = sources[next(iter(sources))].sparkSession
    return WithEmptyDefaults(sources, spark)


def hub_with_satellite(tables: Mapping[str, DataFrame], entity: str) -> DataFrame:
    """The hub joined to its satellite on the hash key: the loaded entity rows."""
    hub = tables[f"hub_{entity}"]
    sat = tables[f"sat_{entity}"].drop("load_date")
    return hub.join(sat, f"{entity}_hk")


def truncate(store: VaultStore, names: Iterable[str] | None = None) -> DataFrame:
    """Empty the named tables (default: every model table) and their dependants.

    Tables that don't exist are skipped. All are emptied at once and keep
    their schemas. Returns ``(table_name, row_count)`` for every model table
    that exists afterwards.
    """
    targets = set(names if names is not None else EXTENDED_TABLES)
    for t in list(targets):
        targets |= dependants(t)
    present = store.table_names()
    store.empty([t for t in present if t in targets])
    return row_count_audit(store, [t for t in EXTENDED_TABLES if t in present])


def schema_verify(store: VaultStore, expected: Iterable[str] = MODEL_TABLES) -> DataFrame:
    """``(table_name, present)`` per model table; fails after reporting when one is missing."""
    from qavault.operators.quality import present_tables

    rows = present_tables(store.table_names(), tuple(expected))
    out = store.spark.createDataFrame(rows, "table_name string, present boolean")
    missing = [t for t, ok in rows if not ok]
    if missing:
        raise IntegrityError(f"missing vault tables: {', '.join(missing)}")
    return out


REPORTS = {
    "most_popular_tags": lambda v: A.most_popular_tags(v, 10),
    "most_edited_posts": lambda v: A.most_edited_posts(v, 10),
    "users_with_longest_comments": lambda v: A.users_with_longest_comments(v, 10),
    "fastest_commenters": lambda v: A.fastest_commenters(v, 10),
    "active_vs_non_active_users": A.active_vs_non_active_users,
    "ratio_comments_upvotes": A.ratio_comments_upvotes,
    "ratio_upvotes_edits": A.ratio_upvotes_edits,
    "views_per_question_ratio": A.views_per_question_ratio,
    "inactive_tag_ratio": A.inactive_tag_ratio,
    "avg_view_to_answer_ratio": A.avg_view_to_answer_ratio,
    "check_data_relationships": A.check_data_relationships,
    "tag_engagement_analysis": lambda v: A.tag_engagement_analysis(v, 10),
}


def materialize_reports(vault: Mapping[str, DataFrame], reports: VaultStore) -> DataFrame:
    """Compute the twelve named analytics and store each as a report table.

    All reports are published together, in place of earlier ones in the same
    database. A failing report fails the job and leaves the earlier reports.
    Returns ``(report, row_count)``.
    """
    tables = {name: fn(vault) for name, fn in REPORTS.items()}
    load, counts = reports.write(tables)
    reports.publish(load, tables)
    return reports.spark.createDataFrame(list(counts.items()), "report string, row_count bigint")


def _report_counts_sql() -> str:
    from qavault.plans import analytics_sql as Q

    queries = {
        "most_popular_tags": Q.MOST_POPULAR_TAGS, "most_edited_posts": Q.MOST_EDITED_POSTS,
        "users_with_longest_comments": Q.USERS_WITH_LONGEST_COMMENTS,
        "fastest_commenters": Q.FASTEST_COMMENTERS,
        "active_vs_non_active_users": Q.ACTIVE_VS_NON_ACTIVE_USERS,
        "ratio_comments_upvotes": Q.RATIO_COMMENTS_UPVOTES, "ratio_upvotes_edits": Q.RATIO_UPVOTES_EDITS,
        "views_per_question_ratio": Q.VIEWS_PER_QUESTION_RATIO, "inactive_tag_ratio": Q.INACTIVE_TAG_RATIO,
        "avg_view_to_answer_ratio": Q.AVG_VIEW_TO_ANSWER_RATIO,
        "check_data_relationships": Q.CHECK_DATA_RELATIONSHIPS,
        "tag_engagement_analysis": Q.TAG_ENGAGEMENT_ANALYSIS,
    }
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS report, CAST((SELECT count(*) FROM ({q})) AS BIGINT) AS row_count"
                                 for n, q in queries.items())


# Reference SQL (DuckDB): rows written per report.
MATERIALIZE_REPORTS_SQL = _report_counts_sql()
