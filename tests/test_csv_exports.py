"""CSV exports in files of their own column order, and the schema of the vault."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qavault import jobs
from qavault.operators.quality import IntegrityError
from qavault.plans.model import MODEL_TABLES, build_vault
from qavault.plans.refresh import create_schema, full_refresh, postgres_schema
from qavault.sources.raw import RAW_TABLES, ROWS_PER_FILE, read_csv, read_csv_exports, read_sources, write_csv
from qavault.sources.store import VaultStore, new_vault_store

T = dt.datetime(2025, 1, 1)


def test_files_are_read_by_their_own_header(spark, tmp_path):
    a = spark.createDataFrame([(1, "x, y"), (2, "nan")], "Id bigint, Text string")
    b = spark.createDataFrame([("line\nbreak", 7, 3)], "Text string, Score bigint, Id bigint")
    write_csv(a, str(tmp_path / "t.csv" / "one"), files=1)
    write_csv(b, str(tmp_path / "t.csv" / "two"), files=1)
    got = {tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv")).select("Id", "Text", "Score").collect()}
    assert got == {("1", "x, y", None), ("2", None, None), ("3", "line\nbreak", "7")}
    with pytest.raises(ValueError, match="no CSV"):
        (tmp_path / "empty").mkdir()
        read_csv(spark, str(tmp_path / "empty"))


def test_a_large_partition_is_written_in_several_files(spark, tmp_path):
    rows = spark.range(2 * ROWS_PER_FILE + 1, numPartitions=1)
    write_csv(rows, str(tmp_path / "t.csv"))
    assert len(list((tmp_path / "t.csv").glob("*.csv"))) == 3
    back = read_csv(spark, str(tmp_path / "t.csv")).agg(F.count("id"), F.sum("id")).first()
    assert tuple(back) == tuple(rows.agg(F.count("id"), F.sum("id")).first())


def test_a_folder_of_exports_gives_the_vault_of_its_tables(spark, sf0001, tmp_path):
    src = read_sources(spark, sf0001)
    for name in RAW_TABLES:
        rows = src[name]
        for part, columns in enumerate((rows.columns, rows.columns[::-1])):
            write_csv(rows.where(F.pmod("Id", F.lit(2)) == part), str(tmp_path / f"{name}.csv" / str(part)), columns, files=1)
    database = new_vault_store(spark, "csv").database
    profile = {(r.table_name, r.column_name): r for r in jobs.refresh_from_csv(spark, str(tmp_path), database).collect()}
    plain = new_vault_store(spark)
    full_refresh(plain, src, T)
    vault = VaultStore(spark, database)
    for name in MODEL_TABLES:
        if name not in ("sat_tag", "sat_user", "sat_comment", "sat_badge"):  # whose texts 'nan', 'null' and so on are missing in CSV
            assert sorted(map(tuple, vault.read(name).collect())) == sorted(map(tuple, plain.read(name).collect())), name
    assert vault.read("sat_tag").where("tagname IN ('nan', 'null')").isEmpty()
    posts = plain.read("sat_post").agg(F.count_if(F.col("score") != 0), F.min("score"), F.max("score")).first()
    found = profile["sat_post", "score"]
    assert (found.filled_count, found.lowest, found.highest) == tuple(posts)
    # an export with a repeated id leaves the vault as it was
    write_csv(src["users"].limit(1), str(tmp_path / "users.csv" / "again"), files=1)
    with pytest.raises(IntegrityError):
        full_refresh(vault, read_csv_exports(spark, str(tmp_path)), T)
    assert VaultStore(spark, database).read("hub_user").count() == src["users"].count()


def test_schema_is_that_of_the_loads(spark, sf0001):
    store = new_vault_store(spark)
    full_refresh(store, read_sources(spark, sf0001), T)
    store.write({"other": spark.range(3)})
    found = create_schema(store).collect()
    assert {r.table_name for r in found} == set(MODEL_TABLES) and {r.row_count for r in found} == {0}
    assert "other" in store.table_names()
    for name, df in build_vault(read_sources(spark, sf0001), T).items():
        assert [(r.column_name, r.data_type) for r in found if r.table_name == name] == df.dtypes, name
    kinds = {(r.table_name, r.column_name): (r.postgres_type, r.primary_key, r.nullable) for r in found}
    assert kinds["sat_user", "displayname"] == ("varchar(40)", False, True)
    assert kinds["sat_post", "body"] == ("text", False, True)
    assert kinds["sat_post", "load_date"] == ("timestamp", True, False)
    assert kinds["link_post_vote", "post_vote_hk"] == ("bytea", False, False)


def test_postgres_statements():
    statements = {s.split()[2]: s for s in postgres_schema()}
    assert list(statements) == list(MODEL_TABLES)
    assert "PRIMARY KEY (user_hk, load_date)" in statements["sat_user"]
    assert "FOREIGN KEY (post_vote_hk) REFERENCES hub_post" in statements["link_post_vote"]
    assert "PRIMARY KEY" not in statements["link_post_vote"]
