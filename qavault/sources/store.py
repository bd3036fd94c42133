"""Vault tables in a database of Spark's catalog, published together.

The rows of a table lie in a Parquet table named after it with ``_rows`` at the
end, partitioned by the load that brought them. Readers use the view with the
table's own name, which shows the loads that the view ``published`` lists for it.
A load inserts its partitions into as many tables as it likes; replacing
``published`` then shows them all at once. A load that fails or is stopped stays
unlisted, so readers go on seeing what they saw before.

One job at a time may publish to a database. A vault is found again by the name of
its database, in any session that shares the catalog.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster uses for job output: ``spark.checkpoint.dir``.

    A session that runs on one machine alone and names none gets a fresh
    temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="qavault-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def new_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{new_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory that this run created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class Scratch:
    """Intermediate tables of one run, written under the shared work root.

    ``write`` materializes a DataFrame as Parquet and returns it read back:
    the computation runs once, the plan of the result is a plain scan (so
    iterative jobs do not grow their lineage), and a lost executor re-reads
    files instead of recomputing earlier steps. ``release`` removes a table
    this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._n = 0

    def write(self, df: DataFrame) -> DataFrame:
        self._n += 1
        path = f"{self.root}/step-{self._n:05d}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        out = self.spark.read.parquet(path)
        out._scratch_path = path
        return out

    def release(self, df: DataFrame) -> None:
        path = getattr(df, "_scratch_path", None)
        if path is not None and path.startswith(self.root + "/"):
            remove_own_dir(self.spark, path)


class VaultStore:
    """The tables of one vault, found by the name of their catalog database.

    With ``buckets`` new tables named in ``bucket_by`` are bucketed and sorted
    on that column; joins and aggregations on the column between tables with
    the same bucket count then need no shuffle.
    """

    def __init__(self, spark: SparkSession, database: str,
                 buckets: int | None = None, bucket_by: Mapping[str, str] | None = None):
        self.spark = spark
        self.database = database
        self.buckets = buckets
        self.bucket_by = dict(bucket_by or {})
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE {database} LOCATION '{work_root(spark)}/{database}'")
        self.root = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    def loads(self) -> dict[str, list[str]]:
        """The loads that each table shows."""
        if not self.spark.catalog.tableExists(f"{self.database}.published"):
            return {}
        return dict(self.spark.table(f"{self.database}.published").first().loads)

    def create(self, name: str, schema: T.StructType) -> None:
        """Define a table, unless it exists; it shows no rows until a load is published."""
        full, loads = f"{self.database}.{name}", f"(SELECT loads['{name}'] FROM {self.database}.published)"
        if self.spark.catalog.tableExists(full + "_rows"):
            have = [(f.name, f.dataType) for f in self.spark.table(full + "_rows").schema if f.name != "load"]
            if have != [(f.name, f.dataType) for f in schema]:
                raise ValueError(f"{name} exists with other columns: {', '.join(n for n, _ in have)}")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            column = self.bucket_by.get(name) if self.buckets else None
            bucketed = f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {self.buckets} BUCKETS" if column else ""
            self.spark.sql(f"CREATE TABLE {full}_rows ({columns}, load string) USING parquet "
                           # a load then replaces its own partition only, if a stopped attempt left one
                           f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load) {bucketed} "
                           f"LOCATION '{self.root}/{name}'")
        if not self.spark.catalog.tableExists(full):
            if not self.spark.catalog.tableExists(f"{self.database}.published"):
                self._list({})
            shown = ", ".join(f"`{f.name}`" for f in schema)
            self.spark.sql(f"CREATE VIEW {full} AS SELECT {shown} FROM {full}_rows WHERE array_contains({loads}, load)")

    def write(self, tables: Mapping[str, DataFrame], load: str | None = None, parallel: int = 8) -> tuple[str, dict[str, int]]:
        """Write ``tables`` as a new load, or as further ones of ``load``; returns the load and the rows written per table.

        Up to ``parallel`` tables are written at once, so that small tables do
        not leave the cluster idle while large ones run. Rows are counted as
        they are written. If one table fails, nothing of the load is left.
        """
        load = load or new_id()
        for name, df in tables.items():
            self.create(name, df.schema)

        def insert(name: str) -> int:
            seen = Observation()
            rows = tables[name].observe(seen, F.count(F.lit(1)).alias("n")).withColumn("load", F.lit(load))
            rows.write.insertInto(f"{self.database}.{name}_rows", overwrite=True)
            return seen.get["n"]

        try:
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                return load, dict(zip(tables, pool.map(insert, tables)))
        except Exception:
            self.abandon(load, tables)
            raise

    def written(self, load: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """The rows that ``load`` brought to each table, published or not."""
        return {n: self.spark.table(f"{self.database}.{n}_rows").where(F.col("load") == load).drop("load") for n in names}

    def publish(self, load: str, names: Iterable[str], beside: Iterable[str] = ()) -> None:
        """Show ``load`` in the tables ``names`` in place of what they show now, and in those of ``beside`` together with it."""
        loads = self.loads()
        self._list(loads | {n: [load] for n in names} | {n: [*(loads.get(n) or []), load] for n in beside})

    def empty(self, names: Iterable[str]) -> None:
        """Let the named tables show no rows."""
        self._list(self.loads() | {n: [] for n in names})

    def _list(self, loads: Mapping[str, list[str]]) -> None:
        pairs = "".join(f", '{n}', CAST(array({', '.join(map(repr, ls))}) AS array<string>)" for n, ls in sorted(loads.items()))
        entries = f"map({pairs[2:]})" if pairs else "CAST(map() AS map<string, array<string>>)"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.published AS SELECT {entries} AS loads")

    def abandon(self, load: str, names: Iterable[str]) -> None:
        """Remove what this run wrote as ``load`` and didn't publish."""
        for name in names:
            remove_own_dir(self.spark, f"{self.root}/{name}/load={load}")
            self.spark.catalog.refreshTable(f"{self.database}.{name}_rows")

    def drop(self, names: Iterable[str]) -> None:
        """Take tables out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{name}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}_rows")
        self._list({n: ls for n, ls in self.loads().items() if n not in names})

    def table_names(self) -> list[str]:
        """The tables of the vault that exist, with or without rows."""
        found = {t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary}
        return sorted(n for n in found if n + "_rows" in found)

    def read(self, name: str) -> DataFrame:
        """Every row of a published table; an unknown name fails."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            raise KeyError(f"no published table named {name!r}")
        return self.spark.table(f"{self.database}.{name}")

    def read_all(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in self.table_names()}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a published table, matching columns by name; returns the whole table."""
        columns = self.read(name).columns
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {name} lack columns: {', '.join(missing)}")
        load, _ = self.write({name: df.select(*columns)})
        self.publish(load, [], beside=[name])
        return self.read(name)


def new_vault_store(spark: SparkSession, label: str = "vault",
                    buckets: int | None = None, bucket_by: Mapping[str, str] | None = None) -> VaultStore:
    """A store in a new database of its own."""
    return VaultStore(spark, f"{label}_{new_id().replace('-', '_').lower()}", buckets, bucket_by)
