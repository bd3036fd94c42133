"""Readers and writers for the raw community exports.

The exports come as one table per entity, either Parquet files (typed) or
headered CSV text. Readers are plain ``spark.read`` scans: Catalyst pushes
filters and column pruning into them, so a job that needs two columns reads
two columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("tags", "users", "posts", "comments", "badges", "votes", "post_links")

# Whole-field texts that pandas' CSV reader treats as missing by default; the
# exports were produced with that reader in mind, so they read as null here.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


# A task reads a whole CSV file, as quoted fields may span lines; so a file holds this many rows at most.
ROWS_PER_FILE = 250_000


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class _Sources(dict):
    """Raw tables read on first access (a read costs a footer scan)."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str]):
        super().__init__()
        self._spark, self._folder, self._names = spark, folder, tuple(names)

    def __getitem__(self, name: str) -> DataFrame:
        if not dict.__contains__(self, name):
            if name not in self._names:
                raise KeyError(name)
            dict.__setitem__(self, name, read_table(self._spark, self._folder, name))
        return dict.__getitem__(self, name)

    def __contains__(self, name) -> bool:
        return name in self._names

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def keys(self):
        return list(self._names)

    def items(self):
        return [(n, self[n]) for n in self._names]

    def values(self):
        return [self[n] for n in self._names]

    def get(self, name, default=None):
        return self[name] if name in self._names else default


def read_sources(spark: SparkSession, folder: str,
                 names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The named raw tables of ``folder``, each read when first used."""
    return _Sources(spark, folder, names)


def write_csv(df: DataFrame, path: str, columns: Iterable[str] | None = None,
              files: int | None = None) -> None:
    """Write ``df`` as headered CSV: quotes doubled, null as an empty field.

    Fields with commas, quotes or newlines are quoted. ``files`` sets the
    number of tasks that write; by default the partitioning of ``df`` is kept.
    Each writes one file, or several when it has over ``ROWS_PER_FILE`` rows.
    """
    out = df.select(*columns) if columns is not None else df
    if files is not None:
        out = out.repartition(files)
    (out.write.mode("errorifexists")
     .option("header", True)
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("quote", '"')
     .option("escape", '"')
     .option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their header. Only the start of each file is read."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
              .where("length > 0").select("path"))  # a list of names, not of contents
    files = sorted(r.path for r in listed.collect())
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = pool.map(lambda f: tuple(_csv_reader(spark).csv(f).columns), files)
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        found.setdefault(header, []).append(file)
    return found


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (spark.read
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST"))


def read_csv(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None,
             na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Read headered CSV with quoted multi-line fields, binding columns by name.

    ``path`` is a file or a folder. Every file is read by its own header, so
    columns may stand in another order in each; one that a file lacks is null
    there. Every field is read as text first; a whole field equal to one of
    ``na_tokens`` becomes null, then the columns named in ``types`` are cast.
    ``multiLine`` makes each file one split, so parallelism comes from the
    number of files.
    """
    groups = csv_headers(spark, path)
    if not groups:
        raise ValueError(f"no CSV file with a header in {path}")
    raw = None
    for files in groups.values():
        part = _csv_reader(spark).csv(files)
        raw = part if raw is None else raw.unionByName(part, allowMissingColumns=True)
    tokens = list(na_tokens)
    types = types or {}
    lowered = {k.lower(): v for k, v in types.items()}
    cols = []
    for c in raw.columns:
        value = F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`"))
        dtype = lowered.get(c.lower())
        if dtype is not None:
            if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
                value = F.regexp_replace(value, "T", " ")
            value = value.cast(dtype)
        cols.append(value.alias(c))
    return raw.select(*cols)


def read_csv_exports(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The named exports of ``folder``, each ``{table}.csv``, a file or a folder of files."""
    return {n: read_csv(spark, table_path(folder, n, "csv")) for n in names}
