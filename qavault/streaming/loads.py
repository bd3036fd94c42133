"""Streaming loads and running aggregates with Structured Streaming.

Exports that arrive over time are read with ``readStream`` (new files in a
folder); each micro-batch is loaded by the same builders as the batch loads.

Exactly once. The file source records in its checkpoint which files make up
each batch, so a restarted query replays an unfinished batch with the same
rows. The sink writes each table's rows of batch ``b`` to its own folder
``{table}/batch={b}``, replacing that folder if the batch is replayed; no
batch's rows can therefore appear twice, and none is lost. Readers see a
table as the union of its batch folders.

Running aggregates keep their per-key state in the state store (one row per
key, checkpointed with the query), emit changed keys per batch in update
mode, and the current value of a key is the one from its latest batch. No
watermark is set: late rows still update their key, as the totals require.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.plans.analytics import tag_pieces
from qavault.plans.model import ENTITY_SOURCE, WithEmptyDefaults, build_vault
from qavault.plans.refresh import HOT_SHARE, hub_with_satellite

BATCH_COLUMN = "batch"

# Files already present are loaded in at most this many batches. A batch has costs
# of its own: it reads the static tables and commits every partition of the state.
BACKLOG_BATCHES = 4


def batch_time() -> dt.datetime:
    """The load time of a batch: when it is processed (UTC, no zone)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stream_path(folder: str, table: str) -> str:
    """A path pattern matching ``{folder}/{table}.parquet``, as a file or a folder.

    The file stream source needs a folder or a glob pattern; a pattern whose
    last character is a one-letter class matches exactly the table.
    """
    name = f"{table}.parquet"
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` (a folder or a glob pattern) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def backlog_files_per_batch(export: DataFrame, batches: int = BACKLOG_BATCHES) -> int:
    """Files per batch with which the files of ``export`` make at most ``batches`` batches, however many they are."""
    return max(1, math.ceil(len(export.inputFiles()) / batches))


def write_batch_tables(tables: Mapping[str, DataFrame], sink: str, batch_id: int) -> None:
    """Write each table's rows of one batch to ``{sink}/{table}/batch={id}``, replacing a replay."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{sink}/{name}/{BATCH_COLUMN}={batch_id}")


def read_sink_table(spark: SparkSession, sink: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches of one sink table, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]))
    return reader.parquet(f"{sink}/{name}").drop(BATCH_COLUMN)


def run_until_done(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_entity_load(stream: DataFrame, entity: str, static: Mapping[str, DataFrame],
                       links: Iterable[str], sink: str, checkpoint: str,
                       trigger: dict | None = None):
    """Start a query that loads each batch into the entity's hub, satellite and links.

    ``static`` holds the other exports the links check against. Returns the
    started ``StreamingQuery``; with the default ``availableNow`` trigger it
    stops once every file present at start is loaded.
    """
    source = ENTITY_SOURCE[entity]
    wanted = [f"hub_{entity}", f"sat_{entity}", *links]

    def load(batch: DataFrame, batch_id: int) -> None:
        sources = dict(static)
        sources[source] = batch
        tables = build_vault(_complete(sources), batch_time(), only=wanted, hot_share=HOT_SHARE)
        write_batch_tables(tables, sink, batch_id)

    return (stream.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _complete(sources: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    return WithEmptyDefaults(sources, sources[next(iter(sources))].sparkSession)


def loaded_entity(spark: SparkSession, sink: str, entity: str) -> DataFrame:
    """The streamed entity as loaded: its satellite joined to its hub."""
    tables = {t: read_sink_table(spark, sink, t) for t in (f"hub_{entity}", f"sat_{entity}")}
    return hub_with_satellite(tables, entity)


def stream_tag_usage(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start a query keeping usage counts per tag name as posts stream in."""
    from qavault.functions.columns import strip_and_cap
    from qavault.operators import staging as S

    stored = stream.select(S.integer_value(stream, "Id").alias("post_hk"),
                           F.coalesce(strip_and_cap(S.text_value(stream, "Tags"), 250), F.lit("")).alias("tags"))
    counts = tag_pieces(stored).groupBy("tag_name").agg(F.count(F.lit(1)).alias("usage_count"))
    return _upsert_query(counts, sink, checkpoint, trigger)


def stream_post_comment_counts(stream: DataFrame, posts: DataFrame, sink: str, checkpoint: str,
                               trigger: dict | None = None):
    """Start a query keeping comment count and first and last comment time per post."""
    ids = posts.select(F.col("Id").alias("PostId"))
    known = stream.join(ids, "PostId")
    state = known.groupBy(F.col("PostId").alias("post_id")).agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.min("CreationDate").alias("first_comment_at"),
        F.max("CreationDate").alias("last_comment_at"))
    return _upsert_query(state, sink, checkpoint, trigger)


def _upsert_query(updates: DataFrame, sink: str, checkpoint: str, trigger: dict | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def latest_values(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """The current value of every key: its row from the latest batch that changed it."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in (key, BATCH_COLUMN)]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
