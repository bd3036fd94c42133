"""From raw documents to training sequences: four stages, each written as a table before the next reads it.

Toxic documents are rejected, lines that repeat across documents removed, one
document of each group of near-copies kept, and the rest packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qavault.llm import linededup, packing, simhash, toxicity
from qavault.llm.queries import document_fold
from qavault.sources.store import Scratch


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7; rows that repeat a ``doc_id`` go if one of them is toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(document_fold(3) != 1)
    toxic = toxicity.score(docs, toxicity.fit(docs, labels)).where("score >= 0.7").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of earlier ones; one of which nothing is left goes, one that was blank stays."""
    cut = linededup.remove_repeated_lines(docs).where((F.size("dropped") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest ``doc_id``, or one without an id if none has any.

    Texts that are no near-copies all stay, also where they share a ``doc_id``.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc")
    kept = simhash.near_duplicates(docs).groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.doc").alias("_doc"))
    return (docs.withColumn("_doc", simhash.row_key()).join(kept, "_doc", "left_semi")
            .dropDuplicates(["_doc"]).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
