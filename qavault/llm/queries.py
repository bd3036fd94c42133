"""The jobs of this package over a folder of tables, ``{folder}/{table}.parquet``.

Each applies one operator to a whole table and returns its result per row,
with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qavault.llm import bpe, hostrules, idfile, kmeans, linededup, lm, neardup_vectors, packing, simhash, tokens, toxicity, turntrie, vafile, warc
from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch, new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents grouped with their near-copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def converted_pages(archives: DataFrame) -> DataFrame:
    """Convert ARC archives of pages to WARC files, read them back and describe every page's record.

    The HTTP field ``X-Page-Id`` numbers the pages. Of pages with equal
    payloads the one with the largest number is the response.
    """
    spark = archives.sparkSession
    target = new_run_dir(spark, "warc")
    warc.convert(archives, target, prefer=warc.http_field("X-Page-Id").try_cast("bigint"))
    found = Scratch(spark, "warc-pages").write(
        warc.read_warc(spark, target).where(F.col("record_type").isin("response", "revisit"))
        .select("record_id", "refers_to_id", "record_type", "payload_digest",
                warc.http_field("X-Page-Id").try_cast("bigint").alias("page_id"),
                warc.http_field("Content-Length").cast("bigint").alias("payload_bytes")))
    revisits = found.where("record_type = 'revisit'")
    responses = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    counted = revisits.groupBy("refers_to_id").agg(F.count(F.lit(1)).alias("_n")).join(responses, "refers_to_id")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (join_counted(revisits, counted, "refers_to_id", revisits.count()).select(*columns)
            .unionByName(found.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("bigint")).select(*columns)))


def _in_steps(vector: Column) -> Column:
    """The components times 256 as whole numbers; null where one is null or not finite."""
    return F.transform(vector.cast("array<double>"), lambda x: F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x * 256)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, over components times 256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", _in_steps(F.col("embedding")).alias("v"))
    return vafile.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped with those at a cosine of 0.95 or more, with link counts."""
    return neardup_vectors.near_duplicates(_table(spark, folder, "embeddings"))


def document_fold(folds: int) -> Column:
    """A number below ``folds`` for each ``doc_id``, the same in every run; documents of fold 1 are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(document_fold(3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (document_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum in place of their ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents already hold, and the numbers of those lines."""
    return linededup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, from a model of four fifths of them."""
    found = lm.score(_table(spark, folder, "documents"), document_fold(5) != 1)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_id_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files, read these back and describe each document's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = new_run_dir(spark, "token-ids")
    docs = _table(spark, folder, "documents").orderBy("doc_id", "text")  # before the texts become ids: a sort reads its input twice
    # small slices, as a task that writes ids holds a tokenizer and a coder
    idfile.write(tokens.with_ids(docs, path, end_id=0, slice_bytes=2 << 20), target)
    found = Scratch(spark, "token-ids").write(idfile.read(spark, target).select(
        "file", "place", "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("bigint")
    before = files.select("file", (F.sum("size").over(Window.orderBy(number)) - F.col("size")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return (found.withColumn("within", within).join(before, "file")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def documents_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and whether it is kept, judged with the other documents of its source."""
    return hostrules.judge(_table(spark, folder, "documents"), "source")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters after five rounds, over components times 256."""
    vectors = _table(spark, folder, "embeddings").where(F.size("embedding") == 64).select("vec_id", _in_steps(F.col("embedding")).alias("v"))
    whole = vectors.where(~F.exists("v", lambda x: x.isNull()))
    return kmeans.cluster(whole, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), k=40, rounds=5, dimensions=64)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each branched off the first one of its hundred after up to five turns."""
    scratch = Scratch(spark, "conversations")
    turns = scratch.write(turntrie.numbered_turns(_table(spark, folder, "conversations")))
    everyone = scratch.write(turns.select("conv_id").distinct())
    conv = F.col("conv_id")
    branched = turntrie.branched(turns, everyone, conv - conv % 100, (F.crc32(conv.cast("string")) % 6).cast("int"), most=5)
    return turntrie.trie(scratch.write(branched), everyone)
