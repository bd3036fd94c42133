"""Quality rules for documents, judged together with those of their host.

A document fails by rules on its own words. A host most of whose documents fail
is rejected whole, as what passes there is seldom better. Few documents say
little about a host, so its rate is drawn towards that of all hosts: a beta
distribution is fitted to the hosts' rates by their mean and spread, and a
host's rate is its expected one after seeing its documents. All of it runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

SYMBOLS = "[#*$%&|<>]"
# A document needs this many words, and at most this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
# A host is rejected if more than this share of its documents is expected to fail.
MOST_FAILING = 0.5


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, and without ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in windows of three that occur twice or more in
    the text). A null text has no words.

    Equal windows of a text are found by sorting its windows' hashes, each
    with its place in as many of the lowest bits as the text needs, and then
    compared word by word; nothing is shuffled.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    # each step uses the columns before it more than once, so that the optimizer computes them once per row
    counted = docs.select(
        *others, F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"))

    def word(i: Column) -> Column:
        return F.get("_words", i)

    def same(a: Column, b: Column) -> Column:
        return (word(a) == word(b)) & (word(a + 1) == word(b + 1)) & (word(a + 2) == word(b + 2))

    bits = F.length(F.bin(F.size("_words")))
    place = F.col("_place")
    hashed = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda w, i: (
        F.xxhash64(w, word(i + 1), word(i + 2)).bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("bigint"))))
    counted = counted.withColumn("_place", F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1).withColumn("_sorted", F.sort_array(hashed))
    # the places of two windows in a row of which all but the places agree, if their words do too
    pairs = F.zip_with("_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))), lambda a, b: F.when(
        a.bitwiseOR(place) == b.bitwiseOR(place), F.array(a.bitwiseAND(place).cast("int"), b.bitwiseAND(place).cast("int"))))
    found = F.flatten(F.filter(pairs, lambda p: p.isNotNull() & same(p[0], p[1])))
    repeated = F.array_distinct(F.flatten(F.transform(found, lambda i: F.array(i, i + 1, i + 2))))
    return counted.select(*others, F.size("_words").cast("bigint").alias("n_words"),
                          F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"), "n_symbols",
                          (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                          F.size(repeated).cast("bigint").alias("n_repeat_words"))


def host_rates(docs: DataFrame) -> DataFrame:
    """``(host, _n, host_rate)``: the documents of every host and the share expected to fail, from ``host`` and ``base_failed``.

    The prior comes from the moments of the hosts' rates. Hosts that differ no
    more than chance explains all get the rate of all documents.
    """
    hosts = docs.where("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("_n"), F.count_if("base_failed").alias("_failed"))
    rate = F.col("_failed") / F.col("_n")
    # with one host, or none or all of the documents failing, there is no spread
    sums = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("_n").cast("double").alias("n"), F.sum("_failed").cast("double").alias("failed"),
                     F.sum(F.col("_failed") * rate).alias("squares"), F.sum(1 / F.col("_n")).alias("inverse"))
    mean = F.col("failed") / F.col("n")
    spread = F.col("hosts") * (F.col("squares") - F.col("failed") * mean) / ((F.col("hosts") - 1) * F.col("n"))
    noise = mean * (1 - mean)
    prior = (sums.where("hosts > 0")
             .select("n", mean.alias("mean"), noise.alias("noise"), F.when(F.col("hosts") > 1, spread).otherwise(0.0).alias("spread"),
                     (F.col("inverse") / F.col("hosts")).alias("inverse"))
             .select("mean", F.when(F.col("spread") > F.col("noise") * F.col("inverse"),
                                    F.greatest((F.col("noise") - F.col("spread")) / (F.col("spread") - F.col("noise") * F.col("inverse")), F.lit(0.0)))
                     .otherwise(F.col("n") * 1e6).alias("weight")))
    return (hosts.crossJoin(F.broadcast(prior))  # one row
            .select("host", "_n", ((F.col("_failed") + F.col("weight") * F.col("mean")) / (F.col("_n") + F.col("weight"))).alias("host_rate")))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """``(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, host_rate, kept)`` for every row.

    ``docs`` has ``doc_id``, ``text`` and the column ``host`` names. A row is
    kept if it passes the rules and its host is not rejected. A row without a
    host is judged alone and has no ``host_rate``; rows that repeat a
    ``doc_id`` are judged one by one. Null and empty texts fail.
    """
    measured = text_measures(docs.select("doc_id", "text", F.col(host).cast("string").alias("host")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = Scratch(docs.sparkSession, "host-rules").write(measured.withColumn("base_failed", failed))
    known = rows.where("host IS NOT NULL")
    judged = join_counted(known, host_rates(rows), "host", known.count())
    alone = rows.where("host IS NULL").withColumn("host_rate", F.lit(None).cast("double"))
    return judged.unionByName(alone).withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MOST_FAILING))
