"""Text jobs against brute-force versions, on small made-up documents."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import sys
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from qavault.llm import bpe, idfile, linededup, lm, packing, simhash, tokens, toxicity
from qavault.llm.columns import words
from pyspark.sql import functions as F

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One word"), (4, "One word"), (5, "é日本 😀 <|endoftext|> 'll  x"), (6, "a b " * 3000)]
DOCS = "doc_id bigint, text string"


def prose(n: int, seed: int = 1) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    vocab = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(60)]
    return [(100 + i, " ".join(rng.choices(vocab, k=rng.randint(1, 80)))) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    # the extra column carries a name that the jobs use themselves
    return spark.createDataFrame(ODD + prose(60), DOCS).withColumn("ids", F.lit("x"))


def test_bpe_matches_the_library_and_decodes(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert list(row.ids) == library.encode(row.text, add_special_tokens=False).ids
    assert bpe.encode(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_library_ids(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    with open(path, encoding="utf-8") as f:
        tool = tokens.Encoder(f.read())
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = ["".join(rng.choice("aB 's'T're\n\téÜß½ⅧΣİ日 .,!?-_0x<|endoftext|>́~") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in tool.encode(texts)] == want
    if name.startswith("byte"):
        assert [x.tolist() for x in bpe.tokenizer(tool.library.to_str()).encode(texts)] == want


def test_pieces_of_many_texts_go_to_the_library_once(tokenizers_dir, monkeypatch):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        tool = tokens.Encoder(f.read())
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(map("".join, itertools.islice(itertools.product(letters, repeat=4), 250_000)))
    first = tool.encode([text])
    monkeypatch.setattr(tool, "_new_pieces", lambda pieces: pytest.fail(f"asked again for {len(pieces)} pieces"))
    assert np.array_equal(tool.encode([text.upper()])[0], first[0])


def test_known_texts_take_no_call_for_each_word(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        tool = tokens.Encoder(f.read())
    text = " ".join(map("".join, itertools.product("abcdefghijkl", repeat=4)))
    tool.encode([text])
    calls = collections.Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        tool.encode([text, text])
    finally:
        sys.setprofile(None)
    assert calls["call"] < 1000


def test_coded_blocks_round_trip():
    rng = np.random.default_rng(4)
    blocks = [rng.integers(0, 65536, 4096), rng.integers(0, 9, 2100), np.zeros(600, int), np.full(513, 65535), np.arange(40) % 3, np.array([65535])]
    coded = idfile.encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, idfile.decode_blocks(coded, [len(b) for b in blocks])))
    assert len(coded[1]) < 2100 * 2 / 3 and idfile.encode_blocks([]) == idfile.decode_blocks([], []) == []


def test_blocks_learn_from_one_another():
    rng = np.random.default_rng(6)
    known = rng.integers(0, 50_000, 500)
    blocks = [rng.choice(known, 512) for _ in range(64)]
    assert sum(map(len, idfile.encode_blocks(blocks))) < 0.8 * sum(len(idfile.encode_blocks([b])[0]) for b in blocks)


def test_counting_ids_takes_little_more_memory_than_the_counts():
    ids = np.random.default_rng(5).integers(0, 5000, (2000, 256))
    model = idfile._Model(256)
    tracemalloc.start()
    model.count(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * model.counted.nbytes


def test_mixed_predictions_beat_general_compression():
    # made-up ids as of a text: some common ones, many rare ones, and phrases that come again
    rng = np.random.default_rng(5)
    known, often = rng.integers(0, 50_000, 2000), 1 / np.arange(1, 2001)
    phrases = rng.choice(known, (40, 4))
    ids = np.concatenate([phrases[rng.integers(40)] if rng.random() < 0.2 else rng.choice(known, 4, p=often / often.sum()) for _ in range(1024)])
    assert len(idfile.encode_blocks([ids])[0]) < 0.9 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_id_files_round_trip(spark, docs, tokenizers_dir, tmp_path):
    ids = tokens.with_ids(docs.limit(40).orderBy("doc_id", "text"), os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 0)
    idfile.write(ids, str(tmp_path / "ids"))
    found = idfile.read(spark, str(tmp_path / "ids")).orderBy("file", "place").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in found] == sorted((r.doc_id, bytes(r.ids)) for r in ids.collect())


def test_simhash_groups_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    label = {r.fp: min(x.doc_id for x in rows if x.fp == r.fp) for r in rows}
    for _ in label:
        for a in label:
            label[a] = min(label[b] for b in label if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)
    assert all(label[r.fp] == r.component_id for r in rows) and len(rows) == docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng, vocab = random.Random(3), "abcdefghijklmnop"
    base = [[rng.choice(vocab) for _ in range(rng.choice([3, 9, 10, 11, 12]))] for _ in range(20)]
    lines = []
    for _ in range(160):
        line, kind = list(rng.choice(base)), rng.random()
        if kind < 0.3:
            line[rng.randrange(len(line))] = rng.choice(vocab)
        elif kind < 0.5:
            del line[rng.randrange(len(line))]
        elif kind < 0.7:
            line.insert(rng.randrange(len(line) + 1), rng.choice(vocab))
        lines.append(" ".join(line))
    rows = [(i, "\n".join(lines[4 * i:4 * i + 4]) + "\n\n") for i in range(40)] + [(200, None), (201, "")]
    seen, want = [], set()
    for doc_id, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            if found := words(line):
                if any(found == x or len(found) + len(x) > 18 and max(len(found), len(x)) >= 10 and linededup.one_edit(found, x) for x in seen):
                    want.add((doc_id, i))
                seen.append(found)
    out = linededup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, i) for r in out for i in r.dropped} == want and len(out) == len(rows)


def test_lines_that_differ_by_a_word_meet_by_numbers(spark, monkeypatch):
    written, write = [], linededup.Scratch.write
    monkeypatch.setattr(linededup.Scratch, "write", lambda self, df: written.append(df.schema) or write(self, df))
    rows = [(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i j x")]
    assert {r.doc_id: r.dropped for r in linededup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()} == {1: [], 2: [0]}
    [keys] = [s for s in written if "key" in s.names]
    assert {f.dataType.simpleString() for f in keys} == {"bigint", "int"}  # what Spark aggregates without sorting


def test_language_model_counts_and_sums(docs):
    rows, counts = docs.select("doc_id", "text").collect(), collections.Counter()
    for r in rows:
        if r.doc_id % 3:
            counts.update([*words(r.text), b""])
    total, known = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (known + 1))) for w in [*words(t), b""])
    found = lm.score(docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted(round(r.base_score, 6) for r in found) == sorted(round(base(r.text), 6) for r in rows)
    assert all(r.train_tokens == total and r.score < 0 for r in found)


def test_packing_uses_every_id_once(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    pieces = sorted(packing.pack(docs, path, window=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = collections.Counter()
    for r in pieces:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    want = [bytes(r.ids) for r in tokens.with_ids(docs, path, 1).collect()]
    assert max(ends.values()) == 64 and sum(ends.values()) == sum(map(len, want)) // 4
    assert sum(n < 64 for n in ends.values()) <= 1


def test_toxic_words_are_found_and_clean_texts_left(spark):
    # made-up documents; "zorgle" stands for an insult
    rows = [(i, t + (" zorgle, " + t[:9] + " Zorgle" if i % 4 == 0 else "")) for i, t in prose(240, 7)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows[:160]], "doc_id bigint, toxic int")
    table = spark.createDataFrame(rows + [(1, None), (2, "")], DOCS)
    for r in toxicity.score(table, toxicity.fit(table, labels)).collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0 and r.doc_id >= 100)
        assert len(r.spans) == (2 if r.score >= 0.7 else 0)


def test_rare_toxic_words_are_learnt():
    # made-up documents; "zorgle" stands for a common insult and "quimble" for one in 7 of 300 toxic documents
    texts = [t for _, t in prose(1000, 8)]
    toxic = [int(i < 300) for i in range(1000)]
    model = toxicity.ToxicSpans([t + (" quimble" if i < 7 else " zorgle" if i < 300 else "") for i, t in enumerate(texts)], toxic)
    score = lambda t: model.score(model.chances([model.odds(w) for w in t.split()]))
    for _, t in prose(20, 9):
        assert score(t + " quimble") >= 0.7 > score(t)


def test_chain_learns_from_the_chances_of_neighbours():
    model = toxicity.ToxicSpans([], [])
    model.bias, model.steps = -0.4, [[0.3, -0.9], [-0.2, 0.7]]
    model.weights = collections.defaultdict(float, {"=a": 1.1})
    row, truth = [["=a"], [], ["=b"], ["=a"]], (0, 1, 1, 0)

    def steps(labels):
        return collections.Counter(zip(labels, labels[1:]))

    every = list(itertools.product((0, 1), repeat=4))
    weight = [math.exp(sum(y * (model.bias + 1.1 * (here == ["=a"])) for y, here in zip(labels, row))
                       + sum(model.steps[a][b] * n for (a, b), n in steps(labels).items())) for labels in every]
    slope = model._slope(row, truth)
    for step in itertools.product((0, 1), repeat=2):
        expected = sum(w * steps(labels)[step] for w, labels in zip(weight, every)) / sum(weight)
        assert slope[step] == pytest.approx(steps(truth)[step] - expected)
    assert slope[()] == pytest.approx(2 - sum(w * sum(labels) for w, labels in zip(weight, every)) / sum(weight))


def test_packing_brings_documents_of_a_subject_together(spark, tokenizers_dir, monkeypatch):
    # made-up documents of 16 subjects, each with words of its own, in about as many shards
    rng = random.Random(6)
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        known = sorted(w for w in Tokenizer.from_str(f.read()).get_vocab() if w.isascii() and w.isalpha() and len(w) > 5)
    subjects = [rng.sample(known, 60) for _ in range(16)]
    rows = [(i, " ".join(rng.choices(subjects[i % 16], k=30) + rng.choices(known[:50], k=10))) for i in range(960)]
    monkeypatch.setattr(packing, "SHARD_TOKENS", 3000)
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), os.path.join(tokenizers_dir, "word_bpe_49k.json"), window=256).collect()
    held = collections.defaultdict(list)
    for r in pieces:
        held[r.sequence_id].append(r.doc_id % 16)
    same = sum(max(collections.Counter(x).values()) for x in held.values())
    assert len({n >> 32 for n in held}) > 8 and same > 0.8 * len(pieces)
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_packing_splits_a_large_group_of_copies(spark, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    rows = [(1000 + i, "the same words in every text") for i in range(600)] + prose(20)
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), os.path.join(tokenizers_dir, "word_bpe_49k.json"), window=64).collect()
    held = collections.Counter()
    for r in pieces:
        held[r.sequence_id >> 32] += r.length
    assert max(held.values()) < 1500 and len({r.doc_id for r in pieces}) == 620


def test_packing_scores_all_terms_of_a_document():
    # document 0 shares one rare term with each of 1 to 12, and twenty less rare ones with 13
    common = list(range(100, 120))
    docs = [[*range(12), *common], *([i, *range(200 + 20 * i, 220 + 20 * i)] for i in range(12)), common + [50], *([c, 900 + c] for c in common)]
    placed = [d for d, *_ in packing.pack_shard([np.array(d, np.uint32) for d in docs], 50)]
    assert placed[:2] == [0, 13]


def test_rows_without_an_id_keep_other_ids_whole(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(None, "a b"), (large, "a b c"), (3, None)], DOCS).coalesce(1)
    assert {(r.doc_id, r.n_tokens) for r in lm.score(docs, F.lit(True)).collect()} == {(None, 3), (large, 4), (3, 1)}


def test_line_removal_with_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a line\nx", "p", "q", 5), (2, "a line\ny", "r", "s", 6)],
                                 "doc_id bigint, text string, dropped string, _dropped string, _doc int")
    found = sorted(linededup.remove_repeated_lines(docs).collect())
    assert [(r.doc_id, r.text, r.dropped, r._dropped, r._doc) for r in found] == [(1, "a line\nx", [], "q", 5), (2, "y", [0], "s", 6)]
