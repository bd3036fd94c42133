"""Rule counts against a plain version, and verdicts on hosts."""

from __future__ import annotations

import re

import pytest

from qavault.llm import hostrules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, host string, kept string"


def plain_counts(text):
    text = text or ""
    words, places, lines, repeated = WORD.findall(text), {}, set(), 0
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


# Made up for the test: repeated windows that overlap, lines that repeat, rare white space, an astral character.
TEXTS = [None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "x\nx\n \n \nx \ny", "a\x0bb\x0cc\rd e f",
         "1 < 2 & 3 > 2 | #*$%", "\U0001f680 go \U0001f680 go \U0001f680 go", "p q r s p q r t q r s", "w " * 5000 + "end",
         " ".join(str(i % 997) for i in range(60000))]


def test_counts_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in hostrules.judge(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_bad_hosts_take_their_passing_documents_with_them(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "good.example") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad.example") for i in range(100)]
    # two documents say too little about a host; a row without a host or an id is judged alone
    rows += [(2000, "short", "new.example"), (2001, good, "new.example"), (3000, good, None), (None, good, None), (3000, good, None)]
    found = hostrules.judge(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()
    kept = {(r.doc_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert all((i, i % 10 != 0) in kept for i in range(200))
    assert not any(k for i, k in kept if i is not None and 1000 <= i < 2000)
    assert {(2000, False), (2001, True), (3000, True), (None, True)} <= kept


@pytest.mark.parametrize("texts", [[], ["short"], ["short", "short"], [" ".join(map(str, range(80)))]])
def test_tables_without_spread(spark, texts):
    docs = spark.createDataFrame([(i, t, "h", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert [r.kept for r in hostrules.judge(docs).collect()] == [t != "short" for t in texts]
