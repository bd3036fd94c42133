"""The conversation trie against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from qavault.llm import turntrie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes: dict[tuple, dict] = {}
    for c in sorted(conversations):
        turns = conversations[c]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), {"first": c, "members": [], "ends": [], "children": 0, "leaves": 0})["members"].append(c)
        nodes[tuple(turns)]["ends"].append(str(c))
    for path, node in nodes.items():
        node["saved"] = (len(node["members"]) - 1) * len(path[-1][1]) if path else 0
        if path:
            nodes[path[:-1]]["children"] += 1
    for path in sorted(nodes, key=len, reverse=True):
        node = nodes[path]
        node["leaves"] += node["children"] == 0
        if path:
            nodes[path[:-1]]["leaves"] += node["leaves"]
            nodes[path[:-1]]["saved"] += node["saved"]
    return sorted((n["first"], len(p), nodes[p[:-1]]["first"] if p else -1, len(n["members"]), n["children"], n["leaves"], n["saved"],
                   hashlib.sha256(",".join(n["ends"]).encode()).hexdigest()) for p, n in nodes.items())


def found(trie) -> list[tuple]:
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in trie.collect())


def table(spark, conversations):
    rows = [(c, None if i == 0 and c % 2 else i, *t, 0) for c, turns in conversations.items() for i, t in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_long_and_equal_conversations(spark):
    common = [("user", f"question {i}") for i in range(20)]
    conversations = {c: common[:c % 20 + 1] + [("assistant", "x" * (c % 3))] for c in range(60)}
    conversations |= {100 + c: common for c in range(5000, 5040)} | {7000: common[:8], 7001: common[:16], 7002: common[:9]}
    # the same text by another role, and role and text that only together read alike
    conversations |= {8000: [("assistant", "question 0")], 8001: [("assistantq", "uestion 0")]}
    turns = turntrie.numbered_turns(table(spark, conversations))
    assert found(turntrie.trie(turns, turns.select("conv_id").distinct())) == plain_trie(conversations)


def test_a_conversation_of_many_runs(spark):
    conversations = {1: [("u", str(i)) for i in range(2500)], 2: [("u", str(i)) for i in range(2100)], 3: [("u", "0")] * 30}
    turns = turntrie.numbered_turns(table(spark, conversations))
    assert found(turntrie.trie(turns, turns.select("conv_id").distinct())) == plain_trie(conversations)


def test_branches(spark):
    conversations = {c: [("u", f"{c} {i}") for i in range(1 + c % 7)] for c in (100, 101, 105, 106, 199, 203, 300, 301)}
    conversations[301] = [("u", "only")]
    turns = turntrie.numbered_turns(table(spark, conversations))
    everyone = turns.select("conv_id").distinct()
    size = F.col("conv_id") % 4
    branched = turntrie.branched(turns, everyone, F.col("conv_id") - F.col("conv_id") % 100, size, most=3)
    want = {c: conversations.get(c - c % 100, [])[:c % 4] + turns[c % 4:] for c, turns in conversations.items()}
    assert any(len(t) == 0 for t in want.values()) or len(want[203]) < len(conversations[203])
    assert found(turntrie.trie(branched, everyone)) == plain_trie(want)


@pytest.mark.parametrize("rows", [[], [(5, None, None, None, None)]])
def test_empty_and_null_turns(spark, rows):
    turns = turntrie.numbered_turns(spark.createDataFrame(rows, SCHEMA))
    assert found(turntrie.trie(turns, turns.select("conv_id").distinct())) == plain_trie({c: [("", "")] for c, *_ in rows})
