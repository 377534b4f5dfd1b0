"""The prefix tree held against a plain Python trie on made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealerlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(talks):
    """One row per distinct sequence of first turns, by depth-first sums."""
    below = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            below[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in below:
        if node:
            children[node[:-1]].append(node)
    total = {}
    for node in sorted(below, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        own = (len(below[node]) - 1) * words
        total[node] = (sum(total[c][0] for c in children[node]) or 1, own + sum(total[c][1] for c in children[node]))
    out = []
    for node, convs in below.items():
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        out.append((min(convs), len(node), min(below[node[:-1]]) if node else None, len(convs), len(children[node]), *total[node], digest))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up chats with shared openings, copies, one ending where others go on, nulls and a long chat."""
    rng = random.Random(3)
    texts = ["hi", "hello  there", "", " \t", "one two three", "éé 漢字 x", None]
    role = ["user", "assistant", None]
    rows = []
    for conv in range(120):
        opening = [("system", "be kind and brief"), ("user", "go")] if conv % 3 else []
        turns = opening + [(rng.choice(role), rng.choice(texts)) for _ in range(rng.randint(0 if opening else 1, 4))]
        rows += [(conv, i or None, *t, "clash") for i, t in enumerate(turns)]
    rows += [(conv, i, "user", f"turn {i}", None) for conv in range(200, 230) for i in range(5)]
    rows += [(300, i, "user", f"turn {i}", None) for i in range(700)]
    return rows


@pytest.mark.parametrize("most", [1, 40, 1 << 16])
def test_tree_equals_plain_trie(spark, rows, most):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((role or "", text or ""))
    shuffled = random.Random(5).sample(rows, len(rows)) + [(None, 1, "user", "of no conversation", None)]
    found = trie.conversations(spark.createDataFrame(shuffled, SCHEMA).repartition(3))
    nodes = trie.prefix_tree(found, most).join(trie.member_digests(trie.members(found)), "sequence", "left").drop("sequence")
    assert sorted(map(tuple, nodes.collect()), key=repr) == plain_tree(talks)


def test_conversation_without_turns_ends_at_the_root(spark):
    turns = "array<struct<key: long, words: int>>"
    found = spark.createDataFrame([(5, []), (4, [(1, 2)]), (3, [])], f"conv_id long, turns {turns}")
    nodes = {r.depth: r for r in trie.prefix_tree(found).collect()}
    assert (nodes[0].conv_id, nodes[0].n_convs, nodes[0].n_children, nodes[1].parent_conv_id) == (3, 3, 1, 3)
    digest = trie.member_digests(trie.members(found)).where(F.col("sequence") == nodes[0].sequence).first().digest
    assert digest == hashlib.sha256(b"3,5").hexdigest()


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_tree(trie.conversations(spark.createDataFrame([], SCHEMA))).count() == 0
