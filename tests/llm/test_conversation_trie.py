"""The tree of shared beginnings against one built from whole prefixes, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, strategies as st

from profilelink.llm import conversation_trie
from profilelink.llm.radix_tree import Few, Many, Node, RadixTree, Some, common_length

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for top in members:
        if top:
            children[top[:-1]].add(top)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def table(spark, conversations):
    rows = [(c, n, *turn, "p", 1) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("turns_per_tree", [200_000, 40])
def test_nodes_equal_those_of_whole_prefixes(spark, monkeypatch, turns_per_tree):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_TREE", turns_per_tree)  # many ranges, so that nodes span them
    draw = random.Random(7)
    turns = [("user" if i % 2 else "tool", "word " * i) for i in range(5)]
    conversations = {c: [draw.choice(turns) for _ in range(draw.randrange(1, 7))] for c in range(-20, 400)}
    conversations |= {c: [turns[0]] * 3 for c in range(1000, 1600)}  # one very frequent conversation
    conversations |= {2000: [turns[1]] * 300, 2001: [turns[1]] * 299}
    got = [tuple(r) for r in conversation_trie.conversation_prefixes(table(spark, conversations)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_turns_and_conversations_without_turns(spark):
    rows = [(1, None, None, None), (1, 1, "user", "a b"), (2, 1, "", ""), (2, 2, "user", "a b"), (None, 1, "user", "lost"), (3, 5, "use", "ra b"), (3, 5, "use", "ra b")]
    turns = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i, "t") for i in (1, 2, 3, 4, 5, None)], "conv_id long, turn string").select("conv_id")
    want = plain_trie({1: [("", ""), ("user", "a b")], 2: [("", ""), ("user", "a b")], 3: [("use", "ra b")] * 2, 4: [], 5: []})
    assert {tuple(r) for r in conversation_trie.conversation_prefixes(turns, ids).collect()} == want
    assert conversation_trie.conversation_prefixes(turns.limit(0)).collect() == []


@given(st.lists(st.binary(min_size=0, max_size=4), max_size=60))
def test_radix_tree_keeps_keys_in_order(keys):
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    latest = {key: i for i, key in enumerate(keys)}
    places = tree.nodes()
    whole = [b""]
    for node, end, parent in places[1:]:
        whole.append(whole[parent] + node.label)
        assert len(whole[-1]) == end
    assert {k: n.value for k, (n, _, _) in zip(whole, places) if n.value is not None} == latest


def test_node_layouts_grow_with_their_children():
    node, kinds = Few(), []
    order = random.Random(1).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        node = node.put(byte, Node(bytes([byte])))
        kinds.append(type(node))
        assert [b for b, _ in node.items()] == sorted(order[:n])
        assert node.get(byte).label == bytes([byte]) and (n == 256 or node.get(order[n]) is None)
    assert kinds == [Few] * 16 + [Some] * 32 + [Many] * 208


@given(st.binary(max_size=6), st.binary(max_size=6))
def test_common_length(a, b):
    assert common_length(a, b) == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
