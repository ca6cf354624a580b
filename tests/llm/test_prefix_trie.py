"""Prefix trie of conversations against a plain dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

from logrefinery.llm.prefix_trie import conversation_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def _plain_trie(turns, extra=()):
    convs = defaultdict(list, {c: [] for c in extra})
    for c, turn, role, text, _ in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [(role, text) for _, _, role, text in sorted(found)] for c, found in convs.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                children[tuple(path[: d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    out = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(found), len(node), parent, len(found), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def _conversations(rng):
    """Made-up chats: shared openings, many copies of one, some very long, some without turns."""
    turns, opening = [], [("user", f"hello {i}") for i in range(30)]
    for c in range(400):
        if c % 3 == 0:
            path = opening[:4]
        elif c % 50 == 1:
            path = opening[: rng.choice([7, 8, 9, 16])] + [("user", str(i % 7)) for i in range(rng.choice([0, 60, 61]))]
        else:
            path = opening[: rng.randint(0, 20)] + [(rng.choice(["user", "tool"]), rng.choice("aéb")) for _ in range(rng.randint(0, 3))]
        turns += [(c, i, role, text, "other") for i, (role, text) in enumerate(path)]
    return turns


def _check(spark, turns, extra=(), **options):
    frame = spark.createDataFrame(turns, TURNS)
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id bigint")
    found = [tuple(r) for r in conversation_trie(frame, ids, **options).collect()]
    assert sorted(found, key=str) == _plain_trie(turns, extra)
    return found


def test_trie_equals_plain_trie_in_one_and_in_many_shards(spark):
    turns = _conversations(random.Random(3))
    random.Random(1).shuffle(turns)
    whole = _check(spark, turns, range(405))
    assert sorted(_check(spark, turns, range(405), shard_turns=150), key=str) == sorted(whole, key=str)


def test_nulls_ties_and_repeated_rows(spark):
    turns = [
        (1, None, None, "first", ""), (1, 0, "user", None, ""), (2, None, "", "first", ""), (2, 3, "user", "", ""),
        (3, 1, "b", "x", ""), (3, 1, "a", "x", ""), (3, 1, "a", "x", ""), (None, 0, "user", "lost", ""), (-4, 0, "ab", "c", ""), (5, 0, "a", "bc", ""),
    ]
    _check(spark, turns, [7])
    _check(spark, turns[:1])


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    _check(spark, [], [4, 2, 11])
