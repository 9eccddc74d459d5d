"""The prefix trie equals one built turn by turn."""

import hashlib
import random

import pytest

from acctflow.llm import conversation_trie as T

SCHEMA = "conv_id long, turn int, role string, text string, depth int, part string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_chats(rng: random.Random, number: int) -> dict[int, list[tuple[str, str]]]:
    """Chats of few different made-up turns, so that many begin alike; a third are copies of one."""
    turns = [("user", "hé"), ("user", "hello"), ("assistant", "yes"), ("", ""), ("user", "h"), ("userh", "")]
    copied = [("user", "the same"), ("assistant", "again")]
    return {rng.randrange(10 ** rng.randint(1, 6)) * 1000 + i: copied if i % 3 == 0 else rng.choices(turns, k=rng.randint(0, 5)) for i in range(number)}


def as_tables(spark, conversations):
    rows = [(c, i or None, role or None, text or None, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shard_rows, piece", [(200, 10_000), (9, 3)])
def test_equals_a_plain_trie(spark, monkeypatch, shard_rows, piece):
    monkeypatch.setattr(T, "SHARD_ROWS", shard_rows)
    conversations = made_up_chats(random.Random(4), 300)
    shards = []
    build = T.build_skeleton
    monkeypatch.setattr(T, "build_skeleton", lambda sample, n: shards.append(n) or build(sample, n))
    got = T.prefix_trie(spark, *as_tables(spark, conversations)).collect()
    assert shards == [300 // shard_rows + 1]
    assert {tuple(r) for r in got} == plain_trie(conversations)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_shards_of_any_cut_give_the_same_trie(monkeypatch):
    """Lists of ids in several pieces, and paths longer than a splitter may be."""
    monkeypatch.setattr(T, "PIECE_IDS", 2)
    path = lambda *turns: b"".join(bytes([t]) * T.DIGEST for t in turns)
    rows = sorted([(path(1, 2), 7, [3, 4]), (path(1, 2), 8, [3, 4]), (path(1, 2), 30, [3, 4]), (path(1), 5, [3]), (path(1, 2, 3), 1, [3, 4, 5]), (path(), 2, [])])
    skeleton = T.build_skeleton([(rows[3][0], rows[3][1]), (rows[5][0], -5)], 2)
    cut = skeleton.splitters[0]
    shards = [r for r in rows if r[:2] < cut], [r for r in rows if r[:2] >= cut]
    parts = [p for shard, some in enumerate(shards) for p in T.walk_shard(skeleton, shard, iter(some))]
    ends = [p[-1] for p in parts if p[0] == "ends" and p[1] == skeleton.nodes[0][2]]
    assert ",".join(ends) == "7,8,30"


def test_shared_turns():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.randrange(2) for _ in range(rng.randrange(9))] for _ in "ab")
        want = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert T.shared_turns(*(b"".join(bytes([t]) * T.DIGEST for t in x) for x in (a, b))) == want


def test_odd_tables(spark):
    assert T.prefix_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 1, "user", "lost", 1, "x"), (3, None, None, None, 1, "x"), (3, 1, "user", "b" * 100_000, 1, "x"), (4, 1, None, "", 1, "x"), (4, 1, None, "", 1, "x")]
    got = {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in T.prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(3, 0, 2, 0), (3, 1, 2, 0), (3, 2, 1, 0), (4, 2, 1, 0)}
