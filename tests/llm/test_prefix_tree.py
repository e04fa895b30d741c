import hashlib
import random

from tablesense.llm import prefix_tree as module
from tablesense.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, saved string"


def plain(turns, ids):
    """The same table from a dictionary of all beginnings."""
    talks = {c: [] for c in ids}
    for c, turn, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[c].append((role or "", text or ""))
    members = {}
    for c, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(c)
    leaves, saved, children = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children.setdefault(node[:-1], []).append(node)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def check(spark, turns, ids):
    got = prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(5), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain(turns, ids)


def test_totals_equal_a_plain_tree(spark, monkeypatch):
    # Made-up chats: many with the same beginnings, one very long, nulls, equal ones, and some without a turn.
    monkeypatch.setattr(module, "SEGMENT", 16)
    monkeypatch.setattr(module, "IDS", 3)
    random.seed(3)
    turns = [(c, t, "user" if t % 2 else None, random.choice(["hi", "hé", None]), "x", "y") for c in range(60) for t in range(random.randint(1, 6))]
    turns += [(90, t, "user", str(t), "x", "y") for t in range(75)] + [(91, t, "user", str(t), "x", "y") for t in range(40)]
    turns += [(92, None, "a", "b", "x", "y"), (92, 0, "a", "c", "x", "y")] + [(c, 1, "user", "same", "x", "y") for c in range(100, 110)]
    check(spark, turns, [*range(60), 90, 91, 92, *range(100, 112)])


def test_conversations_without_turns_and_without_any(spark):
    check(spark, [(1, 0, "", "", "x", "y")], [1, 2, 3])
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).collect() == []
    assert [r.n_convs for r in prefix_tree(none, spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")).collect()] == [1]
