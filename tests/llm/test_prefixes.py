"""The prefix tree of made-up conversations against a tree built turn by turn in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from cohortscope.llm import joins, prefixes
from tests.llm.odd import odd_documents

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def tree_by_hand(conversations: dict) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        ends = sorted(conv for conv in own if len(conversations[conv]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
            sum(not any(x[:-1] == other for x in below if x) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed: int) -> dict:
    """Turns of a few words only, so that many conversations start alike."""
    rng = random.Random(seed)
    turns = [("user", "a b"), ("user", ""), ("bot", "a b"), ("", "one\ttwo  three"), ("user", "c")]
    found = {conv: rng.choices(turns, k=rng.choice([0, 1, 2, 3, 8])) for conv in range(-5, 60)}
    found |= {conv: turns[:3] for conv in range(100, 200)}  # copies
    found[300] = rng.choices(turns, k=60)  # a long one, and one that leaves it half-way
    found[301] = found[300][:30] + turns[:2]
    return found


@pytest.mark.parametrize("band, shard_rows", [(1024, 200_000), (4, 50)])
def test_tree(spark, monkeypatch, band, shard_rows):
    monkeypatch.setattr(prefixes, "BAND", band)
    monkeypatch.setattr(prefixes, "SHARD_ROWS", shard_rows)
    conversations = made_up(3)
    rows = [(conv, 10 * at if at else None, role or None, text or None, "x")
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefixes.prefix_tree(
        spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], SCHEMA),
        conversations=spark.createDataFrame([(conv,) for conv in conversations], "id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == tree_by_hand(conversations)


def test_empty_table_and_long_texts(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    found = prefixes.prefix_tree(odd_documents(spark), "wanted_id", "doc_id", "lang").collect()
    assert len(found) == 1 + odd_documents(spark).where("wanted_id IS NOT NULL").count()


def test_every_digest_has_a_slot_of_its_own():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 50, (2, 3000))
    x, y = np.unique([x, y], axis=1)
    table = prefixes.SlotTable(x, y)
    assert sorted(table.find(x, y)) == list(range(len(x)))
    assert (table.find(x + 50, y) == -1).all()


def test_common_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i % 7 if i % 3 else 1000 + i, i) for i in range(3000)]
                                 + [(None, 1)], "k int, i int")
    table = spark.createDataFrame([(k, f"v{k}") for k in range(5000)], "k int, v string")
    found = joins.join_common(rows, table, ["k"])
    assert sorted(found.collect()) == sorted(rows.join(table, "k").collect())
