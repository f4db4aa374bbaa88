"""The conversation trie against a plain one in Python; the conversations are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from vendorsnap.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> list[tuple]:
        return [node, *(n for child in children[node] for n in below(child))]

    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return {
        (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), sum(not children[x] for x in below(n)),
         sum((len(members[x]) - 1) * words(x) for x in below(n)), sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n in members
    }


@pytest.mark.parametrize("container", [1, 5, 256])
def test_matches_a_plain_trie(spark, monkeypatch, container):
    """Small containers burst often, also where many conversations are equal or end at a head."""
    monkeypatch.setattr(trie, "SMALL_CONTAINER", container)
    monkeypatch.setattr(trie, "JOINED_BITS", 3)
    rng = random.Random(container)
    said = [("user", "Hello there"), ("user", "hello there"), ("", ""), ("assistant", "one  two\tthree\n"), ("assistant", "é x")]
    talks = {i: [said[min(rng.randrange(6), 4)] for _ in range(rng.randrange(1, 7))] for i in range(300)}
    talks |= {1000 + i: [said[0]] * 4 + [said[3]] * (i % 3) for i in range(60)} | {2000: [said[1]] * 300}
    rows = [(c, t, r or None, x or None, "clash") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, r, x, d) for c, t, r, x, d in rows] + [(None, 0, "user", "nobody's", "clash")]
    rng.shuffle(rows)
    silent = spark.createDataFrame([(3000,), (5,), (None,)], "conv_id long")
    got = [tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), silent).collect()]
    expected = plain(talks | {3000: []})
    assert len(got) == len(expected) and set(got) == expected


def test_empty_table(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
