"""Near duplicates, spelling variants and conversation trees against brute force, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import collisions, spelling, threads
from kerbside.llm.groups import whole_groups
from tests.llm.test_operators import SCHEMA, texts


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# --- near duplicates ---

def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def alike(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in texts() if r[0] is not None]
    sets = {i: shingles(t) for i, t, *_ in rows}
    expected = components(sorted(sets), lambda i, j: alike(sets[i], sets[j]))
    found = collisions.near_duplicates(docs.where("doc_id is not null")).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(sets[i]), expected[i], expected[i] == i) for i, *_ in rows)


def test_a_null_id_joins_the_copies_of_its_text(docs):
    found = [r for r in collisions.near_duplicates(docs).collect() if r["doc_id"] is None]
    assert [(r["component_id"], r["kept"]) for r in found] == [(5, False)]


def test_crowds_larger_than_a_block_are_compared_whole(spark):
    """Two crowds whose members are alike only within each, and chains that no single member is alike with."""
    pick = random.Random(5)
    sets = {i: frozenset(range(i // 2, i // 2 + 20)) if i < 60 else frozenset(pick.sample(range(1000 * (i % 2), 1000 * (i % 2) + 22), 21))
            for i in range(140)}
    groups = spark.createDataFrame([(1, i) for i in sets], "group long, key long")
    contents = spark.createDataFrame([(i, " ".join(f"{x} {x}'" for x in sorted(s))) for i, s in sets.items()], "key long, content string")

    def compare(content):
        own = [set(t.split()) for t in content.to_pylist()]
        return lambda a, b: pa.array([len(own[i] & own[j]) >= 0.8 * len(own[i] | own[j]) for i, j in zip(a, b, strict=True)]).to_numpy(
            zero_copy_only=False)

    found = {r[0]: r[1] for r in collisions.connected_within(groups, contents, compare, 16, "test").collect()}
    expected = components(sorted(sets), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    assert {i: found.get(i, i) for i in sets} == expected


def test_groups_stay_whole_across_batches():
    values = [1] * 5 + [2] * 3 + [3] + [4] * 4
    for size in (1, 2, 3, 5, 13):
        batches = [pa.record_batch([pa.array(values[i:i + size])], ["group"]) for i in range(0, len(values), size)]
        for least in (1, 4):
            tables = [t["group"].to_pylist() for t in whole_groups(iter(batches), "group", least)]
            assert [x for t in tables for x in t] == values
            assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:], strict=False))


# --- spelling variants ---

def variants(rows, least_length=5, least_count=3):
    counts = Counter(w for _, t, *_ in rows for w in re.findall("[a-zA-ZÀ-ÿ]+", lowered(t)))
    n = {w: c for w, c in counts.items() if len(w) >= least_length and c >= least_count}

    def edits(w):
        letters = sorted({x for v in n for x in v})
        yield from (w[:i] + w[i + 1:] for i in range(len(w)))
        yield from (w[:i] + x + w[i + 1:] for i in range(len(w)) for x in letters)
        yield from (w[:i] + x + w[i:] for i in range(len(w) + 1) for x in letters)

    near = {w: {v for v in edits(w) if v in n} - {w} for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def some_words():
    pick = random.Random(3)
    base = ["".join(pick.choice("abé") for _ in range(pick.randrange(4, 9))) for _ in range(150)]
    base += ["aaaaa", "aaaaaa", "aaaaaaa", "Öffnung", "öffnung", "Ärger", "ärger", "xärger"]
    rows = [(i, " ".join(pick.choices(base, [1 / (j + 1) for j in range(len(base))], k=80)) + ".") for i in range(40)]
    return [*rows, rows[0], (None, rows[1][1]), (41, None), (42, ""), (43, "漢字 123 _"), (44, "Zebra,zebra-ZEBRA " * 500)]


@pytest.mark.parametrize("index", [8192, 7])
def test_variants_equal_brute_force(spark, monkeypatch, index):
    monkeypatch.setattr(spelling, "INDEX", index)  # 7: the words of a bucket are spread over several indexes
    found = spelling.spelling_variants(spark.createDataFrame([(*r, 1) for r in some_words()], "doc_id long, text string, near int").repartition(3))
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found.collect()) == variants(some_words())


def test_no_words_no_variants(spark, empty):
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).count() == 0


# --- conversation trees ---

def talks():
    """Invented chats that share beginnings of many lengths, one of them longer than several blocks."""
    pick = random.Random(8)
    shared = [("user" if i % 2 == 0 else "assistant", f"turn {i} é") for i in range(30)]
    chats = {c: shared[:pick.randrange(31)] + [("user", f"own {pick.randrange(3)}") for _ in range(pick.randrange(4))] for c in range(50)}
    chats |= {100 + c: shared[:21] for c in range(6)}
    chats |= {9_000_000 + 5000 * c: shared[:21] for c in range(3)}
    chats |= {200 + c: [("user", "hello")] * 17 for c in range(2)}
    return chats


def tree(chats):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(below[node]), leaves[node],
                    saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def as_rows(found):
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


@pytest.mark.parametrize("block", [1, 4, 7])
def test_tree_equals_brute_force(spark, block):
    chats = talks()
    rows = [(c, i, *turn, "x") for c, turns in chats.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert as_rows(threads.shared_beginnings(turns, ids, block)) == tree(chats)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 5, "user", "a"), (2, None, "", ""), (2, 7, "user", "a"), (2, 7, "user", "a"), (None, 1, "user", "a")]
    expected = tree({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")]})
    assert as_rows(threads.shared_beginnings(spark.createDataFrame(rows, schema))) == expected
    assert as_rows(threads.shared_beginnings(spark.createDataFrame(rows[:2], schema))) == tree({1: [("", ""), ("user", "a")]})
    assert threads.shared_beginnings(spark.createDataFrame([], schema)).count() == 0


def test_operators_take_an_empty_table(empty):
    assert collisions.near_duplicates(empty).count() == 0
    assert collisions.near_duplicates(empty.withColumn("n", F.lit(1))).columns == ["doc_id", "n_shingles", "component_id", "kept"]
