"""Each corpus operator against a brute-force version or planted cases, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import (
    attribution,
    decontamination,
    exact,
    extraction,
    language,
    licenses,
    mixing,
    sharding,
    similarity,
    toxicity,
)

SCHEMA = "doc_id long, text string, shard int, grams string, severity string"  # the last three clash with internal names
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}é" if i % 9 == 0 else f"W{pick.randrange(vocabulary)}" for i in range(n))


def texts() -> list[tuple]:
    """Copies, near copies, odd and long texts, repeated rows and ids."""
    base = [prose(i, 60 + i) for i in range(12)]
    near = [" ".join(w if i != j * 7 else "changed" for i, w in enumerate(base[0].split())) for j in range(1, 8)]
    rows = [*base, *near, base[3], base[3], base[3].lower(), "", None, " ,. ", "one", "one two", "one two three four five",
            prose(99, 30_000), "A" * 50_000, "\n\n", "ß É 漢字 🙂", " ".join(["again"] * 50)]
    docs = [(i, t, 1, "x", "y") for i, t in enumerate(rows)]
    return [*docs, docs[4], (None, base[5], 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, text, *_ in texts():
        groups[text or ""].append(i)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, top[t or ""], len(groups[t or ""]), i == top[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
                       for i, t, *_ in texts())
    for slots in (exact.SLOTS, 64):  # a filter that is far too small changes no result
        assert Counter(map(tuple, exact.mark_duplicates(docs, slots=slots).collect())) == expected
    assert exact.mark_duplicates(empty).count() == 0


def test_similar_texts(docs, empty):
    rows = texts()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for _, t, *_ in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    classes = defaultdict(list)
    for (i, *_), r in zip(rows, root, strict=True):
        classes[r].append(i)
    expected = Counter((i, min((x for x in classes[r] if x is not None), default=None), n)
                       for (i, *_), r, n in zip(rows, root, links, strict=True))
    found = similarity.similar_texts(docs)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == expected
    kept = [r.text for r in similarity.one_of_each(docs).collect()]
    assert len(kept) == len([s for s in sets if not s]) + len({r for r, s in zip(root, sets, strict=True) if s})
    assert similarity.similar_texts(empty).count() == 0


def test_similar_texts_with_null_and_repeated_ids(spark):
    base = [prose(i, 80) for i in range(20, 27)]
    near = [t + " more" for t in base]
    rows = [(None, base[0]), (None, base[1]), (1, base[1]), (None, base[2]), (None, near[2]), (None, base[3]), (None, base[3]),
            (2, base[4]), (2, base[5]), (3, near[5]), (0, near[4]), (4, base[6]), (4, base[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.class_id, r.n_links) for r in similarity.similar_texts(docs).collect())
    assert found == Counter([(None, None, 0), (None, 1, 1), (1, 1, 1), *[(None, None, 1)] * 4, (2, 0, 1), (0, 0, 1), (2, 2, 1), (3, 2, 1),
                             *[(4, 4, 1)] * 2])
    kept = Counter(map(tuple, similarity.one_of_each(docs).collect()))
    either = [(None, base[2]), (None, near[2])]
    assert sum(kept.pop(row, 0) for row in either) == 1
    assert kept == Counter([(None, base[0]), (1, base[1]), (None, base[3]), (0, near[4]), (2, base[5]), (4, base[6])])


def test_large_buckets_are_split_and_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 16)
    start = prose(1, 200).split()
    crowd = [" ".join([*start[:i], f"own{i}", *start[i + 1:]]) for i in range(10, 110, 2)]
    found = similarity.similar_texts(spark.createDataFrame(list(enumerate(crowd)), "doc_id long, text string"), bucket_size=8)
    rows = found.collect()
    assert {r.class_id for r in rows} == {0}
    assert {r.n_links for r in rows} == {len(crowd) - 1}


def test_benchmark_leaks(spark, docs, empty):
    source = [t for _, t, *_ in texts()]
    items = [(1, " ".join(source[0].split()[10:30])), (2, " ".join(source[0].split()[25:45])), (11, "one two"), (3, None), (4, ""),
             (5, "漢字"), (6, prose(99, 30_000)[90_000:90_200]), (7, "nowhere to be found at all in any of these many texts")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    expected = Counter()
    for i, text, *_ in texts():
        w, hit, own = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    own |= windows[tuple(w[at:at + size])]
        expected[i, len(w), len(hit), len(own), hashlib.sha256(",".join(sorted(own)).encode()).hexdigest(), bool(hit)] += 1
    found = decontamination.find_leaks(docs, benchmark).drop("row_key")
    assert Counter(map(tuple, found.collect())) == expected
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for row, n in expected.items() if not row[-1])
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_shards(docs, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len((t or "").encode()) + 1) for i, t, *_ in texts())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    placed = sharding.with_shard(docs, shards=4)
    assert placed.columns == ["doc_id", "text", "grams", "severity", "shard"]
    of_text = defaultdict(set)
    for r in placed.collect():
        of_text[r.text or ""].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.longest_first({"a": 7, "b": 5, "c": 4, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert sharding.assign_shards(empty).count() == 0


def test_tokens_add_up_to_the_whole_text(docs, empty):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], attribution.RANKS_FILE), "rb") as file:
        encoding, _ = attribution._encoder(file.read())
    found = defaultdict(int)
    chars = defaultdict(int)
    for r in attribution.tokens_by_line(docs).collect():
        found[r.doc_id] += r.n_tokens
        chars[r.doc_id] += r.end_char - r.start_char
    for i, text, *_ in texts():
        copies = sum(x[0] == i for x in texts())
        assert found[i] == copies * len(encoding.encode_ordinary(text or ""))
        assert chars[i] == copies * len(text or "")
    assert attribution.tokens_by_line(empty).count() == 0
    whole, shared = attribution.count_by_section(np.array([0, 4]), 9, np.array([3, 4, 2]))
    assert whole.tolist() == [1, 2]  # the second token has one byte before the boundary and three after it
    assert shared.tolist() == [0, 1]


def test_license_notices(spark, empty):
    rows = [(1, prose(1, 300) + ". Licensed under the Apache License, Version 2.0. " + prose(2, 300)), (2, "RELEASED under the MIT license!"),
            (3, "A license to be licensed under no version of the permission."), (4, None), (5, ""), (6, "licensed"),
            (7, prose(3, 10) + " " + licenses.NOTICES["MIT"][2].replace("charge", "cost") + " " + prose(4, 3))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=licenses.NOTICES).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}  # in 7, five of 20 shingles differ
    assert licenses.find_licenses(empty).count() == 0


def test_short_license_notices(spark):
    rows = [(1, prose(1, 50) + "\n(c) Someone. All rights reserved."), (2, "ALL RIGHTS  RESERVED"), (3, "All rights are reserved."),
            (4, "Overall rights reserved"), (5, "Released under the MIT License. All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    reserved = "LicenseRef-All-Rights-Reserved"
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(i, reserved, 1) for i in (1, 2, 5)} | {(5, "MIT", 1)}
    assert {r.doc_id: r.first_shingle for r in found if r.license == reserved} == {1: len(words(rows[0][1])) - 3, 2: 0, 5: 5}
    only = licenses.find_licenses(docs, notices={"own": ["reserved"], "other": ["Rights are"]}).collect()
    assert sorted((r.doc_id, r.license) for r in only) == [(1, "own"), (2, "own"), (3, "other"), (3, "own"), (4, "own"), (5, "own")]


def test_language_profiles(spark, empty):
    sounds = {"aa": "ka lo mi tu re", "bb": "schr pfel gund icht", "cc": "ção nhe lha ões"}
    pick = random.Random(7)

    def text(lang):
        return " ".join("".join(pick.choice(sounds[lang].split()) for _ in range(3)) for _ in range(40))

    known = spark.createDataFrame([(text(lang), lang) for lang in sounds for _ in range(20)] + [(None, "aa"), ("ka", None)],
                                  "text string, lang string")
    profiles = language.learn_profiles(known)
    rows = [(i, text(lang), lang) for i, lang in enumerate([*sounds] * 5)] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    found = language.identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), profiles).collect()
    assert {(r.doc_id, r.lang_pred) for r in found} == {(i, lang) for i, _, lang in rows}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify_language(empty, profiles).count() == 0


def test_severity_orders_held_out_grades():
    pick = random.Random(3)
    grades = np.array([i % 3 for i in range(1200)])
    # Made-up insults: the mild ones mark grade 1, the harsh ones grade 2.
    marks = [[], ["blorpish"], ["vexgrim"]]
    said = []
    for grade in grades:
        text = prose(pick.randrange(10**6), 120).split()
        text[pick.randrange(100)] = (marks[grade] or ["calm"])[0] + pick.choice(["", "er", "ly"])
        said.append(" ".join(text))
    model = toxicity.fit_severity(pa.array(said[:900]), grades[:900])
    found = toxicity.severities(pa.array([*said[900:], None, ""]), model).to_numpy()
    assert (np.rint(found[:-2]) == grades[900:]).mean() > 0.95
    assert found[-2:].tolist() == [0, 0]


def test_toxicity_without_labels_keeps_all(spark, docs):
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert toxicity.without_toxic(docs, none).count() == docs.count()
    assert toxicity.score_toxicity(docs, none).where("toxic").count() == 0


def test_mix_meets_the_targets(spark, docs, empty):
    rows = [(i, " ".join(f"{'xyz'[i % 5 % 3]}{random.Random(i * 99 + k).randrange(50)}" for k in range(100))) for i in range(500)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "xyz"[i % 5 % 3]) for i in range(0, 500, 3)], "doc_id long, domain string")
    target = {"x": 0.2, "y": 0.3, "z": 0.5}
    found = mixing.mix(corpus, labels, target, {"x"}).toPandas()
    expected = (found["tokens"] * found["rate"]).groupby(found["domain"]).sum()
    assert (expected / expected.sum() - np.array([0.2, 0.3, 0.5])).abs().max() < 0.03
    assert (found["rate"] >= 0).all()
    again = mixing.mixed_documents(corpus, labels, target, {"x"})
    assert again.count() == found["copies"].sum()
    assert again.columns == corpus.columns
    none = labels.limit(0)
    assert mixing.mix(docs, none, target).count() == docs.count()
    assert mixing.mix(empty, none, target).count() == 0
    assert mixing.mixed_documents(empty, none, target).count() == 0


def test_mix_keeps_documents_of_domains_that_are_not_spare(spark, caplog):
    rows = [(i, " ".join(f"{'xyz'[i % 5 % 3]}{random.Random(i * 99 + k).randrange(50)}" for k in range(100))) for i in range(500)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "xyz"[i % 5 % 3]) for i in range(0, 500, 3)], "doc_id long, domain string")
    found = mixing.mix(corpus, labels, {"x": 0.1, "y": 0.1, "z": 0.8}, {"x"}).toPandas()  # y has 40 % of the tokens
    assert (found["copies"][found["domain"] != "x"] >= 1).all()
    assert found["copies"].sum() < 1.1 * mixing.GROWTH * len(rows)
    assert "misses a target: y" in caplog.text
    assert mixing.goals([40, 40, 20], [0.1, 0.1, 0.8], [True, False, False]) == pytest.approx([110 / 9, 40, 880 / 9])
    assert mixing.goals([40, 40, 20], [0.2, 0.3, 0.5], [True, False, False]) == pytest.approx([80 / 3, 40, 200 / 3])
    assert mixing.goals([40, 40, 20], [0.1, 0.1, 0.8], [True, False, False], None) == pytest.approx([40, 40, 320])
    free = mixing.mix(corpus, labels, {"x": 0.1, "y": 0.1, "z": 0.8}, {"x"}, growth=None).toPandas()
    reached = (free["tokens"] * free["rate"]).groupby(free["domain"]).sum()
    assert (reached / reached.sum() - np.array([0.1, 0.1, 0.8])).abs().max() < 0.03  # beyond the usual limit


def page(body: str, url: str, i: int) -> tuple:
    return i, url, f"<html><head><title>t</title></head><body>{body}</body></html>"


def test_page_text(spark):
    article = ("<header>Site</header><nav><a>Menu</a></nav><div class='wrap with-sidebar'><article><h1>A &amp; B</h1><p>One\n two<b>!</b>"
               "<p>Three<div class=\"ad\">Buy</div><script>var t='</p>';</script><ul><li>x<li>y</ul><div id=comments>Nice</div></article>"
               "</div><footer>&copy;</footer>")
    quoted = "<p>A passage quoted on every page of the site.</p>"
    plain = [page(f"<div>Follow us everywhere</div><div>Story number {i}</div>", "http://site.example/x", 100 + i) for i in range(30)]
    whole = [page(f"<article>{quoted}<p>Own {i}</p><div>Rate this story</div></article>", "http://other.example/x", 200 + i)
             for i in range(30)]
    rows = [page(article, "https://a.example/1", 1), (2, None, None), (3, "x", ""), (4, "x", "<p>unclosed <a href='"), *plain, *whole]
    found = {r.page_id: r for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B One two! Three x y"
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == ""
    assert len(found) == len(rows)
    assert found[105].text == "Story number 5"
    assert found[205].text == "A passage quoted on every page of the site. Own 5"


def test_templates_among_copies_and_on_large_hosts(spark):
    menu = "<div>Follow us everywhere</div><div>Story number {}</div>"
    copied = [page(menu.format(i), "http://copied.example/x", i) for i in range(12)]
    copies = [page("<div>The same page</div>", "http://copied.example/x", 1000 + i) for i in range(400)]
    large = [page((menu if i < 110 else "<div>Story number {}</div>").format(i), "http://large.example/x", 2000 + i) for i in range(2750)]
    docs = spark.createDataFrame([*copied, *copies, *large], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(docs).collect()}
    assert {i: found[i] for i in range(12)} == {i: f"Story number {i}" for i in range(12)}
    assert {found[2000 + i] for i in range(2750)} == {f"Story number {i}" for i in range(2750)}
    assert found[1000] == "The same page"
