"""Top-k search, SimHash near-dedup and line dedup against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trendlens.llm import line_dedup, simhash_dedup, topk_search
from trendlens.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string"


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.randint(1, 7))) for _ in range(n))


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 4, 5) / 4).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (303, [float("inf")] * 5),
             (None, [1.0] * 5), (310, [0.5, 0.5]), (320, [0.25, -1.0])]
    vectors = topk_search.quantized(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), "vec_id", "embedding")
    got = topk_search.top_k(vectors, vectors.where("vec_id % 30 = 0 or vec_id = 320"), 10).collect()
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows[:300] + rows[-2:]}
    want = set()
    for q in [*range(0, 300, 30), 320]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_top_k_of_empty_table(spark):
    none = spark.createDataFrame([], "vec_id bigint, vector array<bigint>")
    assert topk_search.top_k(none, none).collect() == []


def brute_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("node_size", [4096, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, node_size):
    monkeypatch.setattr(simhash_dedup, "NODE_SIZE", node_size)
    rng = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "One", "one TWO", "é\x85x É"]
    for _ in range(25):
        base = made_up_text(rng, 120).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "zzz"
            texts.append(" ".join(copy))
    docs = [(i + 5, t, None, None) for i, t in enumerate(texts)] + [(7, " \n", None, None), (None, "one", None, None)]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    prints = [brute_fingerprint(d[1]) for d in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((d[0] for d, h in zip(docs, group) if h == g and d[0] is not None), default=None) for g in group}
    want = sorted((str(d[0]), f"{p:016x}", first[g]) for d, p, g in zip(docs, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    assert len(set(first.values())) < len(docs) - 10


def test_linked_groups_keep_every_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    codes = np.unique(np.r_[base, (base[:, None] ^ flips).ravel()])
    a, b = simhash_dedup.linked_groups(np.zeros(len(codes), int), codes, 3)
    links = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    neighbours = {c: {c} for c in codes.tolist()}
    for x, y in map(tuple, links):
        merged = neighbours[x] | neighbours[y]
        for c in merged:
            neighbours[c] = merged
    for i, x in enumerate(codes.tolist()):
        for y in codes[:i].tolist():
            if (x ^ y).bit_count() <= 3:
                assert y in neighbours[x]


def test_components_of_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in got} == {(i, 100) for i in range(101, 141)} | {(i, 1) for i in range(2, 30)}


def test_site_boilerplate_goes_and_rare_lines_stay(spark):
    rows = [(i, f"  Home | About\nstory {i} of site a\n\nshared by two {i // 2}", "en", "a", i) for i in range(20)]
    rows += [(100 + i, "copied page\nwith its own text", "en", "a", 0) for i in range(50)]
    rows += [(200 + i, f"Home | About\npage {i}", "en", None, 0) for i in range(3)] + [(300, None, "en", "a", 0), (301, "", "b", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS + ", line int")
    got = {r.doc_id: r for r in line_dedup.drop_site_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert got[4].text == "story 4 of site a\n\nshared by two 2" and got[4].lines_dropped == 1 and got[4].line == 4
    assert got[120].text == "copied page\nwith its own text"
    assert got[201].text == "page 1"
    assert got[300].text is None and got[300].lines_dropped == 0 and got[301].text == ""
    assert line_dedup.drop_site_boilerplate(docs.where(F.lit(False))).count() == 0


def test_footers_of_each_language_of_a_site_go(spark):
    footers = {"en": "All rights reserved", "fr": "Tous droits réservés", "de": "Alle Rechte vorbehalten", "es": "Aviso legal"}
    rows = [(1000 * k + i, f"{lang} story {i}" + f"\n{footer}" * (i % 5 == 0), lang, "a")
            for k, (lang, footer) in enumerate(footers.items()) for i in range(200 if lang == "en" else 40)]
    got = {r.doc_id: r for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    for doc_id, text, _, _ in rows:
        assert got[doc_id].text == text.split("\n")[0] and got[doc_id].lines_dropped == text.count("\n")


def test_footers_of_small_sites_go_but_versions_of_a_text_stay(spark):
    story = "a long story of its own, number"
    rows = [(10 * n + i, f"{story} {n} {i}\nImprint", "en", f"site of {n}") for n in (1, 2, 3, 4) for i in range(n)]
    rows += [(100 + i, f"{story} one\nversion {i}", "en", "versions") for i in range(2)]
    got = {r.doc_id: r.text for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.removesuffix("\nImprint") if 20 <= i < 100 else text for i, text, _, _ in rows}


def test_articles_with_near_copies_stay_on_sites_of_any_size(spark):
    """Each site has an article in several editions; the imprint, in two line endings, is on all other pages."""
    article = "\n".join(f"line {k} of an article that was published again" for k in range(20))
    rows, key = [], 0
    for others, editions in ((2, 2), (5, 3), (100, 8), (9000, 900)):
        texts = [f"{article}\nedition {i}" for i in range(editions)] + [
            f"a story of its own, number {i}\nImprint" + "\r" * (i % 2) for i in range(others)]
        rows += [(key + i, text, "en", f"site of {others}") for i, text in enumerate(texts)]
        key += len(texts)
    got = {r.doc_id: r.text for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.split("\nImprint")[0] for i, text, _, _ in rows}


def test_line_dedup_equals_the_rule_in_plain_python(spark):
    rng = random.Random(8)
    vocabulary = [f"sentence {k} {'x' * (k % 9)}" for k in range(60)]
    rows = [(i, "\n".join(rng.choices(vocabulary, [90] * 2 + [1] * 58, k=rng.randrange(1, 9))), "en", f"s{i % 3}") for i in range(150)]
    expected = {}
    for site in ("s0", "s1", "s2"):
        pages = {text: list(dict.fromkeys(text.split("\n"))) for _, text, _, s in rows if s == site}

        def frequent(pages: dict, ratio: float = 0.01) -> set:
            least = 1 + ratio * len(pages) + 2 * (ratio * len(pages)) ** 0.5
            return {x for x, n in Counter(x for lines in pages.values() for x in lines).items() if n > max(least, 1)}

        shared = frequent(pages)
        own = {text: [x for x in lines if x in shared] for text, lines in pages.items()
               if sum(len(x) for x in lines if x in shared) <= 0.75 * sum(map(len, lines))}
        cut = frequent(own)
        expected |= {i: "\n".join(x for x in text.split("\n") if x not in cut) for i, text, _, s in rows if s == site}
    got = {r.doc_id: r.text for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == expected and any(got[i] != text for i, text, _, _ in rows)
