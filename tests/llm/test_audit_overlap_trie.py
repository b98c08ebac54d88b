"""Filter audit, benchmark overlap and conversation trie against plain Python over small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import permutations

from trendlens.llm import benchmark_overlap, conversation_trie, filter_audit


def _texts(n: int, seed: int) -> list[str | None]:
    """Texts made up for the test, with repeats, shouting, symbols, empty and null ones."""
    rng, out = random.Random(seed), [None, "", " \n\t "]
    while len(out) < n:
        words = [rng.choice(["a", "Bo", "CAT", "dé", "e", "fog#", "g1"]) for _ in range(rng.choice([3, 150, 250]))]
        out += [" ".join(words)] * rng.choice([1, 1, 3])
    return out[:n]


def _audit(docs: list, labels: list) -> dict:
    first, parts, marks = {}, defaultdict(list), {i: (q == 1, t == 1) for i, q, t in labels if i is not None}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
            "E": i is not None and first[text] < i}.items() if failed}
        parts[source or ""].append((fails, *marks.get(i, (False, False))))
    out = {}
    for part, rows in parts.items():
        total, steps = defaultdict(int), []
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                total[name] += len(gone)
                steps.append((order, step, name, [
                    len(left), len(gone), sum(name in x[0] for x in rows) - len(gone), sum(x[0] == {name} for x in rows),
                    sum(x[1] for x in gone), sum(x[2] for x in gone)]))
        out |= {(part, order, step): (*counts, total[name]) for order, step, name, counts in steps}
    return out


def test_filter_audit_equals_running_all_orders(spark):
    docs = [(i if i != 7 else None, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(_texts(60, 1))]
    labels = [(i, i % 3 % 2, None if i % 5 == 1 else int(i % 5 == 0)) for i in range(0, 60, 2)] + [(None, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string").selectExpr("*", "1 as part", "2 as filter")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(frame, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _audit(docs, labels)
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0


def test_survivors_pass_the_named_filters(spark):
    docs = spark.createDataFrame([(1, "x # y", "a"), (2, "x y", "a"), (3, "x y", None)], "doc_id bigint, text string, source string")
    conditions = {"D": filter_audit.text_filters(docs.text)["D"]}
    documents, failures = filter_audit.failing_ids(docs, conditions)
    assert {r.id for r in filter_audit.survivors(documents, failures, "D").collect()} == {2, 3}
    assert {r.id for r in filter_audit.survivors(documents, failures, "DE").collect()} == {2}


def _overlap(docs: list, items: list, window: int = 10) -> list:
    def words(text: str | None) -> list[str]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i:i + window])].add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        out.append((doc, len(w), len(hit), sorted(map(str, found - {None})), bool(hit)))
    return sorted(out, key=str)


def test_benchmark_overlap_equals_comparing_all_windows(spark):
    rng = random.Random(5)
    vocabulary = ["É", "é", "a1", "on", "the", "SHIP", "ship", "salt"]

    def text(n: int) -> str:
        return rng.choice([" ", ", ", "_"]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(1, text(30)), (2, "Ship"), (3, "salt. The ship"), (4, text(7)), (5, text(10)), (None, text(12)), (6, None), (7, "--")]
    items += [(8, items[0][1]), (8, items[4][1])]
    passages = [t for _, t in items if t]
    docs = [(i, f"{text(rng.randrange(40))} {rng.choice(passages)}, {text(4)}") for i in range(40)]
    docs += [(40, None), (41, ""), (None, items[0][1]), (None, "nothing"), (42, text(3000)), (1, "salt THE ship"), (1, "salt THE ship"),
             (43, "salt the"), (44, items[0][1][:len(items[0][1]) // 2])]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "3 as start", "'x' as words")
    marked = benchmark_overlap.mark_contaminated(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in marked), key=str) == _overlap(docs, items)


def test_benchmark_overlap_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_overlap.mark_contaminated(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert benchmark_overlap.mark_contaminated(docs.limit(0), none).count() == 0


def _trie(conversations: dict) -> dict:
    members, sums, out = defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in sorted(members, key=len, reverse=True):
        children = [p for p in members if p and p[:-1] == prefix]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        sums[prefix] = (sum(sums[c][0] for c in children) or 1, saved + sum(sums[c][1] for c in children))
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        out[min(members[prefix]), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children), *sums[prefix],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_conversation_trie_equals_grouping_every_prefix(spark, monkeypatch):
    """The chat turns are made up for the test."""
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", 4)
    rng, conversations = random.Random(3), {}
    for conv in range(120):
        like = conversations.get(rng.randrange(conv), []) if conv else []
        own = [(rng.choice(["user", ""]), rng.choice(["hi", "Œuf", "", "go on"])) for _ in range(rng.choice([0, 1, 4, 9]))]
        conversations[conv] = like[:rng.randrange(14)] + own
    rows = [(conv, None if i == 0 else i * 10, role or None, text or None)
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie.prefix_trie(turns.selectExpr("*", "'z' as depth"), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == _trie(conversations)


def test_conversation_trie_of_few_or_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0
    alone = conversation_trie.prefix_trie(turns, spark.createDataFrame([(5,), (9,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in alone] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,9").hexdigest())]
