"""Quality rules, quality classifier, secret scan, mixing, packing, archives and token counts."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendlens.llm import (
    line_labelling, ngram_quality, packing, secret_scan, source_mix, token_count, warc,
)

DOCS = "doc_id bigint, text string, lang string, source string"
ODD = [None, "", " ", "\n\n", "one", "  two  spaces ", "tab\tand\r\nline", "a<|endoftext|> b", "</s><unk>", "日本語のテキスト 😀",
       "nul\0byte", "x" * 3000, "word " * 3000, "▁ mark▁", "\x85 nel \x1c fs"]


@pytest.fixture(scope="module")
def good_text():
    rng = random.Random(5)
    words = ["".join(rng.choices(["ba", "ne", "ti", "lo", "mu", "sar", "en"], k=rng.randint(1, 3))) for _ in range(400)]
    return lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."


def odd_docs(spark):
    rows = [(i, t, None, "s") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "en", None)], DOCS)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "no id", ODD[5]]
    want = Counter((len((t or "").encode()), len(library.encode(t or ""))) for t in texts)
    assert Counter((r.n_bytes, r.n_tokens) for r in token_count.token_counts(odd_docs(spark), path).collect()) == want


def test_packed_pieces_hold_each_document_and_fill_sequences(spark, good_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blank = " " * 1_000_000 + "end"
    rows = [(i, t, None, None) for i, t in enumerate([*ODD, blank, *(good_text(n) for n in range(1, 900, 9))])]
    pieces = packing.pack(packing.token_pieces(spark.createDataFrame(rows, DOCS), path)).collect()
    library = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.length == 1024 for p in own[1:]) and own[0].length <= 1024
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert len(sequences) <= 1.03 * sum(p.length for p in pieces) / 1024 + 1


def test_plan_is_near_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    histogram = Counter((rng.gamma(2.0, 150.0, 50_000).astype(int) % 1024 + 1).tolist())
    plan = packing.plan_sequences(histogram)
    assert {n: int((g.sequences * g.copies).sum()) for n, g in plan.groupby("length")} == histogram
    least = sum(k * n for k, n in histogram.items()) / 1024
    assert (plan.first_sequence + plan.sequences).max() <= 1.01 * least
    assert len(packing.plan_sequences({})) == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é" * 700
    rows = [(1, "http://a/ü b", long), (9, None, long), (4, "http://c\r\nX: y", long), (2, "u", "short"), (3, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 200), (None, "u", "x")]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for page_id, _, html in rows:
        r = by_id[page_id]
        revisit = page_id in (1, 4)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload_bytes == len((html or "").encode())
        assert r.payload_digest == by_id[9].payload_digest if html == long else True
        assert revisit or bytes(r.payload) == (html or "").encode()


def test_reader_rejects_damaged_archives():
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(warc._member(1, "u", b"payload", "00" * 20, None))))
    member = warc._member(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None)
    assert [r["payload"] for r in warc.read_records(io.BytesIO(member + member))] == [b"payload"] * 2
    whole = zlib.decompress(member, 31)
    for broken in (whole[:-9], whole.replace(b"payload\r\n\r\n", b"payloaD\r\n\r\n"), b"junk\r\n" + whole):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(zlib.compress(broken, wbits=31))))


def test_mix_comes_near_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "b", "ç", None])) for i in range(3000)]
    rows += [(i, "w " * 20, None, "z") for i in range(9000, 9010)]
    docs = spark.createDataFrame(rows, DOCS)
    got = source_mix.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    weight = dict(zip(["a", "b", "z", "ç", None], (1, 2, 3, 1, 2)))
    share, capped = sum(sizes.values()) / 9, {}
    while over := {s for s in weight if s not in capped and weight[s] * share > 3 * sizes[s]}:
        capped |= {s: 3 * sizes[s] for s in over}
        share = (sum(sizes.values()) - sum(capped.values())) / sum(w for s, w in weight.items() if s not in capped)
    taken = Counter()
    for r in got:
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(capped.get(r.source, weight[r.source] * share))
    for source, size in sizes.items():
        assert abs(taken[source] - capped.get(source, weight[source] * share)) <= 60
    again = source_mix.mix_sources(docs.repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert source_mix.take_mix(docs, again).count() == sum(r.copies for r in got)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert source_mix.mix_sources(odd_docs(spark)).count() == len(ODD) + 2


def test_mix_takes_rows_that_share_an_id_one_by_one(spark):
    rows = [(None if i % 2 else i, f"{i} " * 20, None, "ab"[i < 100]) for i in range(400)] + [(None, "same text", None, "b")] * 100
    docs = spark.createDataFrame(rows, DOCS)
    mix = source_mix.mix_sources(docs).persist()
    for r in mix.groupBy("source").agg({"target": "max"}).collect():
        taken = mix.where(mix.source == r.source).selectExpr("sum(copies * size)").first()[0]
        assert abs(taken - r[1]) <= 20
    words = source_mix.take_mix(docs.selectExpr("*", "'kept' as copies"), mix)
    assert words.selectExpr("sum(size(split(trim(text), ' ')))").first() == mix.selectExpr("sum(copies * size)").first()
    assert words.where("copies != 'kept'").isEmpty()


def labelled_docs(spark, good_text, n=120):
    """Made-up documents: two thirds ordinary, one third broken in ways that the operators should notice."""
    rows, labels = [], []
    for i in range(n):
        lines = [good_text(12) for _ in range(8)]
        if i % 3 == 0:
            lines = [" ".join(f"{w}%%%" for w in line.split()) for line in lines[:-1]] + lines[-1:]
        rows.append((i, "\n".join(lines), "en", "s"))
        labels.append((i, int(i % 3 > 0)))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int"), rows


def test_line_labels_tell_content_from_boilerplate(spark, good_text):
    docs, labels, rows = labelled_docs(spark, good_text)
    model = line_labelling.train(docs, labels.where("doc_id < 60"))
    got = {r.doc_id: r for r in line_labelling.apply_rules(docs, model).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(60, 120))


def test_line_labels_change_within_a_document(spark, good_text):
    """Junk lines made up for the test follow or lead good text."""
    docs, labels, _ = labelled_docs(spark, good_text)
    model = line_labelling.train(docs, labels)
    junk = next(r.text for r in docs.where("doc_id % 3 = 0").collect()).split("\n")[:10]
    good = [good_text(12) for _ in range(10)]
    for text, want in ((good + junk, [0] * len(good) + [1] * len(junk)), (junk + good, [1] * len(junk) + [0] * len(good))):
        got = model.decode(line_labelling.read_text("\n".join(text))[1])
        assert sum(a != b for a, b in zip(got, want)) <= 1


def test_rule_counts_equal_brute_force(spark):
    texts = [*ODD[:6], "a b c d a b c e\na b c\n a b c\na b c\n\n#x *$% &|<>", "w x y z " * 30]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for r in line_labelling.apply_rules(docs, line_labelling.LineModel.all_content()).collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = text.split("\n")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] and bool(x.split()) for i, x in enumerate(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert r.kept == (not r.base_failed)


def test_decoding_equals_trying_all_labels():
    rng = np.random.default_rng(4)
    model = line_labelling.LineModel(rng.normal(size=len(line_labelling.FEATURES)), rng.normal(size=(2, 2)))
    x = rng.normal(size=(7, len(line_labelling.FEATURES)))

    def score(labels):
        return sum(x[i] @ model.weights * y for i, y in enumerate(labels)) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

    assert model.decode(x) == max(([n >> i & 1 for i in range(7)] for n in range(128)), key=score)


def test_unusual_text_is_rejected(spark, good_text):
    docs, labels, _ = labelled_docs(spark, good_text)
    trusted = labels.where("quality = 1 and doc_id < 80")
    got = ngram_quality.classify_quality(docs.unionByName(odd_docs(spark).where("doc_id < 5 and length(text) < 3 or text is null")
                                                          .selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source")), trusted)
    kept = {r.doc_id: r.kept for r in got.collect()}
    assert all(kept[i] == (i % 3 > 0) for i in range(80, 120)) and all(kept[i] for i in kept if i >= 1000)
    assert all(r.kept for r in ngram_quality.classify_quality(docs, trusted.limit(0)).collect())


def test_perplexity_does_not_depend_on_how_many_ngrams_are_shared(spark, good_text, monkeypatch):
    docs, labels, _ = labelled_docs(spark, good_text, 30)
    trusted = labels.where("quality = 1")
    whole = {r.doc_id: r.perplexity for r in ngram_quality.classify_quality(docs, trusted).collect()}
    monkeypatch.setattr(ngram_quality, "SHARED_NGRAMS", 300)
    cut = {r.doc_id: r.perplexity for r in ngram_quality.classify_quality(docs, trusted).collect()}
    assert cut == pytest.approx(whole)


def test_ngram_probabilities_sum_to_one(spark):
    counts = ngram_quality.ngram_counts(spark.createDataFrame([("abab ba abba", True)], "text string, good boolean"), "text", "good", 3)
    every = [(a + b + c, None, 0) for a in "ab " for b in "ab " for c in "ab "]
    known = counts.collect()
    rows = [tuple(r) for r in known] + [e for e in every if e[0] not in {r.ngram for r in known}]
    got = ngram_quality.log_probabilities(spark.createDataFrame(rows, "ngram string, n bigint, n_trusted bigint"), 3).collect()
    total = Counter()
    for r in got:
        total[r.ngram[:2]] += np.exp(r.logp)
    # The rest is kept for characters that never occurred.
    assert len(got) == 27 and all(0.8 < t < 1 for t in total.values())


def test_forest_removes_false_findings(spark):
    rng = random.Random(6)
    # Invented keys, card-like numbers and file names.
    key = lambda: "".join(rng.choices("abcdef0123456789", k=40))
    number = lambda: "".join(rng.choices("0123456789", k=16))
    texts = [f"see token = \"{key()}\" and card {number()} or https://x.org/files/report-2020-{number()[:4]}-final.html end" for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, None, ""])], DOCS)
    found = secret_scan.find_candidates(docs)
    assert found.count() == 180
    words = spark.createDataFrame([("report",), ("final",), ("files",)], "word string")
    labelled = found.where("doc_id < 30").selectExpr("*", "nth = 0 as is_secret")
    model = secret_scan.train(labelled, words)
    for r in secret_scan.judge(found.where("doc_id >= 30"), words, model).collect():
        assert r.is_secret == (r.nth == 0)
        text = texts[r.doc_id]
        assert text[text.index(r.candidate) - len(r.before):].startswith(r.before + r.candidate + r.after)
    assert secret_scan.train(labelled.where("is_secret"), words) is None
    assert all(r.is_secret for r in secret_scan.judge(found, words, None).collect())


def test_values_assigned_to_names_are_candidates(spark):
    # All passwords and keys here are made up for the test.
    cases = {
        'password = "Tr0ub4dor&3" end': ["Tr0ub4dor&3"],
        '{"password": "a,b;c!d", "user": "somebody"}': ["a,b;c!d"],
        "DATABASE_PASSWORD=hunter2! and more": ["hunter2!"],
        "see https://x.org/?token=ab.cd.ef&user=somebody": ["ab.cd.ef"],
        "aws_secret_access_key: 'qwErtyuiOpasDfghjKlz'": ["qwErtyuiOpasDfghjKlz"],
        "Authorization: Bearer abc.def.ghi, then": ["abc.def.ghi"],
        "passphrase: 'four words of text'": ["four words of text"],
        "secret: 'the key QWERTY0123456789AB is old'": ["QWERTY0123456789AB"],
        "a key qwErtyuiOpasDfghjKlz alone": ["qwErtyuiOpasDfghjKlz"],
        "password = 'unclosed1": ["unclosed1"],
        "author: Somebody, password: none": [],
        "token=" + "a.b!" * 50_000: ["a.b!" * 50_000],
    }
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(cases)], DOCS)
    got = {i: [] for i in range(len(cases))}
    for r in secret_scan.find_candidates(docs).orderBy("doc_id", "nth").collect():
        got[r.doc_id].append(r.candidate)
        assert r.before + r.candidate + r.after in list(cases)[r.doc_id]
    assert list(got.values()) == list(cases.values())
