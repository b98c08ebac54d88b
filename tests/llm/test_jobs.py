"""What the jobs return over stored tables: columns, digests and limits, also for empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendlens.llm import jobs, secret_scan

COLUMNS = {
    jobs.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    jobs.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.document_quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                 "n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    jobs.document_perplexity: "doc_id bigint, lang string, n_chars bigint, perplexity double, low double, high double, kept boolean",
    jobs.documents_without_boilerplate: "doc_id bigint, text string, lines_dropped int",
    jobs.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    jobs.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.secrets_in_documents: "doc_id bigint, candidate string, probability double, is_secret boolean",
    jobs.filter_interactions: "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                              "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
    jobs.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_empty_tables(spark, empty, job):
    result = job(spark, empty)
    types = {f.name: f.dataType.simpleString() for f in result.schema}
    assert {c: types.get(c) for c in re.findall(r"(\w+) \w+", COLUMNS[job])} == dict(re.findall(r"(\w+) (\w+)", COLUMNS[job]))
    assert result.count() == 0


def _documents(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_packed_pieces_have_the_checksum_of_their_ids(spark, folder):
    library, want = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json")), []
    library.encode_special_tokens = True
    for r in _documents(spark, folder):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        want += [(r.doc_id, i, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b])))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = [tuple(r)[:5] for r in jobs.packed_sequences(spark, folder).select("doc_id", "piece", "start", "length", "ids_crc32").collect()]
    one_piece = {w[0] for w in want} - {w[0] for w in want if w[1]}
    assert sorted(x for x in got if x[0] in one_piece) == sorted(x for x in want if x[0] in one_piece)
    assert len(got) == len(want)


def test_token_limit_and_taken_words(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    docs = _documents(spark, folder)
    want = sorted((r.doc_id, len((r.text or "").encode()), n, n > 4096) for r in docs for n in [len(library.encode(r.text or ""))])
    counts = jobs.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, counts)) == want
    mix = jobs.source_mixture(spark, folder).collect()
    assert sorted((r.doc_id, r.size) for r in mix) == sorted((r.doc_id, len((r.text or "").encode().split())) for r in docs)
    assert all(r.taken in {k * r.size for k in range(4)} for r in mix)
    taken, longest = {}, max(r.size for r in mix)
    for r in mix:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(words - target) <= longest for (_, target), words in taken.items())


def test_archived_payloads_have_their_own_digest(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = jobs.archived_pages(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {
        k: (len(v), hashlib.sha1(v).hexdigest()) for k, v in pages.items()}
    last = {v: k for k, v in sorted(pages.items()) if len(v) >= 1000}
    for r in got:
        original = last.get(pages[r.page_id], r.page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_findings_keep_columns_named_like_features(spark):
    """The candidates are made up for the test."""
    rows = [(i, "k3yQ9" * 5 if i % 2 else "4" * 20, "", "", bool(i % 2), "long") for i in range(40)]
    findings = spark.createDataFrame(rows, "doc_id bigint, candidate string, before string, after string, is_secret boolean, length string")
    words = spark.createDataFrame([("word",)], "word string")
    judged = secret_scan.judge(findings, words, secret_scan.train(findings.drop("length"), words)).collect()
    assert all(r.length == "long" and r.is_secret == bool(r.doc_id % 2) for r in judged)
