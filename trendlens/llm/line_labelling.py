"""Quality rules with a line labeller: is a text mostly content or boilerplate?

Each document is a sequence of lines. A linear-chain conditional random
field scores a line's label from what the line looks like and from the label
before it, and Viterbi decoding finds the best sequence. Documents whose
content lines hold too small a share of the characters are rejected, as are
very short and very repetitive ones.

The field is trained on labelled documents. That is the only sampled step:
at most TRAINING_DOCS documents of TRAINING_LINES lines each are used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 2000
TRAINING_LINES = 60
TRAINING_STEPS = 300
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_CONTENT_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
_SPACES = " \t\n\v\f\r"
FEATURES = ("constant", "symbols per word", "shouted words", "repeated words", "words without end mark",
            "line seen before", "short line", "characters per word")


@dataclass
class LineModel:
    """Weights per feature for boilerplate against content, and for each pair of labels in a row.

    Label 0 is content, 1 boilerplate. The default marks everything as content.
    """

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def all_content(cls) -> LineModel:
        return cls(np.array([-1.0] + [0.0] * (len(FEATURES) - 1)), np.zeros((2, 2)))

    def decode(self, features: np.ndarray) -> list[int]:
        """The most likely labels of a document's lines (Viterbi)."""
        (stay, leave), (back, go_on) = self.moves.tolist()
        content, boilerplate, came_from = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                a, b = content + stay, boilerplate + back
                c, d = content + leave, boilerplate + go_on
                came_from.append((int(b > a), int(d > c)))
                content, boilerplate = max(a, b), max(c, d)
            boilerplate += score
        labels = [int(boilerplate > content)]
        for before in reversed(came_from):
            labels.append(before[labels[-1]])
        return labels[::-1]


@dataclass
class TextFacts:
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words that occurs twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    total, counted_to = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            total += i + 3 - max(i, counted_to)
            counted_to = i + 3
    return total


def read_text(text: str | None) -> tuple[TextFacts, np.ndarray, np.ndarray]:
    """A text's counts, its lines' features, and the characters in each line's words; lines without words are left out.

    Words are split at ASCII white space.
    """
    facts, rows, sizes, seen, words = TextFacts(), [], [], set(), []
    for line in (text or "").split("\n"):
        own = line.encode().split()
        if not own:
            continue
        words += own
        again = line in seen
        seen.add(line)
        n, symbols = len(own), len(_SYMBOL.findall(line))
        chars = len(line) - sum(map(line.count, _SPACES))
        facts.n_symbols += symbols
        facts.n_dup_lines += again
        sizes.append(chars)
        rows.append((1.0, min(symbols / n, 3.0), sum(map(bytes.isupper, own)) / n, 1 - len(set(own)) / n,
                     float(own[-1][-1:] not in b".!?:;\""), float(again), float(n < 5), min(chars / n, 30.0) / 10))
    facts.n_words, facts.word_chars, facts.n_repeat_words = len(words), sum(sizes), _repeated_words(words)
    return facts, np.array(rows, dtype=float).reshape(-1, len(FEATURES)), np.array(sizes, dtype=np.int64)


def _joined(documents: list[tuple[np.ndarray, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Documents with a label for each line, followed by pairs of a good and a bad one in turn as one document.

    Without the pairs, the field would never see a label change within a text.
    """
    half = TRAINING_LINES // 2
    whole = [(x[:TRAINING_LINES], np.full(min(len(x), TRAINING_LINES), y)) for x, y in documents]
    good, bad = ([x[:half] for x, y in documents if y == kind] for kind in (0, 1))
    pairs = []
    for i, (content, junk) in enumerate(zip(good, bad)):
        parts = [(content, 0), (junk, 1)][::1 if i % 2 else -1]
        pairs.append((np.concatenate([x for x, _ in parts]), np.concatenate([np.full(len(x), y) for x, y in parts])))
    return whole + pairs


def fit(documents: list[tuple[np.ndarray, int]]) -> LineModel:
    """Trains the field by gradient ascent on the likelihood of (line features, label of all lines) pairs."""
    documents = [(x, y) for x, y in documents if len(x)]
    if len({y for _, y in documents}) < 2:
        return LineModel.all_content()
    documents = _joined(documents)
    n, longest = len(documents), max(len(x) for x, _ in documents)
    x = np.zeros((n, longest, len(FEATURES)))
    real, label = np.zeros((n, longest), dtype=bool), np.zeros((n, longest), dtype=int)
    for i, (lines, labels) in enumerate(documents):
        x[i, :len(lines)], real[i, :len(lines)], label[i, :len(lines)] = lines, True, labels
    lines = real.sum(1)
    # Good, bad and joined documents weigh the same.
    kind = np.sign(label.sum(1)) + (label.sum(1) == lines)
    each = 1 / np.bincount(kind)[kind] / 3
    given = np.zeros((2, 2))
    np.add.at(given, (label[:, :-1], label[:, 1:]), (each / lines)[:, None] * real[:, 1:])
    model, speed = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2))), [0.0, 0.0]
    for _ in range(TRAINING_STEPS):
        score = np.stack([np.zeros((n, longest)), x @ model.weights], axis=2)
        forward, backward = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + model.moves, axis=1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(model.moves + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)
        is_boilerplate = np.exp(forward[..., 1] + backward[..., 1] - whole[:, None]) * real
        share = each / lines
        gradient = np.einsum("n,nt,ntf->f", share, label - is_boilerplate, x)
        pairs = (forward[:, :-1, :, None] + model.moves + (score + backward)[:, 1:, None, :] - whole[:, None, None, None])
        expected = np.einsum("n,ntab->ab", share, np.exp(pairs) * real[:, 1:, None, None])
        speed = [0.9 * speed[0] + gradient - 1e-3 * model.weights, 0.9 * speed[1] + given - expected - 1e-3 * model.moves]
        model = LineModel(model.weights + 0.3 * speed[0], model.moves + 0.3 * speed[1])
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineModel:
    """Fits a model on up to `max_docs` documents; `labels` has doc_id and quality (0 for bad).

    Documents are taken in an order that depends on nothing but their ids.
    Without documents of both kinds, the model takes every line for content.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    # The sample is bounded by max_docs, so it can go to all tasks and to the driver.
    sample = docs.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [read_text(t.as_py())[1][:TRAINING_LINES].ravel().tolist() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1).cast(pa.int32())],
                                             ["features", "quality"])

    rows = sample.mapInArrow(run, "features array<double>, quality int").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["quality"], r["features"]))
    return fit([(np.array(r["features"]).reshape(-1, len(FEATURES)), int(r["quality"] == 0)) for r in rows])


def apply_rules(docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts and verdict per document of (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under MIN_WORDS words, or over
    MAX_REPEATED_SHARE of them repeated), content_share (of the characters
    in words; null without words) and kept. Null texts have no words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts, shares = [], []
            for text in batch.column(1):
                found, features, sizes = read_text(text.as_py())
                facts.append([getattr(found, c) for c in counts])
                content = sizes[np.array(model.decode(features)) == 0].sum() if len(sizes) else 0
                shares.append(content / found.word_chars if found.word_chars else None)
            columns = np.array(facts, dtype=np.int64).reshape(-1, len(counts)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(shares, pa.float64())],
                ["doc_id", *counts, "content_share"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, content_share double")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_share") >= min_content_share)).select(
        "doc_id", *counts, "base_failed", "content_share", "kept")
