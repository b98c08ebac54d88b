"""Packing tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths goes to the driver: at most one number
per length up to the capacity. A configuration is a way to fill a sequence,
so many pieces of each length. Choosing how often to use each configuration
is a linear program, solved by multiplicative weights: lengths that lag
behind weigh more, a knapsack dynamic program finds the configurations worth
most at the current weights, and these gain sequences. The fractional
solution is rounded down and the rest solved again, until rounding leaves
most of it; that remainder is packed best fit, largest first.

The finished plan says which ranks of each length go where. Each task numbers
its own pieces within their length as it writes them, and counts per task say
how many came before, so no length, however common, is numbered in one task
and the token ids need no sorting.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from trendlens.llm.batches import store_from_texts
from trendlens.sources.storage import store_table

CAPACITY = 1024
ROUNDS = 60
RATE = 0.5
STEP = 0.5
SETTLED = 0.001
FULL = 0.995
LEAST_GAIN = 0.2
# How byte-level vocabularies of this kind split a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_encoder(parts: dict) -> Encoding | None:
    """The tokenizer as byte ranks, which encode texts several times faster.

    None unless its ids follow the order of its merges, as ranks must.
    """
    vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(pairs)):
        return None
    # Byte-level vocabularies write bytes that are not printable as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return Encoding("from-tokenizer-file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


class TokenIds:
    """Ids of whole texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            parts = json.load(f)
        split = parts.get("pre_tokenizer") or {}
        by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                   and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.by_bytes = _byte_encoder(parts) if by_word else None

    def text(self, text: str) -> bytes:
        if not text:
            return b""
        if self.by_bytes:
            try:
                return self.by_bytes.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                pass  # its word pattern gives up on very long runs of white space
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_loaded: dict[str, TokenIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) per piece of each document.

    A document is its text's token ids followed by `end_id`; a null text
    counts as empty. One of more than `capacity` ids is cut into pieces of
    that length, the first of which may be shorter. start is the number of
    the document's ids before the piece; ids holds little-endian unsigned
    32-bit numbers. `tokenizer_file` must exist on every worker.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded.get(tokenizer_file) or _loaded.setdefault(tokenizer_file, TokenIds(tokenizer_file))
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                whole = encode.text(text.as_py()) + end
                size = len(whole) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(whole[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _best_values(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the most weight that fits each capacity, and a length to put in first.

    weights[l] is the weight of length l; weights[0] is unused.
    """
    best, first = np.zeros(len(weights)), np.zeros(len(weights), dtype=np.int64)
    for c in range(1, len(weights)):
        values = weights[c:0:-1] + best[:c]
        k = int(values.argmax())  # of equal values that of the longest piece, which leaves short ones to fill gaps
        if values[k] > 0:
            best[c], first[c] = values[k], c - k
    return best, first


def _configurations(demand: np.ndarray) -> dict[tuple, float]:
    """How often to use each configuration, as the linear program has it: {((length, copies), ...): times}."""
    capacity = len(demand) - 1
    base = np.arange(capacity + 1) / capacity
    times: dict[tuple, float] = defaultdict(float)
    missing = demand.astype(float)
    for _ in range(ROUNDS):
        share = np.divide(missing, demand, out=np.zeros(capacity + 1), where=demand > 0)
        open_lengths = np.flatnonzero(share > SETTLED)
        if not len(open_lengths):
            break
        weights = np.where(share > SETTLED, base * np.exp(RATE * share), 0)
        best, first = _best_values(weights)
        for length in open_lengths[::-1]:
            copies, room = defaultdict(int), capacity - int(length)
            copies[int(length)] = 1
            while first[room]:
                copies[int(first[room])] += 1
                room -= int(first[room])
            step = STEP * min(missing[k] / n for k, n in copies.items())
            times[tuple(sorted(copies.items()))] += step
            for k, n in copies.items():
                missing[k] -= step * n
    return times


def _best_fit(left: np.ndarray) -> dict[tuple, int]:
    """Best fit, largest first, over counts per length: {((length, copies), ...): sequences}.

    Sequences with the same contents are handled together, so the work
    depends on the number of lengths, not of pieces.
    """
    capacity = len(left) - 1
    open_by_room: dict[int, list] = defaultdict(list)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            room = next((r for r in range(length, capacity) if open_by_room[r]), capacity)
            contents, same = open_by_room[room].pop() if room < capacity else ((), n)
            copies = min(room // length, n)
            used = min(same, n // copies)
            if same > used and room < capacity:
                open_by_room[room].append((contents, same - used))
            open_by_room[room - copies * length].append(((*contents, (length, copies)), used))
            n -= used * copies
    total: dict[tuple, int] = defaultdict(int)
    for same_room in open_by_room.values():
        for contents, n in same_room:
            total[contents] += n
    return total


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are of each.

    A row says that pieces first_rank to first_rank + copies * sequences - 1
    of `length` fill `copies` places each, from `offset` on, in the
    sequences first_sequence to first_sequence + sequences - 1.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    chosen: dict[tuple, int] = defaultdict(int)
    while left[:capacity].any():
        part = np.append(left[:capacity], 0)
        for contents, times in sorted(_configurations(part).items(), key=lambda x: (-x[1], x[0])):
            n = min(int(times), *(int(left[k]) // c for k, c in contents))
            if n > 0 and sum(k * c for k, c in contents) >= FULL * capacity:
                chosen[contents] += n
                for k, c in contents:
                    left[k] -= n * c
        if left[:capacity].sum() > (1 - LEAST_GAIN) * part.sum():
            break
    for contents, n in _best_fit(left).items():
        chosen[contents] += n
    rows, sequence, rank = [], 0, defaultdict(int)
    for contents, n in chosen.items():
        offset = 0
        for length, copies in contents:
            rows.append((length, rank[length], n, copies, sequence, offset))
            rank[length] += n * copies
            offset += length * copies
        sequence += n
    plan = pd.DataFrame(rows, columns=["length", "first_rank", "sequences", "copies", "first_sequence", "offset"])
    return plan.astype("int64").sort_values(["length", "first_rank"], ignore_index=True)


def _rank_in_task(capacity: int):
    """How many pieces of the same length came before each piece in its task."""

    @F.pandas_udf("bigint")
    def rank(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for length in batches:
            yield length.groupby(length).cumcount() + seen[length.to_numpy()]
            seen += np.bincount(length, minlength=capacity + 1)

    return rank.asNondeterministic()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset (both bigint) to pieces of 1 to `capacity` tokens, given by `length`.

    The pieces of a sequence follow each other without gaps from offset 0.
    All other columns are kept, but for the names _task, _place and _before;
    columns named sequence_id and offset are replaced. An empty table stays
    empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spark = pieces.sparkSession
    numbered = pieces.withColumn("_task", F.spark_partition_id()).withColumn("_place", _rank_in_task(capacity)("length"))
    stored = store_from_texts(numbered, "packing-pieces")
    counts = store_table(stored.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n")), "packing-counts")
    by_length = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # `capacity` rows at most
    plan = plan_sequences({r["length"]: r["n"] for r in by_length}, capacity)
    # The number of rows depends on the capacity and ROUNDS, not on the input.
    shared = spark.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        span = int((plan["first_rank"] + plan["sequences"] * plan["copies"]).max()) + 1
        if span < 2**62 // (capacity + 1):
            keys = (plan["length"] * span + plan["first_rank"]).to_numpy()
            at = np.searchsorted(keys, (length * span + rank).to_numpy(), side="right") - 1
        else:
            raise OverflowError("too many pieces to number")
        row = plan.iloc[at].reset_index(drop=True)
        nth = rank.reset_index(drop=True) - row["first_rank"]
        return pd.DataFrame({"sequence_id": row["first_sequence"] + nth % row["sequences"],
                             "offset": row["offset"] + nth // row["sequences"] * row["length"]})

    earlier = Window.partitionBy("length").orderBy("_task")
    before = counts.select("_task", "length", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    placed = stored.join(before, ["_task", "length"]).withColumn("_place", place("length", F.col("_before") + F.col("_place")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
