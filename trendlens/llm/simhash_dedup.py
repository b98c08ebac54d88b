"""Near-duplicate documents by SimHash, through a Gray-ordered hierarchical index.

A fingerprint has 64 bits; two documents are linked if theirs differ in at
most `max_bits`. The index is a tree whose nodes stand for bit patterns that
all fingerprints below them share.

The upper nodes are spread over the cluster. A node's free bits are cut into
max_bits + 1 blocks, and a child fixes the bits of one block: two
fingerprints within max_bits differ in no more than max_bits blocks, so they
meet in at least one child. A node over `NODE_SIZE` fingerprints is cut
again in the same way, so a pattern that very many documents share never
lands in one task, and no link is lost.

Below an upper node, fingerprints are sorted by Gray rank, which puts those
with common patterns side by side. Runs of `FAN_OUT` neighbours form a
parent that keeps the bits all of them agree on. The search walks down pairs
of nodes; bits that both nodes fix and that differ add up on the way, and a
pair of groups is dropped once they exceed max_bits.

Equal fingerprints are one entry of the index, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import store_from_texts
from trendlens.llm.components import connected_components
from trendlens.sources.storage import store_table

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
NODE_SIZE = 4096
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 15
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, n: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text over its word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased; words are split at ASCII white space. A text of
    fewer than n words is one shingle, one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count, total = max(1, len(words) - n + 1), np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = words[start:min(start + HASHES_AT_ONCE, count) + n - 1]
        shingles = zip(*(part[i:] for i in range(n))) if len(part) >= n else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) per row; the bigint holds the unsigned bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), n) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _child_masks(mask: int, max_bits: int) -> list[int]:
    """`mask` with the bits of one more block fixed, for each of max_bits + 1 blocks of its free bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in block) for block in np.array_split(free, max_bits + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _upper_nodes(codes: DataFrame, max_bits: int) -> Iterator[DataFrame]:
    """The index nodes of at most NODE_SIZE fingerprints, level by level: (mask, pattern, code)."""
    spark = codes.sparkSession
    masks, rows = [0], codes.select(F.lit(0).cast("bigint").alias("mask"), F.col("fingerprint").alias("code"))
    while True:
        # A level has at most (max_bits + 1) times the masks of the one above,
        # and levels end once 2 ** (free bits) <= NODE_SIZE.
        children = [(_signed(m), [_signed(c) for c in _child_masks(m, max_bits)]) for m in masks]
        if len(masks) == 1:
            below = rows.withColumn("child", F.array(*map(F.lit, children[0][1])))
        else:
            table = spark.createDataFrame(children, "mask bigint, child array<bigint>")
            below = rows.join(F.broadcast(table), "mask")
        nodes = below.select(F.explode("child").alias("mask"), "code").select(
            "mask", F.col("mask").bitwiseAND(F.col("code")).alias("pattern"), "code")
        large = store_table(
            nodes.groupBy("mask", "pattern").count().where(F.col("count") > NODE_SIZE).drop("count"), "simhash-nodes")
        if large.isEmpty():
            yield nodes
            return
        yield nodes.join(large, ["mask", "pattern"], "left_anti")
        rows = store_table(nodes.join(large, ["mask", "pattern"], "left_semi").select("mask", "code"), "simhash-level")
        masks = sorted({c for m in masks for c in _child_masks(m, max_bits)})


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i]; label names each entry's group by its first entry."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def linked_groups(group: np.ndarray, codes: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links between codes of one group that differ in at most max_bits, enough to join all that are linked.

    `codes` (uint64) are distinct within a group. Returns the two ends of
    each link; a code gets at most one link to an earlier one.
    """
    order = np.lexsort((_gray_rank(codes), group))
    group, codes = group[order], codes[order]
    # Per level: the bits set in all codes of a node, those set in any, and its group.
    levels, every, some, owner, spans = [], codes, codes, group, []
    while True:
        levels.append((every, some))
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.empty(0, np.int64)
        if len(starts) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        spans.append((first, np.diff(np.r_[first, len(owner)])))
        every, some, owner = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first), owner[first]
    label = np.arange(len(codes))
    roots = np.arange(len(owner))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        every, some = levels[level]
        fixed = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = np.bitwise_count((every[a] ^ every[b]) & fixed) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            _merge(label, a, b)
        elif len(a):
            first, size = spans[level - 1]
            i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
            x, y = first[a][:, None] + i, first[b][:, None] + j
            real = (i < size[a][:, None]) & (j < size[b][:, None]) & (x <= y)
            todo.append((level - 1, x[real], y[real]))
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    # Nodes hold NODE_SIZE codes at most, so the collected lists are bounded.
    lists = (nodes.groupBy("mask", "pattern").agg(F.collect_list("code").alias("codes"))
             .where(F.size("codes") > 1).select("codes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0)
            group = np.repeat(np.arange(len(codes)), np.diff(codes.offsets.to_numpy()))
            a, b = linked_groups(group, codes.flatten().to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return lists.mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    fingerprint is a string of 16 hexadecimal digits; component_id is the
    smallest doc_id that links lead to, the row's own included. Null and
    empty texts have fingerprint zero and are linked like any other. Rows
    without an id count as links but never name a component; component_id is
    null where no linked row has an id. Repeated rows are returned as often
    as they come.
    """
    prints = store_from_texts(fingerprints(docs, id_col, text_col, n), "simhash-prints")
    codes = store_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-codes")
    links = None
    for nodes in _upper_nodes(codes, max_bits):
        found = _links(nodes, max_bits)
        links = found if links is None else links.unionByName(found)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    codes = codes.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = codes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = codes.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
