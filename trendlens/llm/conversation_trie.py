"""A trie of conversations: which of them begin with the same turns.

A node is a distinct sequence of first turns; conversations that begin with
it are its members. Counting members turn by turn would shuffle every turn.
Here conversations are first grouped by whole blocks of BLOCK turns. Where
all members of a node go on with the same block, or it has one member, the
nodes inside the block have the members of the block's end. Only blocks in
which members part ways are grouped turn by turn.

A node is named by its depth and its smallest member. The smallest member at
some depth is the smallest from there on, so the nodes that a conversation
names are a chain. The sums over a subtree then need no walk through it: they
are sums over the members, of what each member's chain holds, less what the
node's own chain holds above the node.

Digests are two 64-bit hashes: the exclusive or of a conversation's turns,
each hashed with its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.skew import join_groups
from trendlens.sources.storage import store_table

BLOCK = 4
IDS_PER_CHUNK = 4096
HASHES_AT_ONCE = 10_000
_KEY = ["depth", "x", "y"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, its block, and the digests of the turns up to it (x, y) and above it."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
            .withColumn("depth", F.row_number().over(by_turn).cast("bigint"))
            .withColumns({f"own_{k}": F.xxhash64(F.lit(k), "depth", "role", "text") for k in ("x", "y")}))
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({k: F.bit_xor(f"own_{k}").over(so_far) for k in ("x", "y")})
    return rows.select(
        "conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK).alias("block"), "x", "y",
        *(F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in ("x", "y")),
        F.length("text").cast("bigint").alias("chars"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"))


def _groups(members: DataFrame) -> DataFrame:
    return members.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("least"), F.max("n_turns").alias("longest"))


def _grouped(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, groups): which conversations belong to which node, where that had to be counted.

    A group is named by `least`. It stands for the nodes from the depth
    `since` to its own; these have the same members.
    """
    end = F.max_by(F.struct(*_KEY), "depth")
    blocks = store_table(turns.groupBy("conv_id", "block").agg(end.alias("end"), F.first("n_turns").alias("n_turns"))
                         .select("conv_id", "block", "n_turns", "end.*"), "conversation-blocks")
    n_blocks, n_convs = blocks.agg(F.count(F.lit(1)), F.count_if(F.col("block") == 0)).first()
    ends = store_table(_groups(blocks), "block-groups")
    above = F.lag("n_convs", 1, n_convs).over(Window.partitionBy("conv_id").orderBy("block"))
    blocks = store_table(join_groups(blocks, ends, _KEY, "n_convs", n_blocks)
                         .withColumn("parting", above != F.col("n_convs")), "block-members")
    inside = store_table(turns.join(blocks.where("parting").select("conv_id", "block"), ["conv_id", "block"])
                         .select("conv_id", "n_turns", *_KEY), "parting-turns")
    whole = blocks.where("not parting")
    columns = ["least", *_KEY, "n_convs", "longest"]
    groups = whole.where("conv_id = least").select(*columns, (F.col("block") * BLOCK + 1).alias("since")).unionByName(
        _groups(inside).select(*columns, F.col("depth").alias("since")))
    return whole.select("conv_id", *_KEY).unionByName(inside.select("conv_id", *_KEY)), groups


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's chunks of text, joined by commas; a key's chunks come in order, one after another."""
    schema = pa.schema([*((k, pa.int64()) for k in _KEY), ("ends_sha256", pa.string())])
    chunks = (row for batch in batches for row in batch.to_pylist())
    done = []
    for key, rows in groupby(chunks, itemgetter(*_KEY)):
        digest = hashlib.sha256(next(rows)["ids"].encode())
        for row in rows:
            digest.update(b"," + row["ids"].encode())
        done.append(dict(zip(_KEY, key), ends_sha256=digest.hexdigest()))
        if len(done) == HASHES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """The hash of the ascending conv_ids of each key; very long lists pass through in chunks."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(ids.alias("ids"))
    return (chunks.repartition(*map(F.col, _KEY)).sortWithinPartitions(*_KEY, "chunk")
            .mapInArrow(_hash_lists, "depth bigint, x bigint, y bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of (conv_id, turn, role, text).

    conv_id and depth name the node: it is the first `depth` turns of
    conversation conv_id, its smallest member. parent_conv_id names its
    parent, at the depth above. n_convs counts members, n_children children,
    n_leaves childless nodes in the subtree, the node itself included.
    saved_chars adds up, over the subtree, the characters of each node's last
    text times its members less one: what storing shared turns once saves.
    ends_sha256 is the hash of the members that end at the node.

    Turns are ordered by `turn`, null first, then role and text; a null role
    or text counts as empty. `conv_ids` names conversations that may have no
    turns. Rows without a conv_id are left out, and no conversations give no
    nodes. One conversation's turns are put in order by one task, which sorts
    them on disk if need be.
    """
    turns = store_table(_prefixes(turns), "prefixes")
    ids = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").unionByName(
        conv_ids.select("conv_id").where("conv_id is not null"))
    ids = store_table(ids.distinct(), "conversations")
    n_convs, least = ids.agg(F.count(F.lit(1)), F.min("conv_id")).first()
    members, groups = _grouped(turns)
    place = groups.withColumn("at", F.explode(F.sequence("since", "depth"))).select(
        F.col("least").alias("conv_id"), F.col("at").alias("depth"), "n_convs", "longest",
        F.struct(*_KEY).alias("group"))
    chain = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = store_table(
        turns.select("conv_id", *_KEY, "above_x", "above_y", "chars").join(place, ["conv_id", "depth"])
        .withColumn("saved", saved).withColumn("saved_above", F.sum("saved").over(chain) - F.col("saved"))
        .withColumn("starts", F.row_number().over(chain) == 1), "trie-nodes")

    # What each conversation's chain holds, added up over the members of every group.
    chains = store_table(nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("longest") == F.col("depth")).alias("leaves")), "trie-chains")
    sums = members.join(chains, "conv_id").groupBy(F.struct(*_KEY).alias("group")).agg(
        F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")]
    children = nodes.groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    parents = store_table(nodes.join(children, _KEY).select(*_KEY, F.col("conv_id").alias("parent_conv_id"), "n_children"),
                          "trie-parents")
    starts = nodes.where("starts and depth > 1").select("conv_id", F.col("depth").alias("start"), *above)
    n_starts = nodes.agg(F.count_if("starts")).first()[0]
    joined = join_groups(store_table(starts, "chain-starts"), parents, _KEY, "n_children", n_starts).select(
        "conv_id", F.col("start").alias("depth"), "parent_conv_id")
    last = turns.where("depth = n_turns").select("conv_id", *_KEY)
    hashes = _end_hashes(last)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    own_parent = F.when(~F.col("starts"), F.col("conv_id")).when(F.col("depth") == 1, F.lit(least).cast("bigint"))
    inner = (nodes.join(sums, "group").join(parents.drop("parent_conv_id"), _KEY, "left").join(hashes, _KEY, "left")
             .join(joined, ["conv_id", "depth"], "left").select(
                 "conv_id", "depth", F.coalesce(own_parent, "parent_conv_id").alias("parent_conv_id"), "n_convs",
                 F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves",
                 (F.col("all_saved") - F.col("saved_above")).alias("saved_chars"),
                 F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
    if not n_convs:
        return inner
    turnless = ids.join(last, "conv_id", "left_anti").select("conv_id", *(F.lit(0).cast("bigint").alias(k) for k in _KEY))
    top = _end_hashes(turnless).agg(F.first("ends_sha256")).first()[0]
    n_children = nodes.where("depth = 1").count()
    root = chains.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_chars")).select(
        F.lit(least).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), F.lit(n_convs).cast("bigint").alias("n_convs"),
        F.lit(n_children).cast("bigint").alias("n_children"), "n_leaves", "saved_chars",
        F.coalesce(F.lit(top), nothing).alias("ends_sha256"))
    return inner.unionByName(root)
