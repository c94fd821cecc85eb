"""The trie of all conversations by their first turns, to see what a prefix cache would save.

Conversations are cut into blocks of a fixed number of turns and grouped by
successive block digests.  Only where different blocks follow the same
beginning are blocks taken apart to find the turn at which they diverge.

Two facts spare walks up and down the trie.  Each node belongs to its smallest
member, and a conversation owns all its nodes below the first one it owns.  So
sums over a subtree are sums over its members of what each one owns or repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.operators.lookup import join_lookup
from spark_ledger.sources.scratch import Scratch

#: Turns in a block; the root counts as the first turn of each conversation.
BLOCK_TURNS = 4
#: Ids of conversations that end at one node are written out in pieces of this range of ids.
ID_RANGE = 1 << 16


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each block of a conversation.

    ``turns`` in it has for each depth the digest of all turns up to it, that of
    its parent, and the bytes of all texts before it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.lit(1).alias("below"), F.col("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    ids = digests.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    root = [F.lit(0).alias("below"), F.lit(None).cast(digests.schema["turn"].dataType).alias("turn"),
            *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "size")]]
    one = Window.partitionBy("conv_id")
    ordered = one.orderBy("below", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = digests.unionByName(ids.distinct().select("conv_id", *root)).select(
        "conv_id", "below", "turn", "a", "b", "size", (F.row_number().over(ordered) - 1).cast("long").alias("depth"))
    own = placed.withColumns({"own_a": F.xxhash64("depth", "a"), "own_b": F.xxhash64("b", "depth")})
    summed = own.select(
        "conv_id", "depth", "size", "own_a", "own_b", F.bit_xor("own_a").over(so_far).alias("a"),
        F.bit_xor("own_b").over(so_far).alias("b"), F.sum("size").over(so_far).alias("bytes"), F.max("depth").over(one).alias("last"),
        F.sum("size").over(one).alias("total"))
    key = F.struct("a", "b")
    parent = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    turn = F.struct("depth", key.alias("key"), parent.alias("parent"), (F.col("bytes") - F.col("size")).alias("before"))
    gathered = summed.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.max("last").alias("last"), F.max("total").alias("total"))
    final = F.element_at("turns", -1)
    return gathered.select("*", F.col("turns")[0]["parent"].alias("start"), final["key"].alias("key"), final["depth"].alias("end"))


def _group(blocks: DataFrame, *values: Column) -> DataFrame:
    """Conversations grouped by their turns up to the end of a block."""
    return blocks.groupBy("block", "start", "key", "end").agg(F.any_value("turns").alias("turns"), *values)


def _owners(groups: DataFrame) -> DataFrame:
    """For each conversation that owns a node: the depth of its first one, the
    bytes of all texts before that, and 1 where its last node is childless."""
    opening = F.col("turns")[0]
    whole = groups.where(~F.col("diverges")).select(
        "conv_id", opening["depth"].alias("depth"), opening["before"].alias("before"), (F.col("last") == F.col("end")).alias("leaf"))
    apart = groups.where("diverges").select("conv_id", "last", F.explode("turns").alias("turn")).groupBy("turn.depth", "turn.key").agg(
        F.min("conv_id").alias("conv_id"), F.max("last").alias("last"), F.min("turn.before").alias("before"))
    return whole.unionByName(apart.select("conv_id", "depth", "before", (F.col("last") == F.col("depth")).alias("leaf"))).groupBy(
        "conv_id").agg(F.min("depth").alias("first"), F.min("before").alias("repeated"), F.max(F.col("leaf").cast("long")).alias("leaf"))


def _nodes(groups: DataFrame) -> DataFrame:
    """All nodes, from groups that carry sums over their members.

    A member repeats the texts before its first own node.  In a group only the
    smallest member can have its first own node before the group's last one.
    """
    turn = F.col("turn")
    least = F.greatest(F.col("least_repeated") - turn["before"], F.lit(0))
    nodes = groups.select("diverges", "conv_id", "first", "n_convs", "n_leaves", F.explode("turns").alias("turn"), "end",
                          "repeated", "least_repeated", "branches").select(
        "diverges", turn["depth"].alias("depth"), turn["key"].alias("key"), turn["parent"].alias("parent"), "conv_id", "first", "n_convs",
        F.when(turn["depth"] == F.col("end"), F.col("branches")).otherwise((F.col("first") <= turn["depth"] + 1).cast("long")).alias("n_children"),
        "n_leaves", (F.col("repeated") - F.col("least_repeated") - (F.col("n_convs") - 1) * turn["before"] + least).alias("saved_tokens"))
    apart = nodes.where("diverges").groupBy("depth", "key").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    return nodes.where(~F.col("diverges")).drop("diverges").unionByName(apart)


def _ends(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas.

    Ids are sorted and written in pieces by many tasks; the digest then reads
    the pieces of a node one after the other, whatever their number.
    """
    pieces = blocks.where(F.col("end") == F.col("last")).groupBy(
        F.col("end").alias("depth"), "key.a", "key.b", F.floor(F.col("conv_id") / ID_RANGE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *following, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
                if following == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = following, hashlib.sha256()
                sha.update(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, sha.hexdigest())])

    place = ["depth", "a", "b"]
    digests = pieces.repartition(*place).sortWithinPartitions(*place, "piece").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
    return digests.select("depth", F.struct("a", "b").alias("key"), "ends_sha256")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["depth", "a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` ``(conv_id, turn, role, text)``.

    A node is a distinct sequence of first turns, told apart by role and text;
    the root has none.  Its members are the conversations that start with it.
    Returns per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, that of its parent; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, childless nodes below or at it;
    ``saved_tokens``, the UTF-8 bytes of texts below or at it that need no
    second pass when equal beginnings are read once; and ``ends_sha256``, the
    digest of the members that end there.

    Turns are ordered by ``turn``, null first, and ties by a digest of their
    content.  Null roles and texts count as empty, repeated rows as turns of
    their own; turns without ``conv_id`` are left out and other columns
    ignored.  Members without turns are those named only in ``conversations``.
    No conversations, no nodes.  Sequences are compared by 128-bit digests.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    blocks = scratch.save(_blocks(turns, conversations))
    groups = scratch.save(_group(blocks, F.min("conv_id").alias("conv_id"), F.max("last").alias("last")))
    followers = scratch.save(groups.groupBy("block", "start").agg(F.count("*").alias("n")).select(
        "block", "start", "n", (F.col("n") > 1).alias("diverges")))
    mark = lambda df: join_lookup(df, followers, ["block", "start"], "n")
    owners = _owners(mark(groups))
    members = blocks.join(owners, "conv_id", "left").withColumns({
        "first": F.coalesce("first", F.col("last") + 1), "repeated": F.coalesce("repeated", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    branches = (F.col("first") <= F.col("end") + 1) & (F.col("end") < F.col("last"))
    nodes = scratch.save(_nodes(mark(_group(
        members, F.min("conv_id").alias("conv_id"), F.min("first").alias("first"), F.count("*").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"), F.sum(branches.cast("long")).alias("branches"),
        F.sum("repeated").alias("repeated"), F.min("repeated").alias("least_repeated")))))
    scratch.drop(groups, followers)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), "n_children", F.col("conv_id").alias("above"))
    # Only the first node that a conversation owns has a parent of another conversation.
    attached = nodes.withColumn("parent", F.when(F.col("first") == F.col("depth"), F.col("parent")))
    named = join_lookup(attached, parents, ["depth", "parent"], "n_children").join(_ends(blocks), ["depth", "key"], "left")
    return named.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
