"""The tree of shared beginnings of conversations.

Every distinct beginning of a conversation is a node, from the empty root on. Digests of
whole blocks of turns group the conversations first. Where all conversations that reach a block go
through it together, its inner nodes follow from a single one of them; only in
blocks where they part or end are single turns compared. Beginnings that
one conversation has for itself need no comparison.

A node belongs to its smallest member. Seen from one conversation, the nodes down to
some depth belong to smaller ones, and all deeper ones to itself. So whatever has to be summed over the
nodes below a node is a sum over its members, of one number each, and nothing is walked level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import stored

#: Turns that are compared as one.
BLOCK = 4
#: The ids of a node's last members are joined in runs of so many possible ids.
ID_BITS = 12

_NODE = "struct<depth: long, a: long, b: long>"
_ROOT = "struct(0L AS depth, 0L AS a, 0L AS b)"


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def numbered_turns(turns: DataFrame, block: int) -> DataFrame:
    """Every turn with the node it leads to, the node where its block starts, and the bytes before and up to it.

    A conversation is read in order by one task and never held in memory as a whole.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("_a"), F.xxhash64(text, F.lit(block), role).alias("_b"),
        F.octet_length(text).cast("long").alias("_bytes"))
    inside = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "_a", "_b")
    placed = narrow.withColumn("depth", F.row_number().over(inside).cast("long"))
    placed = placed.select("conv_id", "depth", "_bytes", F.xxhash64("depth", "_a", "_b").alias("_a"), F.xxhash64("_b", "depth", "_a").alias("_b"),
                           F.floor((F.col("depth") - 1) / block).alias("_block"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    in_block = Window.partitionBy("conv_id", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    return placed.select(
        "conv_id", "depth", F.count(F.lit(1)).over(whole).alias("n_turns"),
        (F.sum("_bytes").over(so_far)).alias("up_to"), (F.sum("_bytes").over(so_far) - F.col("_bytes")).alias("before"),
        *[F.bit_xor(c).over(so_far).alias(c) for c in ("_a", "_b")],
        *[F.bit_xor(c).over(so_far).bitwiseXOR(F.bit_xor(c).over(in_block)).alias(f"{c}0") for c in ("_a", "_b")], "_block",
    ).select("conv_id", "depth", "n_turns", "up_to", "before", _node(F.col("depth"), F.col("_a"), F.col("_b")).alias("node"),
             _node(F.col("_block") * block, F.col("_a0"), F.col("_b0")).alias("start"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, SHA-256 of its comma-joined ids) from sorted runs of ids."""
    last, digest, nodes, found = None, hashlib.sha256(), [], []
    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if node != last:
                if last is not None:
                    nodes.append(last)
                    found.append(digest.hexdigest())
                last, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field(0).type), pa.array(found, pa.string())], ["node", "ends_sha256"])
            nodes, found = [], []
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last], pa.struct([(x, pa.int64()) for x in ("depth", "a", "b")])), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids, in numeric order, of the conversations that end at each node."""
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")))
    runs = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("run")).agg(ids.alias("ids"))
    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
                .mapInArrow(_digests, f"node {_NODE}, ends_sha256 string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The tree of the conversations' beginnings, one row per node.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of turn, null first; those with the same turn in an
    order that depends only on what they say, so repeated rows are repeated turns. Null roles and texts count as empty, and
    rows without conv_id are left out. ``conversations`` may name more conv_ids, of conversations without turns.
    Other columns are ignored; without conversations the result is empty.

    A node has conv_id, its smallest member, and depth, its number of turns, which are its key; parent_conv_id;
    n_convs, the conversations that start with it; n_children and n_leaves, the nodes right below it and those
    at the ends below it; saved_tokens, the bytes that need not be stored again below it since conversations share
    them, its own last text included; and ends_sha256 of the ids of the conversations that end there.
    """
    rows = stored(numbered_turns(turns, block), "turns")
    last = rows.where("depth = n_turns").select("conv_id", "n_turns")
    convs = last
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        convs = last.union(silent.select("conv_id", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", zero.alias("depth"), "n_turns", zero.alias("up_to"), zero.alias("before"), F.expr(_ROOT).alias("node"))

    # Blocks: which beginnings of whole blocks are shared, and through which blocks all go together.
    whole_blocks = rows.where(F.col("depth") % block == 0)
    groups = stored(whole_blocks.select("node", "start", "conv_id").union(roots.select("node", F.lit(None).cast(_NODE), "conv_id"))
                    .groupBy("node", "start").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("leader"))
                    .where("members > 1"), "shared-blocks")
    through = groups.select(F.col("start").alias("node"), "members", F.col("node").alias("through"))
    parents = groups.drop("start").join(through, ["node", "members"], "left").withColumnRenamed("node", "start")
    placed = stored(rows.join(parents, "start", "left"), "placed-turns")

    # Turns: nodes where conversations part or end, and the ends of blocks that all go through.
    compared = placed.where("members is not null and (through is null or node = through)").select(*roots.columns).union(roots)
    nodes = stored(compared.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("owner"), F.max("n_turns").alias("longest"),
        F.min("before").alias("before")), "compared-nodes")
    shared = nodes.where("n_convs > 1")
    members = stored(compared.join(shared.drop("before"), "node"), "members")

    # For each conversation: how deep it follows smaller ones, and whether it owns the end of a branch.
    follows = F.col("owner") != F.col("conv_id")
    goes_on = ~follows & (F.col("depth") == F.col("n_turns")) & (F.col("longest") > F.col("n_turns"))
    forks = members.groupBy("conv_id").agg(F.max(F.when(follows, F.struct("depth", "up_to", "owner"))).alias("fork"),
                                           F.max(goes_on).alias("goes_on"))
    fork_depth = F.coalesce("fork.depth", F.lit(-1))
    known = stored(convs.join(forks, "conv_id", "left").select(
        "conv_id", fork_depth.alias("fork_depth"), F.coalesce("fork.up_to", zero).alias("followed"), F.col("fork.owner").alias("fork_owner"),
        ((fork_depth < F.col("n_turns")) & ~F.coalesce("goes_on", F.lit(False))).cast("long").alias("leaf")), "forks")

    sums = stored(members.join(known, "conv_id").groupBy("node").agg(
        F.sum("followed").alias("followed_by_all"), F.sum("leaf").alias("n_leaves"),
        F.count_if((F.col("fork_depth") <= F.col("depth")) & (F.col("n_turns") > F.col("depth"))).alias("n_children"))
        .join(shared, "node"), "shared-nodes")
    measures = ["n_convs", "n_children", "n_leaves", "followed_by_all", "before"]
    at_turns = sums.select("node", F.col("owner").alias("conv_id"), F.col("node.depth").alias("depth"), *measures)
    inner = placed.where("node != through and conv_id = leader").select("node", "through", "conv_id", "depth", "before").join(
        sums.select(F.col("node").alias("through"), "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "followed_by_all"), "through")
    ends = end_digests(members.where("depth = n_turns").select("node", "conv_id"))
    together = at_turns.unionByName(inner.select(*at_turns.columns)).join(ends, "node", "left").drop("node")

    single = placed.where("members is null").select("conv_id", "depth", "n_turns").union(
        nodes.where("n_convs = 1").select("owner", "node.depth", "longest"))
    one = F.lit(1).cast("long")
    alone = single.select(
        "conv_id", "depth", one.alias("n_convs"), (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"), one.alias("n_leaves"),
        zero.alias("followed_by_all"), zero.alias("before"),
        F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"))

    saved = F.when(F.col("n_convs") > 1, F.col("followed_by_all") - F.col("followed") - (F.col("n_convs") - 1) * F.col("before")).otherwise(0)
    parent = F.when(F.col("depth") == 0, None).when(F.col("fork_depth") == F.col("depth") - 1, F.col("fork_owner")).otherwise(F.col("conv_id"))
    return together.unionByName(alone).join(known, "conv_id").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
