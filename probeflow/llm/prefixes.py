"""The prefix trie of conversations, by hashing blocks of turns.

Conversations that begin with the same turns share those turns' nodes: what a
model server can keep computed, and what a corpus repeats. The trie is never
walked from the root:

1. *Digests.* Each turn's hash is salted with its place, and the exclusive or of
   the hashes up to a turn names the node that it ends at.
2. *Blocks.* Conversations are grouped by whole blocks of :data:`BLOCK` turns.
   Where all conversations that reach a block go on alike, one row stands for
   all of its nodes. Only where siblings diverge is the block opened, and its
   turns are grouped one by one, a row for each different block.
3. *Chains.* A node belongs to its smallest conversation, so every conversation
   owns at most one unbroken run of nodes, hung below a node of a smaller
   one. Sums over subtrees are sums along such runs, plus those of the runs hung
   below them, which are added up by doubling the distance in each round.

No step gathers a node's conversations; the list of those that end at a node is
hashed as a stream of bounded rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.llm.running import ROWS_PER_PART, running_totals
from probeflow.sources.shared import stage_table

BLOCK = 4  # turns
LISTED = 10  # bits: a row lists at most 2**LISTED conversations

_ROOT = "struct(0L as a, 0L as b)"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``depth``: 1 for a conversation's first, by ``turn`` with null first.

    Returns ``conv_id``, ``depth``, ``role`` and ``text``; a null role or text is
    empty. Turns of one number are ordered by role, then text. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    )
    part = F.coalesce(F.floor(F.col("turn") / ROWS_PER_PART), F.lit(-(1 << 62)))
    ordered = running_totals(rows, ["conv_id"], part, ["turn", "role", "text"], {"earlier": F.lit(1)})
    return ordered.select("conv_id", (F.col("earlier") + 1).alias("depth"), "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: for every turn its depth, its parent's and its own node, and its length."""
    hashes = {"a": F.xxhash64("depth", "role", "text"), "b": F.xxhash64(F.lit("node"), "text", "role", "depth")}
    hashed = turns.select("conv_id", "depth", F.length("text").alias("chars"), *[value.alias(f"_{name}") for name, value in hashes.items()])
    part = F.floor((F.col("depth") - 1) / ROWS_PER_PART)
    above = running_totals(hashed, ["conv_id"], part, ["depth"], {name: F.col(f"_{name}") for name in hashes}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    node = F.struct(*[F.col(name).bitwiseXOR(F.col(f"_{name}")).alias(name) for name in hashes])
    step = F.struct("depth", F.struct("a", "b").alias("parent"), node.alias("node"), "chars")
    block = F.floor((F.col("depth") - 1) / BLOCK)
    return above.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(step)).alias("path")).select("conv_id", "path")


def _nodes(paths: DataFrame) -> DataFrame:
    """All nodes but the root: ``node``, ``parent``, ``depth``, ``chars``, ``n_convs`` and smallest ``conv_id``."""
    siblings = stage_table(
        paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumn("top", F.col("path")[0]["parent"]), "prefixes"
    )
    forks = stage_table(siblings.groupBy("top").agg(F.count("*").alias("ways")).where("ways > 1").select("top"), "prefixes")

    def opened(blocks: DataFrame) -> DataFrame:
        return blocks.select("n_convs", "conv_id", F.inline("path"))

    columns = ["node", "parent", "depth", "chars", "n_convs", "conv_id"]
    alike = opened(siblings.join(forks, "top", "left_anti")).select(columns)
    diverging = opened(siblings.join(forks, "top", "left_semi")).groupBy("node", "parent", "depth", "chars")
    return alike.union(diverging.agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(columns))


def _listed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined lists; a node's rows follow each other in order."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], names=["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (a, b), hashlib.sha256()
            digest.update(listed.as_py().encode())
    if node:
        yield done()


def _ends(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end (``conv_id``, ``node``), the digest of their ids in order."""
    part = F.shiftright("conv_id", LISTED).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = ends.groupBy("node", part).agg(ids.alias("listed")).select("node.a", "node.b", "part", "listed")
    streams = lists.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "listed")
    return streams.mapInArrow(_listed_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _with_hung_chains(chains: DataFrame) -> DataFrame:
    """Add to each chain's ``leaves`` and ``saved`` those of all chains below it.

    ``above`` is the chain that a chain hangs from. Each round adds what lies up
    to twice as far below, so the rounds grow with the logarithm of the depth.
    """
    state = stage_table(chains.select("conv_id", "above", "leaves", "saved"), "prefixes")
    while state.where("above is not null").limit(1).count():
        below = state.where("above is not null").groupBy("above").agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
        further = state.select(F.col("conv_id").alias("_conv"), F.col("above").alias("_above"))
        state = stage_table(
            state.join(below.withColumnRenamed("above", "_from"), F.col("conv_id") == F.col("_from"), "left")
            .join(further, F.col("above") == F.col("_conv"), "left")
            .select(
                "conv_id",
                F.col("_above").alias("above"),
                *[(F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0))).alias(name) for name in ("leaves", "saved")],
            ),
            "prefixes",
        )
    return state.drop("above")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of ``conversations``, as a trie of turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see
    :func:`numbered_turns` for the order of turns and for nulls). ``members`` has
    the ``conv_id`` of all conversations, those without turns among them; by
    default it is taken from the turns. Other columns are ignored.

    A node is a distinct sequence of ``depth`` turns, from the root at depth 0.
    Returns one row per node: ``conv_id`` (the smallest that starts with it),
    ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree, itself included),
    ``saved_tokens`` (characters of last turns that the subtree's conversations
    share, counted for each conversation but the first) and ``ends_sha256`` (of
    the comma-joined ids of conversations that end here, in ascending order).
    No conversations give no rows.
    """
    turns = numbered_turns(conversations)
    paths = stage_table(_paths(turns), "prefixes")
    all_ids = (conversations if members is None else members).where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    last = paths.groupBy("conv_id").agg(F.max(F.element_at("path", -1)).alias("last"))
    ends = stage_table(all_ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("last.node", F.expr(_ROOT)).alias("node")), "prefixes")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(F.expr(_ROOT).alias("node"), F.expr(f"if(false, {_ROOT}, null)").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), "n_convs", "conv_id")
    nodes = stage_table(_nodes(paths).union(root), "prefixes")

    # the run of nodes that each conversation owns, and where it hangs
    runs = stage_table(
        nodes.groupBy("conv_id").agg(
            F.min(F.struct("depth", "parent")).alias("first"),
            F.max("depth").alias("end"),
            F.sum((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ).select("conv_id", F.col("first.depth").alias("start"), F.col("first.parent").alias("parent"), "end", "saved"),
        "prefixes",
    )
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hung = stage_table(runs.where("parent is not null").join(owners, "parent").select("conv_id", "above", "start"), "prefixes")
    forks = hung.groupBy(F.col("above").alias("conv_id"), (F.col("start") - 1).alias("end")).agg(F.count("*").alias("ways"))
    placed = runs.join(forks, ["conv_id", "end"], "left").join(hung.select("conv_id", "above"), "conv_id", "left")
    sums = _with_hung_chains(placed.select("conv_id", "above", F.when(F.col("ways").isNull(), 1).otherwise(0).cast("long").alias("leaves"), "saved"))

    below = hung.join(sums, "conv_id").groupBy(F.col("above").alias("conv_id"), (F.col("start") - 1).alias("depth")).agg(
        F.count("*").alias("hung"), F.sum("leaves").alias("hung_leaves"), F.sum("saved").alias("hung_saved")
    )
    joined = (
        nodes.join(runs.select("conv_id", "start", "end"), "conv_id")
        .join(below, ["conv_id", "depth"], "left")
        .join(hung.select("conv_id", "above"), "conv_id", "left")
        .fillna(0, ["hung", "hung_leaves", "hung_saved"])
    )
    own = joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("start"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs",
        (F.col("hung") + (F.col("depth") < F.col("end")).cast("int")).alias("n_children"),
        "node",
        (F.col("hung_leaves") + ((F.col("depth") == F.col("end")) & (F.col("hung") == 0)).cast("int")).alias("own_leaves"),
        (F.col("hung_saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"),
        (-F.col("depth")).alias("upwards"),
    )
    summed = running_totals(own, ["conv_id"], F.floor(F.col("upwards") / ROWS_PER_PART), ["upwards"], {"deeper_leaves": F.col("own_leaves"), "deeper_saved": F.col("own_saved")})
    return summed.join(_ends(ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("own_leaves") + F.col("deeper_leaves")).alias("n_leaves"),
        (F.col("own_saved") + F.col("deeper_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
