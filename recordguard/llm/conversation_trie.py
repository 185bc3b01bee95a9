"""Prefix tries of conversations, built by truncation peeling.

Every distinct sequence of first turns is a node. The trie is discovered from
its deepest nodes upwards: at each depth the conversations that end there join
the nodes left over from below, rows with the same path become one node, the node
is reported, its last turn is cut off, and what remains meets its siblings at the
next depth. Counts are added up on the way, so each node is built once.

A path is a list of chained turn digests, so texts never move. Equal
conversations are merged before anything else. The end of a conversation that no
other conversation shares meets nobody, and is therefore peeled in place; the
passes only cover depths that different conversations share.

A conversation's path must fit into a row (some 50 bytes for each turn).
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.mixing import word_count
from recordguard.llm.tables import Scratch
from recordguard.operators.skew import join_by_key

CHUNK_IDS = 8192
_STEP = "struct<node: binary, parent: binary, before: long, upto: long>"
_ARROW_STEP = pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("before", pa.int64()), ("upto", pa.int64())])
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _paths(batches):
    """One row per conversation from its turns in order.

    Each step of a path has the chained digests of its turns with and without the
    last one, and the words before and up to the end of that turn.
    """
    conv, path, node, total = None, [], b"", 0

    def rows(ids, paths):
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths, pa.list_(_ARROW_STEP))], names=["conv_id", "path"])

    for batch in batches:
        ids, paths = [], []
        for key, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "words"))):
            if key != conv:
                if path:
                    ids.append(conv)
                    paths.append(path)
                conv, path, node, total = key, [], b"", 0
            parent, node = node, blake2b(node + turn, digest_size=16).digest()
            path.append({"node": node, "parent": parent, "before": total, "upto": total + words})
            total += words
        yield rows(ids, paths)
    if path:
        yield rows([conv], [path])


def _id_chunks(batches):
    """Ids in order, joined by commas into chunks of bounded size that lie within one node."""
    for batch in batches:
        rows = []
        for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if not rows or rows[-1][0] != node or len(rows[-1][2]) == CHUNK_IDS:
                rows.append((node, conv, []))
            rows[-1][2].append(str(conv))
        columns = zip(*((node, first, ",".join(ids)) for node, first, ids in rows)) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))], names=["node", "first", "ids"]
        )


def _digests(batches):
    """The digest of each node's chunks, read in order."""
    node, state = None, None

    def row(nodes, digests):
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if state is None or key != node:
                if state is not None:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = key, sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield row(nodes, digests)
    if state is not None:
        yield row([node], [state.hexdigest()])


def _ends(ended: DataFrame) -> DataFrame:
    """The digest of the sorted ids of the conversations that end at each node.

    Ids are sorted and joined in parallel, also those of one very common
    conversation; only the finished chunks of a node meet in one task.
    """
    chunks = (
        ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(_id_chunks, "node binary, first long, ids string")
    )
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def _peel_private(scratch: Scratch, chains: DataFrame) -> DataFrame:
    """Peel what no other conversation shares; what remains enters at the depth where others are met.

    Equal conversations become one row first. The nodes are saved as ``private``; those
    right below a shared node don't know their parent's ``conv_id`` yet.
    """
    merged = scratch.save(chains.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "merged")
    steps = merged.select(F.col("conv_id").alias("conv"), F.posexplode("path").alias("place", "step"))
    alone = steps.groupBy("step.node").agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.min("place").alias("place")).where("n = 1")
    shared = alone.groupBy("conv").agg(F.min("place").alias("shared"))
    merged = merged.join(shared, merged.conv_id == shared.conv, "left").select(
        "path", "conv_id", "n_convs", F.size("path").alias("length"), F.coalesce("shared", F.size("path")).alias("shared"),
        F.coalesce(F.try_element_at("path", F.lit(-1))["upto"], F.lit(0)).alias("total"),
    )
    merged = scratch.save(merged, "met")
    more = F.col("length") > F.col("shared")
    tails = merged.where(more).select(
        "conv_id", "n_convs", "length", "shared", "total", F.posexplode(F.slice("path", F.col("shared") + 1, F.col("length"))).alias("place", "step")
    )
    depth = F.col("shared") + F.col("place") + 1
    scratch.save(
        tails.select(
            "step.node", "step.parent", depth.alias("depth"), "conv_id", "n_convs", (depth < F.col("length")).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * (F.col("total") - F.col("step.before"))).alias("saved_tokens"),
            F.when(F.col("place") > 0, F.col("conv_id")).alias("parent_conv_id"),
        ),
        "private",
    )
    upto = F.coalesce(F.get("path", F.col("shared") - 1)["upto"], F.lit(0))
    return scratch.save(
        merged.select(
            F.slice("path", 1, F.col("shared")).alias("path"), F.col("shared").alias("depth"), "conv_id", "n_convs",
            more.cast("long").alias("n_children"), more.cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * (F.col("total") - upto)).alias("saved_tokens"),
        ),
        "entering",
    )


def _peel_shared(scratch: Scratch, entering: DataFrame) -> DataFrame:
    """The nodes that different conversations share, from the deepest up: merge, report, cut the last turn off."""
    deepest = entering.agg(F.max("depth")).first()[0] or 0
    left = entering.where("false").drop("depth")
    for depth in range(deepest, -1, -1):
        meeting = entering.where(F.col("depth") == depth).drop("depth").unionByName(left)
        nodes = meeting.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
        last = F.try_element_at("path", F.lit(-1))
        nodes = scratch.save(
            nodes.select(
                F.coalesce(last["node"], F.lit(b"")).alias("node"), last["parent"].alias("parent"), F.lit(depth).alias("depth"), "conv_id", "n_convs",
                "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.coalesce(last["upto"] - last["before"], F.lit(0))).alias("saved_tokens"), "path",
            ),
            "inner",
        )
        left = nodes.select(
            F.slice("path", 1, max(depth - 1, 0)).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens"
        )
    return scratch.read("inner").drop("path")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per node of the conversations' prefix trie, the textless root included.

    ``conv_id`` is the smallest conversation that starts with the node's turns,
    ``depth`` their number, ``parent_conv_id`` the parent's ``conv_id`` (null for
    the root), ``n_convs`` the conversations that start with them, ``n_children``
    the nodes one turn deeper and ``n_leaves`` the childless nodes at or below it.
    ``saved_tokens`` adds up, at and below the node, the words of a node's last
    turn for every conversation but one: what sharing the trie saves.
    ``ends_sha256`` is the digest of the sorted, comma-joined ids of the
    conversations that end at the node.

    Turns are read by ``order``, null first, and at equal places by a digest of
    their content. A null role or text counts as empty. ``conversations`` may name
    further ones by ``key``; those without turns end at the root. ``key`` must be an
    integer; rows with a null key are left out. Other columns are ignored. Without any
    conversation the result is empty.
    """
    scratch = Scratch(turns, "conversation-trie")
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said), 256))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.col(order).alias("place"), content.alias("turn"), word_count(said).alias("words")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("place"), "turn")
    chains = scratch.save(ordered.select("conv_id", "turn", "words").mapInArrow(_paths, f"conv_id long, path array<{_STEP}>"), "paths")
    if conversations is not None:
        every = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id")).distinct()
        chains = chains.unionByName(
            every.join(chains, "conv_id", "left_anti").select("conv_id", F.array().cast(f"array<{_STEP}>").alias("path"))
        )
    ended = chains.select(F.coalesce(F.try_element_at("path", F.lit(-1))["node"], F.lit(b"")).alias("node"), "conv_id")
    entering = _peel_private(scratch, chains)
    inner = _peel_shared(scratch, entering)
    private = scratch.read("private")
    below = private.where("parent_conv_id is null").drop("parent_conv_id").unionByName(inner.where("depth > 0"))
    parents = inner.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("children"))
    nodes = (
        inner.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
        .unionByName(private.where("parent_conv_id is not null"))
        .unionByName(join_by_key(below, parents, "parent", "children", "left").drop("children"))
    )
    return nodes.join(_ends(ended), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")
    )
