"""The prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built by halving its height.  Sequences are cut at half depth, and the prefix up to
the cut gets a name made from its content.  Above the cuts lies one trie, below each of them
one of the remaining turns under that name; both are cut again in the same way, until single
turns are left.  Depths are cut at the same places in all sequences, so equal prefixes get equal
names wherever they are processed.

Totals of subtrees then go the way back.  In round ``k``, tries of height ``2**k`` that are
complete hand their totals to the cut above them and to its ancestors up to the next cut.  A turn
at depth ``d`` is handed over once, so that deep conversations cost ``log(depth)`` and not ``depth`` a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import join_group_facts, saved

#: Bytes of the digest of a turn and of a node's name.
NAME = 16
ROOT = bytes(NAME)
#: Conversations whose keys agree in all but these last bits are listed together first.
NEAR_KEYS = 12
PATH = "conv long, node binary, parent binary, depth int, n_bytes int, last boolean, above array<binary>, turn int"

#: Sums over subtrees.
TOTALS = ["n_leaves", "saved_tokens"]


def prefix_names(turns: bytes) -> list[bytes]:
    """Names of all prefixes of a sequence, the empty one first; ``turns`` has a digest of ``NAME`` bytes for each turn."""
    n = len(turns) // NAME
    names = [ROOT] * (n + 1)

    def cut(start: int, height: int) -> None:
        """Name what lies in a trie of this height, a power of two, below the prefix of ``start`` turns."""
        half = height // 2
        if half and start < n:
            middle = start + half
            if middle <= n:
                names[middle] = hashlib.blake2b(names[start] + turns[NAME * start:NAME * middle], digest_size=NAME).digest()
                cut(middle, half)
            cut(start, half)

    cut(0, 1 << n.bit_length())
    return names


def sequences(conversations: DataFrame, key: str, every: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in order, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, NAME)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("n_bytes"))
    rows = conversations.select(F.col(key).cast("long").alias("conv"), turn.alias("turn"))
    if every is not None:
        rows = rows.union(every.select(F.col(key).cast("long"), F.lit(None)))  # nulls aren't listed
    ordered = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv", F.col("turns.digest").alias("digests"), F.col("turns.n_bytes").alias("sizes"))


def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes on each conversation's way through the trie.

    ``above`` lists the nodes that get this node's total, from the cut above it up to below the next
    higher one, and ``turn`` tells when: after all smaller tries below that cut are complete.
    """
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.binary()), pa.int32()]
    for batch in batches:
        rows = []
        for conv, digests, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv", "digests", "sizes")), strict=True):
            names = prefix_names(b"".join(digests))
            rows.append((conv, ROOT, None, 0, 0, not digests, [], 0))
            for depth, size in enumerate(sizes, 1):
                cut = depth - 1
                height = cut & -cut
                above = names[cut - height + 1:cut + 1] if cut else [ROOT]
                rows.append((conv, names[depth], names[cut], depth, size, depth == len(sizes), above, height.bit_length() if cut else 64))
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in PATH.split(", ")])


def with_received(nodes: DataFrame, handed: DataFrame | None) -> DataFrame:
    """``nodes`` with what other nodes have handed to them added to their own totals."""
    if handed is None:
        return nodes
    sums = handed.groupBy("node").agg(*(F.sum(c).alias(f"{c}_more") for c in TOTALS))
    rows = nodes.join(sums, "node", "left")
    return rows.select(*(c for c in nodes.columns if c not in TOTALS), *((F.col(c) + F.coalesce(f"{c}_more", F.lit(0))).alias(c) for c in TOTALS))


def with_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes summed over the subtree of every node, in one round per halving of the height."""
    handed = None
    for turn in sorted(r["turn"] for r in nodes.where("depth > 0").select("turn").distinct().collect()):
        complete = with_received(nodes.where(F.col("turn") == turn), handed)
        sums = complete.select(F.explode("above").alias("node"), *TOTALS).groupBy("node").agg(*(F.sum(c).alias(c) for c in TOTALS))
        part = saved(sums, f"handed-up-{turn}")
        handed = part if handed is None else handed.union(part)
    return with_received(nodes, handed)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined keys ``conv`` of each ``node``.

    Keys are first joined in short lists; a node's lists then pass by in order, and are never held together.
    """
    near = ends.groupBy("node", F.shiftright("conv", NEAR_KEYS).alias("near")).agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("keys"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        told = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for name, keys in zip(batch.column("node").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                if name == node:
                    sha.update(b"," + keys.encode())
                    continue
                if sha:
                    yield told()
                node, sha = name, hashlib.sha256(keys.encode())
        if sha:
            yield told()

    return near.repartition("node").sortWithinPartitions("node", "near").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, key: str = "conv_id", every: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations: the first ``depth`` turns (role and text) of at least one.

    ``conversations`` has a row per turn: ``key``, ``turn``, ``role`` and ``text``.  Null turns come first, equal ones in
    an order that depends on their role and text only; null roles and texts count as empty.  Rows without a key
    belong to no conversation and are left out, and other columns are ignored.  ``every`` may list keys of
    conversations that exist without turns.  An empty table gives an empty trie.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of the
    subtree), ``saved_tokens`` (bytes of text in the subtree that members share, beyond the first of each) and
    ``ends_sha256`` (of the keys of members that end here).  A task holds 16 bytes per turn of one conversation.
    """
    steps = saved(sequences(conversations, key, every).mapInArrow(paths, PATH), "conversation-paths")
    merged = steps.groupBy("node", "parent", "depth", "n_bytes", "above", "turn").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"))
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    nodes = saved(merged.withColumns({"n_leaves": leaf, "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")}), "trie-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select("node", F.col("conv_id").alias("parent_conv_id")).join(children, "node").withColumnRenamed("node", "parent")
    full = with_subtree_totals(nodes).join(children, "node", "left").join(member_digests(steps.where("last").select("node", "conv")), "node", "left")
    placed = join_group_facts(full.withColumnRenamed("n_children", "children"), parents, "parent", "n_children", nodes.count())
    return placed.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.coalesce("children", F.lit(0)).alias("n_children"),
                         *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
