"""Exact deduplication by naming blocks: equal texts, and only those, end with the same integer.

Texts are cut into blocks of a fixed size.  Sorting the blocks gives each distinct
one an integer name; then pairs of neighbouring names are sorted and named in the
same way, until every document has a single name.  Names stand for contents that
were compared in full, so two different texts never share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import join_group_facts, saved

NAMED = "row long, place int, blocks int, key long, digest string, name long, edge binary"


def name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal contents in a sorted partition.

    A run at either end of a partition may go on in the next one, so the contents
    of those runs follow as rows of their own, without a document.
    """
    name = TaskContext.get().partitionId() << 33
    last, first, current = None, {}, {}
    first_route = None
    for b in batches:
        if not b.num_rows:
            continue
        route, content = b.column("route").to_numpy(), b.column("content")
        new = np.ones(b.num_rows, bool)
        new[1:] = (route[1:] != route[:-1]) | pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        if last is not None:
            new[0] = last != (route[0], content[0].as_py())
        names = name + np.cumsum(new)
        name = int(names[-1])
        if first_route is None:
            first_route = route[0]
        if last is not None and last[0] != route[-1]:
            current = {}
        for at in np.flatnonzero(new & ((route == first_route) | (route == route[-1]))):
            (first if route[at] == first_route else current)[int(names[at])] = content[int(at)].as_py()
        last = (route[-1], content[-1].as_py())
        yield pa.RecordBatch.from_arrays(
            [*(b.column(c) for c in ("row", "place", "blocks", "key", "digest")), pa.array(names), pa.nulls(b.num_rows, pa.binary())],
            ["row", "place", "blocks", "key", "digest", "name", "edge"])
    ends = first | current
    if ends:
        none = [None] * len(ends)
        yield pa.RecordBatch.from_pydict({"row": none, "place": none, "blocks": none, "key": none, "digest": none, "name": list(ends), "edge": list(ends.values())},
                                         schema=pa.schema([("row", pa.int64()), ("place", pa.int32()), ("blocks", pa.int32()), ("key", pa.int64()), ("digest", pa.string()), ("name", pa.int64()), ("edge", pa.binary())]))


def integer_names(rows: DataFrame, label: str) -> DataFrame:
    """Give rows with equal ``content`` the same integer ``name``, and no others.

    Rows are sorted by a hash of the content and then by the content itself, so
    that only the hash is sampled for the ranges, and many equal rows are dealt to many tasks.
    """
    dealt = rows.withColumn("route", F.xxhash64("content")).repartitionByRange("route", "row", "place").sortWithinPartitions("route", "content")
    named = saved(dealt.mapInArrow(name_sorted, NAMED), label)
    # The runs at the ends of partitions: about two for each task.
    ends = named.where("row is null").groupBy("edge").agg(F.min("name").alias("one"), F.collect_set("name").alias("all"))
    same = ends.select("one", F.explode("all").alias("name")).where("name <> one")
    return named.where("row is not null").drop("edge").join(F.broadcast(same), "name", "left").withColumn("name", F.coalesce("one", "name")).drop("one")


def text_identities(documents: DataFrame, key: str = "doc_id", block_bytes: int = 8192) -> DataFrame:
    """One row per document: ``row, key, digest, identity``; equal texts share an identity, null counts as empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 500):
                out = {c: [] for c in ("row", "place", "blocks", "key", "digest", "content")}
                part = b.slice(start, 500)
                for row, doc, text in zip(*(part.column(c).to_pylist() for c in ("row", "key", "content")), strict=True):
                    text = text or b""
                    n = max(1, -(-len(text) // block_bytes))
                    out["row"] += [row] * n
                    out["place"] += range(n)
                    out["blocks"] += [n] * n
                    out["key"] += [doc] * n
                    out["digest"] += [hashlib.sha256(text).hexdigest(), *[None] * (n - 1)]
                    out["content"] += [text[i * block_bytes:(i + 1) * block_bytes] for i in range(n)]
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("row", pa.int64()), ("place", pa.int32()), ("blocks", pa.int32()), ("key", pa.int64()), ("digest", pa.string()), ("content", pa.binary())]))

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col("text").cast("binary").alias("content"))
    names = integer_names(texts.mapInArrow(cut, "row long, place int, blocks int, key long, digest string, content binary"), "names-0")
    level, done = 0, None
    while True:
        # The level is part of the identity, as each level has names of its own.
        whole = names.where("blocks = 1").select("row", "key", "digest", (F.col("name") + F.lit(level << 57)).alias("identity"))
        done = whole if done is None else done.union(whole)
        rest = names.where("blocks > 1")
        if rest.isEmpty():
            return done
        level += 1
        side = lambda n: F.max(F.when(F.col("place") % 2 == n, F.col("name")))
        pairs = rest.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.ceil(F.col("blocks") / 2)).cast("int").alias("blocks"), F.max("key").alias("key"), F.max("digest").alias("digest"),
            F.concat_ws(",", side(0).cast("string"), side(1).cast("string")).cast("binary").alias("content"))
        names = integer_names(pairs, f"names-{level}")


def exact_copies(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest key.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document,
    dropped ones too.  Texts are compared byte for byte; null counts as empty.  If rows
    share the largest key, one of them stays.  Columns other than the key and ``text`` are ignored.
    """
    docs = saved(text_identities(documents, key), "identities")
    groups = saved(docs.groupBy("identity").agg(F.max(F.struct("key", "row")).alias("top"), F.count("*").alias("group_size")), "groups")
    joined = join_group_facts(docs, groups, "identity", "group_size", docs.count())
    return joined.select(F.col("key").alias(key), F.col("top.key").alias("keep_id"), "group_size", (F.col("top.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))
