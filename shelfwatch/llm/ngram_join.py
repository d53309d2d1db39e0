"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Documents that share too few of their shingles with others can't have a partner and
are set aside first.  The others meet in groups around a pivot, the smallest document
that has a shingle.  In a group, a T-occurrence search over inverted lists finds all
documents that reach the required overlap: it merges the short lists with a heap and
probes the long ones by binary search (DivideSkip).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import components, join_group_facts, marked_shared, only_shared, saved, text_runs
from .shingles import mixed, shingle_sets


#: Share of a set's inverted lists that are merged beyond the fewest possible, so that few members are left to probe for.
MARGIN = 20


def occurring(lists: list[np.ndarray], shingles: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Members whose overlap with a set reaches what the two sizes need.

    ``lists`` has the ascending members of each of the set's ``shingles``, ``sets`` and ``sizes`` describe all members.
    The short lists are merged with a heap.  A member that can still reach the overlap is then looked for in
    the long lists by binary search, for all of them at once.
    """
    need = -(-percent * len(lists) // 100)
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    cut = min(len(lists), len(lists) - need + 1 + len(lists) // MARGIN)
    merged = np.fromiter(heapq.merge(*(lists[i].tolist() for i in order[:cut])), np.int64)
    members, total = np.unique(merged, return_counts=True)
    # 100 * shared >= percent * (a + b - shared)
    wanted = -(-percent * (len(lists) + sizes[members]) // (100 + percent))
    able = total + len(lists) - cut >= wanted
    members, total, wanted = members[able], total[able], wanted[able]
    long = np.sort(shingles[order[cut:]])
    if len(long):
        for i, member in enumerate(members):
            own = sets[member]
            total[i] += np.count_nonzero(own[np.minimum(np.searchsorted(own, long), len(own) - 1)] == long)
    return members[total >= wanted]


def first_part(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles, by hash, are looked at first.

    A partner lacks at most ``n - ceil(percent * n / 100)`` of them, so of this many a fifth of ``n`` is shared.
    """
    return n + (-percent * n) // 100 + np.maximum(1, -(-n // 5))


def block_links(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all members of a block that its links connect at all.

    Every member outside the largest group so far searches the whole block, so a link between two
    groups is found from one side at least; links inside a group add nothing.  ``known`` gives
    groups found before.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sets = [np.sort(shingle[a:z]) for a, z in zip(starts, starts[1:], strict=False)]
    member = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    lists = np.split(member[order], np.cumsum(np.bincount(shingle))[:-1])
    names = {k: i for i, k in reversed(list(enumerate(known or [])))}
    group = np.array([names[k] for k in known]) if known else np.arange(len(sets))
    count = np.bincount(group, minlength=len(sets))
    links, waiting = [], np.ones(len(sets), bool)
    while len(left := np.flatnonzero(waiting & (group != count.argmax()))):
        i = int(left[0])
        waiting[i] = False
        matches = occurring([lists[t] for t in sets[i]], sets[i], sets, sizes, percent)
        for other in np.unique(group[matches]):
            if other != group[i]:
                links.append((i, int(matches[group[matches] == other][0])))
                count[group[i]] += count[other]
                count[other] = 0
                group[group == other] = group[i]
    return links


def set_rows(documents: DataFrame, key: str, width: int, part: str, percent: int) -> DataFrame:
    """Shingle sets of whole texts as rows, one pass over ``documents``.

    ``part`` is ``size`` (a row per document with a fingerprint of its set), ``first`` (a row for each
    shingle in the first part of the set, by hash) or ``all`` (a row per document with its whole set).
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs = b.column("doc").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_runs(b, "text"):
                values, bounds = shingle_sets(data, offsets, width)
                n = np.diff(bounds)
                own = docs[row:row + len(n)]
                if part == "size":
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
                    again = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(1)))])
                    marks = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in (total, again)]
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(n), *map(pa.array, marks)], ["doc", "n", "sum", "mark"])
                elif part == "all":
                    sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(own), sets], ["doc", "shingles"])
                else:
                    place = np.arange(len(values)) - np.repeat(bounds[:-1], n)
                    early = place < np.repeat(first_part(n, percent), n)
                    chosen, doc = values[early].view(np.int64), np.repeat(own, n)[early]
                    order, salt, shared = marked_shared(chosen)
                    yield pa.RecordBatch.from_arrays([pa.array(chosen[order]), pa.array(doc[order]), pa.array(salt), pa.array(shared)], ["shingle", "doc", "salt", "shared"])

    schema = {"size": "doc long, n long, sum long, mark long", "all": "doc long, shingles array<long>", "first": "shingle long, doc long, salt long, shared boolean"}[part]
    return documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col("text").cast("string").alias("text")).mapInArrow(rows, schema)


def near_duplicates(documents: DataFrame, key: str = "doc_id", width: int = 5, percent: int = 75, block_shingles: int = 1_500_000) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Two documents link when the Jaccard similarity of their distinct ``width``-word shingles is
    at least ``percent`` / 100; A-Z count as a-z.  Returns ``doc_id, n_shingles, component_id``, where
    the component is the smallest key that links lead to.  A text of fewer words is one shingle; one
    without words, or null, links with nothing.  Rows without a key get a null component, and rows
    that share a key count as one document.  Other columns are ignored.

    All links between different texts count: the groups are exact at any size, and a group with more
    than ``block_shingles`` shingles is searched in several blocks.
    """
    sizes = saved(set_rows(documents, key, width, "size", percent), "set-sizes")
    filled = sizes.where("n > 0")
    # Equal sets link; one of each kind is searched.
    kinds = saved(filled.groupBy("n", "sum", "mark").agg(F.min("doc").alias("one"), F.count("*").alias("copies")), "set-kinds")
    copies = join_group_facts(filled.withColumn("kind", F.struct("n", "sum", "mark")).select("doc", "kind"), kinds.where("copies > 1").select(F.struct("n", "sum", "mark").alias("kind"), "one", "copies"), "kind", "copies", filled.count())
    equal = copies.where("one is not null and doc <> one").select(F.col("doc").alias("a"), F.col("one").alias("b"))

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = set_rows(documents, key, width, "first", percent).repartition(tasks, "shingle", "salt").sortWithinPartitions("shingle")
    shared = first.mapInArrow(only_shared, first.schema).groupBy("doc").agg(F.count("*").alias("times"))
    # A partner can be smaller, and then fewer shared shingles are certain.
    smaller = F.ceil(F.col("n") * percent / 100)
    need = F.greatest(F.lit(1), F.ceil(smaller / 5))
    open_docs = saved(shared.join(kinds.select(F.col("one").alias("doc"), "n"), "doc").where(F.col("times") >= need).select("doc", "n", need.alias("need")), "open-documents")
    texts = documents.join(open_docs.select(F.col("doc").alias(key)).distinct(), key, "left_semi")
    sets = saved(set_rows(texts, key, width, "all", percent).withColumn("n", F.size("shingles")), "open-sets")

    early = F.slice("shingles", F.lit(1), (F.col("n") - F.ceil(F.col("n") * percent / 100) + F.greatest(F.lit(1), F.ceil(F.col("n") / 5))).cast("int"))
    rows = sets.select("doc", F.explode(early).alias("shingle"))
    pivots = saved(rows.groupBy("shingle").agg(F.min("doc").alias("pivot"), F.count("*").alias("size")).where("size > 1"), "pivots")
    joined = join_group_facts(rows, pivots, "shingle", "size", open_docs.count()).where("pivot is not null")
    around = joined.groupBy("doc", "pivot").count().join(open_docs, "doc")
    # Two partners share more of these shingles than both leave aside with their least common pivots,
    # so they meet around one at least.
    ranked = Window.partitionBy("doc").orderBy(F.desc("count"), "pivot").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    asked = saved(around.withColumn("left", F.sum("count").over(ranked)).where(2 * F.col("left") >= F.col("need")).select("doc", "pivot", "n"), "asked-pivots")
    blocks = asked.groupBy("pivot").agg(F.sum("n").alias("shingles"), F.count("*").alias("size"))
    blocks = saved(blocks.where("size > 1").withColumn("parts", F.ceil(F.col("shingles") / block_shingles).cast("int")).drop("shingles"), "blocks")
    part = lambda c: F.pmod(F.xxhash64("doc"), F.col(c)).cast("int")
    members = saved(join_group_facts(asked.select("doc", "pivot"), blocks, "pivot", "size", open_docs.count()).where("parts is not null").withColumn("part", part("parts")).select("doc", "pivot", "parts", "part"), "block-members")
    # The pivot goes to every part of its block.
    everywhere = blocks.where("parts > 1").select(F.col("pivot").alias("doc"), "pivot", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = members.union(everywhere).distinct()

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc")
        known = block["component"].tolist() if "component" in block else None
        docs = block["doc"].to_numpy()
        links = block_links(list(block["shingles"]), percent, known)
        return pd.DataFrame([(docs[a], docs[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    content = sets.select("doc", "shingles")
    found = saved(placed.join(content, "doc").groupBy("pivot", "part").applyInPandas(search, "a long, b long"), "links")
    if not blocks.where("parts > 1").isEmpty():
        # In blocks of several parts, members outside the pivot's group meet those of all parts.
        groups = components(found.union(equal), "first-groups")
        of = lambda rows, name: rows.join(groups.select(F.col("node").alias(name), "component"), name, "left").withColumn("component", F.coalesce("component", name))
        large = of(members.where("parts > 1"), "doc")
        centre = of(blocks.where("parts > 1").select("pivot"), "pivot").withColumnRenamed("component", "centre")
        apart = large.join(centre, "pivot").where("component <> centre").select("doc", "pivot", "component", "parts", F.col("part").alias("own"))
        meet = apart.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("doc", "pivot", "component", "own", "part")
        others = large.select("doc", "pivot", "component", "part").join(apart.select("pivot", "own").distinct(), "pivot").select("doc", "pivot", "component", "own", "part")
        found = found.union(saved(meet.union(others).distinct().join(content, "doc").groupBy("pivot", "own", "part").applyInPandas(search, "a long, b long"), "late-links"))
    groups = saved(components(found.union(equal), "groups"), "components")
    return with_components(sizes, groups, documents, key)


def with_components(sizes: DataFrame, groups: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Every document's set size and component; documents without a link are their own component."""
    unkeyed = documents.where(F.col(key).isNull()).select(F.lit(None).cast("long").alias(key), F.lit(0).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    told = sizes.join(groups, sizes["doc"] == groups["node"], "left")
    return told.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")).union(unkeyed)


def one_of_each(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that stay: of each group of near-duplicates the one with the smallest key.

    Rows without a key stay, as do all rows of a key that stays.
    """
    gone = near_duplicates(documents, key).where(F.col("component_id") != F.col(key)).select(key).distinct()
    return documents.join(gone, key, "left_anti")
