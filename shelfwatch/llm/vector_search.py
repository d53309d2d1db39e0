"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, so the
vectors of a pivot form rings (annuli).  By the triangle inequality a vector in
a ring is at least ``|distance(query, pivot) - ring|`` away from a query, which
bounds its inner product.  A query expands the rings with the best bounds first
and then only those whose bound still reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

SCALE = 256


def scaled(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of ``floor(256 * x)``; shorter ones are filled up with zeros."""
    longest = max([width, *(len(v) for v in vectors)])
    out = np.zeros((len(vectors), longest))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return np.floor(out * SCALE)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` and ``b``, held within the range of a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
    return np.clip(whole, -2**63, 2**63 - 1).astype(np.int64)


def find_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of the sample after a few rounds of moving each to the mean of its vectors."""
    pivots = sample[:: max(1, len(sample) // count)][:count].copy()
    for _ in range(5):
        nearest = distances(sample, pivots).argmin(1)
        for p in range(len(pivots)):
            if (own := sample[nearest == p]).size:
                pivots[p] = own.mean(0)
    return pivots


def distances(a: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(a.shape[1], pivots.shape[1])
    a, pivots = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, pivots))
    square = (a * a).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * a @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                pivots: int = 48, rings: int = 6, sample_rows: int = 4096, block_rows: int = 8192,
                first_rows: int = 2000) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where the SQL condition ``is_query`` holds.

    Components count as ``floor(256 * x)``; ties go to the smaller key, and a row
    never matches rows of its own key.  Vectors that are null or hold null or
    non-finite components take no part; a missing component counts as zero.
    Returns ``query_id, rank, vec_id, score``; other columns of the input are ignored.

    Pivots come from about ``sample_rows`` vectors, which affects speed only.
    Rings are searched in blocks of about ``block_rows`` vectors, so that equal or
    crowded vectors are spread over tasks; every block that can hold a result is read.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asked = F.coalesce(F.expr(is_query), F.lit(False))
    rows = vectors.where(F.col(key).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), asked.alias("query"))
    total, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not queries:
        return vectors.sparkSession.createDataFrame([], result)
    every = max(1, total // sample_rows)
    sample = scaled(rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("v").toPandas()["v"])
    centres = find_pivots(sample if len(sample) else np.zeros((1, 1)), pivots)
    width = max(distances(sample, centres).min(1).max(initial=0), 1.0) / rings

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                m = scaled(b["v"])
                d = distances(m, centres)
                near = d.argmin(1)
                at = d[np.arange(len(b)), near]
                ring = np.minimum(at // width, rings - 1).astype("int32")
                yield b.assign(ring=near.astype("int32") * rings + ring, far=at, square=(m * m).sum(1))

    index = saved(rows.mapInPandas(keyed, "id long, v array<double>, query boolean, ring int, far double, square double"), "vector-index")
    # At most pivots * rings rows.
    rings_seen = index.groupBy("ring").agg(F.count("*").alias("n"), F.min("far").alias("low"), F.max("far").alias("high"), F.max("square").alias("square")).orderBy("ring").toPandas()
    parts = {int(r): max(1, -(-int(n) // block_rows)) for r, n in zip(rings_seen["ring"], rings_seen["n"], strict=True)}
    query_parts = -(-queries // block_rows)

    def bounds(m: np.ndarray) -> np.ndarray:
        """The highest inner product that each ring can hold for each query, with room for rounding."""
        d = distances(m, centres)[:, rings_seen["ring"].to_numpy() // rings]
        gap = np.maximum(0, np.maximum(d - rings_seen["high"].to_numpy(), rings_seen["low"].to_numpy() - d) - 1e-3)
        return ((m * m).sum(1)[:, None] + rings_seen["square"].to_numpy() - gap * gap) / 2 + 1

    def visits(first: bool):
        """Rings that a query goes to: the best ones, or later all others whose bound reaches its k-th score."""
        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if not len(b):
                    continue
                most = bounds(scaled(b["v"]))
                order = np.argsort(-most, axis=1, kind="stable")
                before = np.cumsum(rings_seen["n"].to_numpy()[order], axis=1) - rings_seen["n"].to_numpy()[order]
                early = np.zeros(most.shape, bool)
                np.put_along_axis(early, order, before < first_rows, axis=1)
                go = early if first else ~early & (most >= b["reach"].to_numpy()[:, None])
                q, r = np.nonzero(go)
                r = rings_seen["ring"].to_numpy()[r]
                copies = np.array([parts[x] for x in r], int)
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                q, r = np.repeat(q, copies), np.repeat(r, copies)
                yield pd.DataFrame({"id": b["id"].to_numpy()[q], "v": b["v"].to_numpy()[q], "ring": r, "part": part})
        return ask

    def search(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        held = held.sort_values("id")
        ids, m, found = held["id"].to_numpy(), scaled(held["v"]), []
        repeated = (ids[1:] == ids[:-1]).any()
        for start in range(0, len(asked), 256):
            some = asked.iloc[start:start + 256]
            scores = inner(scaled(some["v"]), m)
            for q, s in zip(some["id"], scores, strict=True):
                other = np.flatnonzero(ids != q)
                s = s[other]
                if repeated:  # rows with equal keys and scores are one result
                    order = np.argsort(-s, kind="stable")
                    other, s = other[order], s[order]
                    new = np.ones(len(s), bool)
                    new[1:] = (s[1:] != s[:-1]) | (ids[other[1:]] != ids[other[:-1]])
                    other, s = other[new], s[new]
                if len(s) > k:
                    enough = np.partition(s, len(s) - k)[len(s) - k]
                    other, s = other[s >= enough], s[s >= enough]
                best = np.argsort(-s, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": q, "vec_id": ids[other[best]], "score": s[best]}))
        return pd.concat(found)

    block = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("ring")]
    held = index.withColumn("part", F.pmod(F.xxhash64("id"), block).cast("int")).withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    side = F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("side")

    def scan(visited: DataFrame) -> DataFrame:
        reached = visited.select("ring").distinct()  # at most pivots * rings
        return visited.select("*", side).groupBy("ring", "part", "side").cogroup(
            held.join(F.broadcast(reached), "ring", "left_semi").select("id", "v", "ring", "part", "side").groupBy("ring", "part", "side")
        ).applyInPandas(search, "query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)

    visit = "id long, v array<double>, ring int, part int"
    asking = index.where("query").select("id", "v")
    early = saved(best(scan(asking.mapInPandas(visits(True), visit))), "vector-first")
    reach = early.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reach"))
    later = asking.join(reach, "id", "left").fillna(float("-inf"), ["reach"])
    found = early.drop("rank").union(scan(later.mapInPandas(visits(False), visit)))
    return best(found).select("query_id", "rank", "vec_id", "score")
