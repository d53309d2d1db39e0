"""Line deduplication across documents, for lines that are equal or one edit apart.

Cut into two segments, two lines that are one edit apart have one of them in common, at
the same distance from the line's start or end.  So every distinct line is filed under its
length and each segment, and looked up there by lines as long and by lines that are one
character longer.  Where many lines share a segment, the other one is cut again, until the
groups are small or nothing but the edit is open.  Everything is a DataFrame expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import join_group_facts, saved


#: Up to so many digests, of 16 bytes each, are sent to every task rather than shuffling all lines to them.
BROADCAST_DIGESTS = 1_000_000
#: A line's two segments for its own length, and two for lines that are one character shorter.
SEGMENTS = ["own_1", "own_2", "longer_1", "longer_2"]


def halves(low: Column, high: Column) -> list[tuple[Column, Column]]:
    """The two parts of what is open from ``low`` to ``high``; of one character, nothing or all of it."""
    middle = F.floor((low + high + 1) / 2).cast("int")
    return [(low, F.when(high - low == 1, low).otherwise(middle)), (middle, high)]


def around(size: Column, less: Column, low: Column, high: Column) -> Column:
    """A hash of ``line`` but for its open part, for lines of ``size`` characters or ``less`` more."""
    return F.xxhash64(size, low, high, F.substring("line", F.lit(1), low), F.substring("line", high + less + 1, F.length("line")))


def near_lines(lines: DataFrame, group_rows: int = 50) -> DataFrame:
    """Links between ``lines(id, first, line)`` that are one edit apart, as ``id, other``.

    In groups where any two lines are one edit apart, each links to the one with the smallest
    ``first``; all other links are complete.  Only groups of up to ``group_rows`` are compared pair by pair.
    """
    def opened(lines: DataFrame) -> DataFrame:
        """Lines for their own length and, with ``less`` 1, for that of shorter ones; all of it is open, ``low`` to ``high``."""
        both = F.explode(F.array(F.lit(0), F.lit(1))).alias("less")
        rows = lines.select("id", "first", "line", both).withColumn("size", F.length("line") - F.col("less")).where("size > 0")
        return rows.withColumn("low", F.lit(0)).withColumn("high", F.col("size"))

    def segments(rows: DataFrame) -> DataFrame:
        """Cut the open part in two; ``at`` stands for all that is not open."""
        cut = F.array(*(F.struct(a.alias("low"), z.alias("high")) for a, z in halves(F.col("low"), F.col("high"))))
        rows = rows.withColumn("part", F.explode(cut)).select("id", "first", "less", "size", "part.*", "line")
        return rows.withColumn("at", around(*map(F.col, ("size", "less", "low", "high")))).drop("line")

    waiting, links, turn = opened(lines), [], 0
    while True:
        turn += 1
        filed = saved(segments(waiting), f"segments-{turn}")
        crowds = saved(filed.groupBy("at").agg(F.count("*").alias("n"), F.min(F.when(F.col("less") == 0, F.struct("first", "id"))).alias("top")).where("n > 1 and top is not null"), f"crowds-{turn}")
        few = filed.join(crowds.where(F.col("n") <= group_rows).select("at"), "at")
        met = few.where("less = 0").select("at", "id").join(few.select("at", F.col("id").alias("other")), "at").where("id <> other")
        text = lambda name: lines.select(F.col("id").alias(name), F.col("line").alias(f"{name}_line"))
        compared = met.select("id", "other").distinct().join(text("id"), "id").join(text("other"), "other")
        links.append(compared.where(F.levenshtein("id_line", "other_line", 1) >= 0).select("id", "other"))
        many = filed.join(crowds.where(F.col("n") > group_rows).select("at", "top"), "at")
        # One open character, or one that the longer lines have and the shorter one lacks.
        sure = (F.col("high") - F.col("low") == 1) & (F.col("less") == 0) | (F.col("high") == F.col("low"))
        links.append(many.where(sure & (F.col("top.id") != F.col("id"))).select("id", F.col("top.id").alias("other")))
        rest = many.where("high > low").drop("at", "top")
        if rest.isEmpty():
            break
        waiting = rest.join(lines.select("id", "line"), "id")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out.distinct()


def sharing_lines(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Those of ``rows(owner, line, digest)`` that share a segment with another line, once each: ``id, digest, first, line``.

    Only they can be an edit apart.  ``distinct`` has the lines' digests and segments, so most texts are never shuffled.
    """
    filed = distinct.select("digest", F.posexplode(F.array(*SEGMENTS)).alias("number", "at")).where("at is not null")
    # The first two segments are those for a line's own length.
    shared = saved(filed.groupBy("at").agg(F.count("*").alias("n"), F.min("number").alias("number")).where("n > 1 and number < 2").select("at"), "shared-segments")
    met = saved(filed.join(shared, "at").select("digest").distinct(), "segment-sharers")
    few = met.count() <= BROADCAST_DIGESTS
    if few:
        rows = rows.join(F.broadcast(met), "digest", "left_semi")
    lines = rows.groupBy("digest", "line").agg(F.min("owner").alias("first"))
    if not few:
        lines = lines.join(met, "digest", "left_semi")
    return saved(lines.withColumn("id", F.monotonically_increasing_id()), "shared-segment-lines")


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", least_chars: int = 20) -> DataFrame:
    """Remove lines that an earlier document has too, as they are or one edit away.

    Returns every document with all its columns; ``text`` keeps its other lines in order, and
    ``n_lines`` and ``n_removed`` are added.  Documents are in the order of their keys.  A line
    that one document repeats stays once.  Lines under ``least_chars`` characters always stay, as
    do null texts.  A text that loses all its lines becomes empty; rows with equal keys count as one document.
    """
    digest = F.unhex(F.md5(F.col("line").cast("binary")))
    rows = documents.select(F.col(key).alias("owner"), F.explode(F.split("text", "\n", -1)).alias("line")).where(F.length("line") >= least_chars)
    rows = rows.withColumn("digest", digest)
    # One row for each distinct line, summed up before it is shuffled, with hashes in place of the text.
    size = lambda less: F.length("line") - less
    keys = [F.when(size(less) > 0, around(size(less), F.lit(less), *part)) for less in (0, 1) for part in halves(F.lit(0), size(less))]
    hashed = rows.select("owner", "digest", *(k.alias(name) for k, name in zip(keys, SEGMENTS, strict=True)))
    distinct = saved(hashed.groupBy("digest", *SEGMENTS).agg(F.min("owner").alias("first"), F.count("*").alias("n")), "lines")
    lines = sharing_lines(rows, distinct)
    firsts = lines.select("id", "first")
    links = near_lines(lines.select("id", "first", "line")).join(firsts, "id").join(firsts.toDF("other", "other_first"), "other")
    near = links.where("first <> other_first").select(F.when(F.col("first") > F.col("other_first"), F.col("id")).otherwise(F.col("other")).alias("id")).distinct()
    near = near.join(lines, "id").select("digest", F.lit(True).alias("near"))
    facts = distinct.join(near, "digest", "left").where("n > 1 or near")
    facts = saved(facts.select("digest", F.when(F.col("near"), None).otherwise(F.col("first")).alias("stays"), "n"), "repeated-lines")

    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    places = numbered.select("_row", F.col(key).alias("owner"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where(F.length("line") >= least_chars)
    total = distinct.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hit = join_group_facts(places.select("_row", "owner", "place", digest.alias("digest")), facts, "digest", "n", total).where("n is not null")
    again = F.col("place") > F.min("place").over(Window.partitionBy("_row", "digest"))
    gone = hit.withColumn("again", again).where("again or stays is null or owner <> stays").groupBy("_row").agg(F.collect_set("place").alias("_gone"))
    lined = numbered.join(gone, "_row", "left").withColumn("_lines", F.split("text", "\n", -1)).withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    kept = [text.alias(c) if c == "text" else F.col(c) for c in documents.columns if c not in ("n_lines", "n_removed")]
    return lined.select(*kept, F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
