"""Mix document sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a shuffled order and cut into blocks of
equal word counts.  Slot ``i`` of the schedule goes to the source in whose share
of [0, 1) the fractional part of ``i`` times the golden ratio falls, so at any
length the sources stay close to their weights.  The n-th slot of a source takes
its n-th block; a source that is wanted more often starts over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

GOLDEN = (math.sqrt(5) - 1) / 2
#: Running totals are summed over LEAVES groups in two steps, so that one large source uses many tasks.
FAN = 128
LEAVES = FAN * FAN
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def running_start(rows: DataFrame, group: str, leaf: Column, order: list[str], amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the group's earlier rows.

    ``leaf`` maps a row to 0 .. LEAVES-1, in line with ``order``.  A group's rows
    are summed leaf by leaf, and no window covers more than FAN leaves or one leaf's rows.
    """
    rows = rows.withColumn("_leaf", leaf.cast("int"))
    sums = rows.groupBy(group, "_leaf").agg(F.sum(amount).alias("_sum")).withColumn("_top", F.floor(F.col("_leaf") / FAN))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    tops = sums.groupBy(group, "_top").agg(F.sum("_sum").alias("_all"))
    tops = tops.select(group, "_top", F.coalesce(F.sum("_all").over(before(group).orderBy("_top")), F.lit(0)).alias("_above"))
    inside = F.coalesce(F.sum("_sum").over(before(group, "_top").orderBy("_leaf")), F.lit(0))
    starts = sums.withColumn("_inside", inside).join(tops, [group, "_top"]).select(group, "_leaf", (F.col("_above") + F.col("_inside")).alias("_base"))
    own = F.coalesce(F.sum(amount).over(before(group, "_leaf").orderBy(*order)), F.lit(0))
    return rows.withColumn("_own", own).join(starts, [group, "_leaf"]).withColumn("start", F.col("_base") + F.col("_own")).drop("_leaf", "_own", "_base")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Target words for each source: ``sizes(source, source_size)`` gets ``number`` and ``target``.

    Sources in code point order, null last, weigh 1, 2, 3 and so on again.  They
    share the sum of all sizes; no target exceeds ``most_repeats`` times its
    source's size, and what is cut goes to the others by weight.  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    s = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", F.pmod("number", F.lit(3)) + 1.0)
    s = s.withColumn("most", F.col("source_size") * float(most_repeats)).withColumn("level", F.col("most") / F.col("weight"))
    # Those that are full first, in the order in which a rising common level fills them.
    rising = Window.orderBy("level", "number")
    full = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    s = s.withColumn("even", (total - full) / rest)
    settled = F.first(F.when(F.col("even") <= F.col("level"), F.col("even")), ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.withColumn("target", F.coalesce(F.col("weight") * settled, F.col("most"))).select("source", "source_size", "number", "target")


def mix_schedule(documents: DataFrame, key: str = "doc_id", block_words: int = 1024, seed: int = 17, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(taken, sized)``.

    ``taken`` has a row for each slot and document: ``slot, row, words``, the words
    that the slot takes of the document.  ``sized`` has every document once with
    ``row`` (a number of its own, from the column ``row`` if one is named), its key, ``size``, ``source_size`` and ``target``.
    A source gets its target to the word, and no document is taken more often than its source is repeated.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs = saved(documents.select(F.col(key).alias("key"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), number.alias("row")), "mix-sizes")
    targets = saved(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    sized = docs.join(targets, docs["source"].eqNullSafe(targets["source"])).drop("source")
    shuffled = sized.where("size > 0").withColumn("order", F.xxhash64("key", F.lit(seed)))
    leaf = F.shiftrightunsigned("order", 64 - int(math.log2(LEAVES)))
    placed = running_start(shuffled, "number", leaf, ["order", "row"], "size")
    # A document's words by block: it may start in one block and end in a later one.
    pieces = placed.select("row", "number", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    low, high = F.greatest("start", F.col("block") * block_words), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("row", "number", "block", low.alias("low"), high.alias("high"))

    blocks, whole = F.ceil(F.col("source_size") / block_words), F.floor(F.col("target") / F.col("source_size"))
    rest = F.floor(F.col("target") - whole * F.col("source_size"))
    wanted = targets.where("target >= 1").withColumn("blocks", blocks).withColumn("slots", whole * F.col("blocks") + F.ceil(rest / block_words))
    needed, sources = wanted.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    # The counts of golden-ratio points in an interval are off by a logarithm of their number at most.
    spare = 4 + 2 * math.ceil(math.log2(needed + 2))
    length = needed + spare * sources
    share = Window.orderBy("number")
    wanted = wanted.withColumn("upto", F.sum(F.col("slots") + spare).over(share) / float(max(length, 1))).withColumn("from", F.coalesce(F.lag("upto").over(share), F.lit(0.0)))
    cells = 4096
    last = F.least(F.floor(F.col("upto") * cells), F.lit(cells - 1))
    shares = wanted.withColumn("cell", F.explode(F.sequence(F.least(F.floor(F.col("from") * cells), last), last)))
    # Two terms, as a double can't hold the fraction of a large product.
    high_part, low_part = F.floor(F.col("id") / (1 << 20)), F.pmod("id", F.lit(1 << 20))
    point = F.pmod(high_part * ((GOLDEN * (1 << 20)) % 1) + low_part * GOLDEN, F.lit(1.0))
    slots = documents.sparkSession.range(length).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * cells).alias("cell"), F.lit(1).alias("one"))
    slots = slots.join(shares, "cell").where("point >= from and point < upto").select("slot", "one", "number", "blocks", "source_size", "target")
    ranked = running_start(slots, "number", F.floor(F.col("slot") * (LEAVES / float(max(length, 1)))), ["slot"], "one")
    turn = ranked.withColumn("block", F.pmod("start", F.col("blocks"))).withColumn("done", F.floor(F.col("start") / F.col("blocks")) * F.col("source_size"))
    words = F.least(F.col("high"), F.floor("target") - F.col("done")) - F.col("low")
    taken = turn.select("slot", "number", "block", "done", "target").join(pieces, ["number", "block"]).withColumn("words", words.cast("long")).where("words > 0")
    return taken.select("slot", "row", "words"), sized


def mixed_sizes(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    Null and empty texts have size 0 and are never taken; repeated rows count each
    for itself.  Columns other than the key, ``source`` and ``text`` are ignored.
    """
    taken, sized = mix_schedule(documents, key)
    sums = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(sums, "row", "left").select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row for each time that the mix takes a document.

    The one document that a source's target cuts through counts as taken if most of its words are.
    Each row counts for itself, also if its key is null or another row has it too.
    """
    numbered = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    taken, sized = mix_schedule(numbered, key, row="_row")
    sums = taken.groupBy("row").agg(F.sum("words").alias("taken")).join(sized.select("row", "size"), "row")
    times = sums.select(F.col("row").alias("_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")).where("_times > 0")
    return numbered.join(times, "_row").withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(documents.columns)
