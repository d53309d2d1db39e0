"""Remove byte strings that occur more than once in a corpus, with suffix sorting.

Every string of ``length`` bytes picks the smallest-hashed gram of half its length, so equal
strings pick equal grams.  Strings whose gram occurs once can't repeat, and neighbouring strings
with the same gram and the same surroundings elsewhere repeat as a whole.  What is left,
the edges of repeated passages, is suffix-sorted gram by gram: strings that repeat there
stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import marked_shared, only_shared, saved, text_runs
from .shingles import span_hashes
from .suffixes import suffix_order

#: Gram, contents, document (key and text hash), first and last start of the strings, place of the gram.
STARTS = "gram long, salt long, shared boolean, same long, doc long, sum long, low int, high int, at int"


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    done, size = values, 1
    while size * 2 <= width:
        done = np.minimum(done[:-size], done[size:])
        size *= 2
    return np.minimum(done[:len(values) - width + 1], done[width - size:]) if width > size else done


def string_groups(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``length``-byte strings that pick the same gram: text number, first start, last start, gram place, gram hash, content hash."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    if len(data) < length:
        return none
    size = length // 2
    at = np.arange(len(data) - size + 1)
    grams = span_hashes(data, at, at + size)
    bits = np.uint64(max(20, len(data).bit_length()))
    picked = smallest_in_window(grams >> bits << bits | at.astype(np.uint64), length - size + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[:len(picked)] - at[:len(picked)] >= length)
    if not len(starts):
        return none
    picked = picked[starts].astype(np.int64)
    new = np.concatenate([[True], (picked[1:] != picked[:-1]) | (text[starts[1:]] != text[starts[:-1]])])
    low, high = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    return text[low], low, high, picked[new], grams[picked[new]], span_hashes(data, low, high + length)


def repeated_starts(texts: list[bytes], cores: list[tuple[int, int]], length: int) -> list[tuple[int, int, int]]:
    """Starts of ``length``-byte strings that occur twice in ``texts``, as ``(text, first, last)``.

    Every string of a text contains its core, the bytes ``(from, upto)``.  Equal strings have equal cores
    at the same place, so a core is sorted as one symbol and bytes are only compared around it.
    """
    symbols: list[int] = []
    where: list[int] = []
    first: list[int] = []
    names: dict[bytes, int] = {}
    for number, (t, (low, high)) in enumerate(zip(texts, cores, strict=True)):
        first.append(len(symbols))
        symbols += [x + 1 for x in t[:low]]
        symbols.append(names.setdefault(t[low:high], 257 + len(names)))
        symbols += [x + 1 for x in t[high:]]
        symbols.append(0)
        where += [number] * (len(symbols) - len(where))
    hit, last = set(), None
    for i in suffix_order(symbols):
        text = texts[where[i]]
        start = i - first[where[i]]  # no string starts behind its core, so symbols and bytes count alike
        if start + length <= len(text):
            string = text[start:start + length]
            if last is not None and last[1] == string:
                hit |= {last[0], i}
            last = i, string
    runs: list[list[int]] = []
    for i in sorted(hit):
        if runs and runs[-1][2] == i - 1 and runs[-1][0] == where[i]:
            runs[-1][2] = i
        else:
            runs.append([where[i], i, i])
    return [(t, a - first[t], b - first[t]) for t, a, b in runs]


def identified(documents: DataFrame, key: str) -> DataFrame:
    """Documents as ``doc, sum, text``; key and text hash find a row again, and equal rows have equal results."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col(key).cast("long").alias("id"), text.alias("text")).select("id", F.coalesce("id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("sum"), "text")


def repeated_strings(documents: DataFrame, length: int = 200, key: str = "doc_id", group_rows: int = 200) -> DataFrame:
    """All starts of ``length``-byte strings that also start elsewhere, as ranges ``doc, sum, low, high``.

    Strings whose gram has more than ``group_rows`` different surroundings are told apart by the
    gram's distance from their start: ranges of distances are halved, and the bytes that all strings
    of a range have in common are their new gram, until it is rare enough to sort in one task.  Equal
    strings have their gram at the same distance, so they stay together and no occurrence is left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, sums = (b.column(c).to_numpy() for c in ("doc", "sum"))
            for row, data, offsets in text_runs(b, "text"):
                text, low, high, at, gram, same = string_groups(data, offsets, length)
                order, salt, shared = marked_shared(gram.view(np.int64))
                text, low, high, at, gram, same = (x[order] for x in (text, low, high, at, gram, same))
                base = offsets[text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram.view(np.int64), salt, shared, same.view(np.int64), ids[row + text], sums[row + text], *((x - base).astype(np.int32) for x in (low, high, at)))],
                                                 ["gram", "salt", "shared", "same", "doc", "sum", "low", "high", "at"])

    spark = documents.sparkSession
    texts = identified(documents, key).drop("id")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = texts.mapInArrow(scan, STARTS).repartition(tasks, "gram", "salt").sortWithinPartitions("gram").mapInArrow(only_shared, STARTS)
    found = saved(found.drop("salt", "shared"), "shared-grams")
    one = F.min(F.struct("doc", "sum", "low", "high", "at")).alias("one")
    kinds = saved(found.groupBy("gram", "same").agg(F.count("*").alias("n"), one), "surroundings")
    # Equal surroundings: every string in them repeats.
    again = kinds.where("n > 1").select("gram", "same", F.lit(True).alias("again"), "n")
    whole = found.join(again, ["gram", "same"]).select("doc", "sum", "low", "high")
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    edges = kinds.join(mixed, "gram").select("gram", "one.*")

    wanted = edges.groupBy("doc", "sum").agg(F.collect_list(F.struct("gram", "low", "high", "at")).alias("edges"))
    slices = wanted.join(texts, ["doc", "sum"]).select("doc", "sum", "text", F.explode("edges").alias("e"))
    slices = slices.select("doc", "sum", "e.*", F.expr(f"substring(text, e.low + 1, e.high - e.low + {length})").alias("text"))
    waiting, ranges = saved(slices.distinct(), "edges-0"), [whole]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        def settle() -> pa.RecordBatch:
            cores = [(r["at"] - r["near"] - r["low"], r["at"] - r["far"] - r["low"] + length) for r in held]
            runs = repeated_starts([r["text"] for r in held], cores, length)
            return pa.RecordBatch.from_pydict({"doc": [held[t]["doc"] for t, *_ in runs], "sum": [held[t]["sum"] for t, *_ in runs], "low": [held[t]["low"] + a for t, a, _ in runs], "high": [held[t]["low"] + b for t, _, b in runs]},
                                              schema=pa.schema([("doc", pa.int64()), ("sum", pa.int64()), ("low", pa.int32()), ("high", pa.int32())]))
        for b in batches:
            for r in b.to_pylist():
                if size > 50_000 and r["gram"] != held[-1]["gram"]:
                    yield settle()
                    held, size = [], 0
                held.append(r)
                size += len(r["text"])
        if held:
            yield settle()

    # Starts lie ``near`` to ``far`` bytes before the gram.
    waiting, turn = waiting.withColumns({"near": F.lit(0), "far": F.lit(length - length // 2)}), 0
    while True:
        turn += 1
        crowd = saved(waiting.groupBy("gram").agg(F.count("*").alias("crowd")), f"crowds-{turn}")
        few = waiting.join(crowd.where(F.col("crowd").between(2, group_rows)).select("gram"), "gram").select("doc", "sum", "gram", "low", "high", "at", "near", "far", "text")
        ranges.append(few.repartition(tasks, "gram").sortWithinPartitions("gram").mapInArrow(sort, "doc long, sum long, low int, high int"))
        many = crowd.where(F.col("crowd") > group_rows)
        if many.isEmpty():
            break
        middle = F.floor((F.col("near") + F.col("far")) / 2).cast("int")
        both = F.array(F.struct(F.col("near").alias("near"), middle.alias("far")), F.struct((middle + 1).alias("near"), F.col("far").alias("far")))
        halves = waiting.join(many.select("gram"), "gram", "left_semi").withColumn("h", F.explode(both))
        halves = halves.withColumns({"a": F.greatest("low", F.col("at") - F.col("h.far")), "b": F.least("high", F.col("at") - F.col("h.near"))}).where("a <= b")
        part = F.expr(f"substring(text, a - low + 1, b - a + {length})")
        core = F.expr(f"substring(text, at - h.near - low + 1, h.near - h.far + {length})")
        halves = halves.select(F.xxhash64("gram", "h", core).alias("gram"), "doc", "sum", F.col("a").alias("low"), F.col("b").alias("high"), "at", "h.near", "h.far", part.alias("text"))
        halves = saved(halves, f"halves-{turn}")
        alike = saved(halves.groupBy("gram", "near", "far", "text").agg(F.count("*").alias("n"), one), f"alike-{turn}")
        ranges.append(halves.join(alike.where("n > 1").select("gram", "text"), ["gram", "text"], "left_semi").select("doc", "sum", "low", "high"))
        waiting = saved(alike.select("one.*", "gram", "near", "far", "text"), f"edges-{turn}")
    out = ranges[0]
    for r in ranges[1:]:
        out = out.union(r)
    return out


def without_repeats(documents: DataFrame, length: int = 200, key: str = "doc_id") -> DataFrame:
    """Every document without the bytes that repeated strings of ``length`` bytes cover.

    Texts are UTF-8 bytes, null counts as empty, and strings never cross documents.  All occurrences
    go, overlaps included, judged on the input.  Returns ``doc_id, n_bytes, n_removed, spans, kept``:
    ``spans`` are the removed ranges ``(from, upto)``, ``kept`` the remaining bytes.  Rows that are equal in
    key and text are occurrences of each other; other columns are ignored.
    """
    ranges = repeated_strings(documents, length, key)
    per_doc = ranges.groupBy("doc", "sum").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                spans, kept = [], []
                for text, found in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist(), strict=True):
                    own: list[list[int]] = []
                    for low, high in sorted((r["low"], r["high"] + length) for r in found or []):
                        if own and low <= own[-1][1]:
                            own[-1][1] = max(own[-1][1], high)
                        else:
                            own.append([low, high])
                    edges = [0, *(x for s in own for x in s), len(text)]
                    kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
                    spans.append([{"from": a, "upto": z} for a, z in own])
                size = pa.array([len(t) for t in part.column("text").to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), size, pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("upto", pa.int64())]))), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    joined = identified(documents, key).join(per_doc, ["doc", "sum"], "left").select("id", "text", "ranges")
    done = joined.mapInArrow(remove, "id long, n_bytes long, spans array<struct<from:long,upto:long>>, kept binary")
    return done.select(F.col("id").alias(key), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "spans", "kept")


def repeat_digest(documents: DataFrame, length: int = 200, key: str = "doc_id") -> DataFrame:
    """What :func:`without_repeats` removes of each document, with a digest of what is left."""
    done = without_repeats(documents, length, key)
    return done.select(key, "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
