"""Align the tokens that two tokenizers make of the same texts, and count linked tokens over a corpus.

Both cut a text into byte ranges, and mostly at the same places.  From a shared boundary
on, the end offsets of both are compared as whole stretches of growing length, so that long
runs of equal tokens are skipped at once.  Where the cuts differ, both sides are walked to
their next shared boundary; from there the comparison goes on at a new shift.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import saved, text_runs
from .packing import encoder, text_ids

#: What :func:`aligned` adds to a document's key.
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>, block long"
#: A pair of ids as one number: the first id times this, plus the second.
FIRST = 1 << 32


def uneven_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Groups of tokens between shared boundaries other than one token of each, as first and last token on both sides.

    ``a_ends`` and ``b_ends`` are ascending offsets that end alike; all tokens outside these groups are alike one to one.
    """
    a, b = a_ends.astype(np.int64), b_ends.astype(np.int64)
    a_bytes, b_bytes, a, b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i = j = 0
    groups = []
    while i < len(a):
        step = 1
        while step:
            if i + step <= len(a) and a_bytes.startswith(b_bytes[8 * j:8 * (j + step)], 8 * i) and j + step <= len(b):
                i, j, step = i + step, j + step, 2 * step
            else:
                step //= 2
        if i == len(a):
            break
        p, q = i, j
        while a[p] != b[q]:
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        groups.append((i, p, j, q))
        i, j = p + 1, q + 1
    return groups


class PieceIds(dict):
    """Token ids of a sentencepiece model by stretch of text, remembered for at most ``most`` stretches.

    As long as none of its tokens goes on with a blank or line end after other characters, texts can be
    cut there, and a repeated stretch is encoded once.  For other models a stretch is a whole text.
    """

    def __init__(self, model: bytes, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.most = SentencePieceProcessor(model_proto=model), most
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
        joined = any(re.search("[^▁]▁|\n", n) for n in names)
        self.cut = re.compile("(?s).+" if joined else r" +[^ \n]*|\n+[^ \n]*").findall
        self.blank = self.model.piece_to_id("▁")

    def __missing__(self, part: str) -> bytes:
        # The model puts a blank of its own before what it encodes.
        if part == " ":
            ids = [self.blank]
        else:
            ids = self.model.encode(part[1:]) if part[0] == " " else self.model.encode(part)[1:]
        if len(self) >= self.most:
            self.clear()
        self[part] = found = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, which starts with the blank that the model would add."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.cut(text))), np.int32)


def aligned(documents: DataFrame, vocabulary: str, model: str, key: str = "doc_id", block_bytes: int = 8 << 20) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every whole text with a blank before it.

    ``vocabulary`` (A) is a byte-level ``.tiktoken`` file and ``model`` (B) a sentencepiece model, both read by the
    calling process.  Token groups end where tokens of both end; two tokens link when their bytes overlap.
    ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``; ``pairs`` has each linked pair of ids once, as
    ``a * FIRST + b``, and ``times`` how often it is linked; ``block`` numbers stretches of about ``block_bytes``.

    A null or empty text has no tokens, nor has one that B changes; its counts are 0.  Every row gives a row,
    also repeated ones and those without a key; other columns are ignored.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast([open(path, "rb").read() for path in (vocabulary, model)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces = encoder(files.value[0]), PieceIds(files.value[1])
        sizes = [np.array([len(words.decode_single_token_bytes(i)) for i in range(words.n_vocab)]), np.array([*map(len, pieces.bytes)])]
        names = [f"{i}{mark}" for n, marks in ((len(sizes[0]), ",|"), (len(sizes[1]), ",;")) for i in range(n) for mark in marks]
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for row, data, offsets in text_runs(batch, "text"):
                tokens = []
                for start, end in zip(offsets, offsets[1:], strict=False):
                    text = " " + data[start:end].tobytes().decode()
                    b = pieces.encode(text) if end > start else np.zeros(0, np.int32)
                    same = len(b) and b"".join(map(pieces.bytes.__getitem__, b.tolist())) == text.encode()
                    tokens.append((np.array(text_ids(words, text), np.int32), b) if same else (b[:0], b[:0]))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, len(tokens)), *linked(tokens, sizes, names), pa.array(np.full(len(tokens), block))], fields)
                filled += len(data)
                if filled >= block_bytes:
                    block, filled = block + 1, 0

    texts = documents.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {ALIGNED}"
    fields = [f.split()[0] for f in schema.split(", ")]
    return texts.mapInArrow(align, schema).withColumnRenamed("key", key)


def linked(tokens: list[tuple[np.ndarray, np.ndarray]], sizes: list[np.ndarray], names: list[str]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` but the last, for the ids that both tokenizers give for each of some texts."""
    n_a, n_b = (np.array([len(t[k]) for t in tokens]) for k in (0, 1))
    a, b = (np.concatenate([t[k] for t in tokens]).astype(np.int64) for k in (0, 1))
    a_ends, b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    # Texts end alike on both sides, so all of them are aligned as one.
    uneven = np.array(uneven_groups(a_ends, b_ends), np.int64).reshape(-1, 4)
    a_last, b_last = (closing(n, uneven[:, k], uneven[:, k + 1]) for n, k in ((len(a), 0), (len(b), 2)))
    a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
    # Written in order, a group's A tokens come after all tokens of the groups before, then its B tokens.
    written = np.zeros(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.concatenate([[0], b_at + 1])[np.cumsum(a_last) - a_last]] = 2 * a + a_last
    written[np.arange(len(b)) + (a_at + 1)[np.cumsum(b_last) - b_last]] = 2 * (len(sizes[0]) + b) + b_last
    text_ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
    groups = ["".join(map(names.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(text_ends, text_ends[1:], strict=False)]
    # An A token links with all B tokens from the one of its first byte to the one of its last.
    last = np.searchsorted(b_ends, a_ends)
    first = np.concatenate([[0], last[:-1] + a_last[:-1]])[:len(a)]
    links = last - first + 1
    b_linked = np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)
    text = np.repeat(np.repeat(np.arange(len(tokens)), n_a), links)
    found, times = np.unique((text * len(sizes[0]) + np.repeat(a, links)) * len(sizes[1]) + b[b_linked], return_counts=True)
    of_text, pair = np.divmod(found, len(sizes[0]) * len(sizes[1]))
    pair = pair // len(sizes[1]) * FIRST + pair % len(sizes[1])
    bounds = np.searchsorted(of_text, np.arange(len(tokens) + 1)).astype(np.int32)
    per_text = lambda ends, n: np.diff(np.searchsorted(ends, np.concatenate([[0], np.cumsum(n)])))
    counts = [n_a, n_b, per_text(a_at, n_a), np.bincount(text, minlength=len(tokens))]
    return [*map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, pair), pa.ListArray.from_arrays(bounds, times.astype(np.int32))]


def closing(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``n`` tokens end a group: all but those from ``first`` to before ``last`` of an uneven one."""
    inside = np.zeros(n + 1, np.int8)
    inside[first] += 1
    inside[last] -= 1
    return np.cumsum(inside[:n]) == 0


def with_corpus_counts(links: DataFrame) -> DataFrame:
    """Rows of :func:`aligned` with what their linked pairs count in the whole corpus, in place of the pairs.

    A pair counts once for every row that has it linked.  ``count_sum`` adds up the counts of a row's links, and
    ``n_best`` tells how many links have the highest count of their A token; ties count too.  Other columns stay.

    Each block of rows asks for its own distinct pairs only, so neither a table of all pairs nor one common
    pair comes together in a task.
    """
    rows = saved(links, "aligned-texts")
    asked = saved(rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("rows")), "pairs-of-blocks")
    counts = asked.groupBy("pair").agg(F.sum("rows").alias("rows"))
    # One A token has at most as many pairs as B has tokens.
    best = F.max("rows").over(Window.partitionBy(F.shiftright("pair", 32))) == F.col("rows")
    told = asked.select("block", "pair").join(counts.withColumn("best", best), "pair")
    kept = [c for c in rows.columns if c not in ("pairs", "times", "block")]

    def look_up(block: pa.Table, known: pa.Table) -> pa.Table:
        block, known = block.combine_chunks(), known.sort_by("pair")
        pairs, rows, good = (known.column(c).to_numpy() for c in ("pair", "rows", "best"))
        sums, best = [], []
        for batch in block.select(["pairs", "times"]).to_batches(max_chunksize=1000):
            of, n = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, of.flatten().to_numpy())
            ends = np.cumsum([0, *of.value_lengths().to_pylist()])
            for to, value in ((sums, rows[at]), (best, good[at])):
                to.append(np.diff(np.concatenate([[0], np.cumsum(n.astype(np.int64) * value)])[ends]))
        added = {"n_best": best, "count_sum": sums}
        return pa.table({c: block.column(c) for c in kept} | {c: np.concatenate([*v, np.zeros(0, np.int64)]) for c, v in added.items()})

    schema = StructType([rows.schema[c] for c in kept]).add("n_best", "long").add("count_sum", "long")
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(look_up, schema)
