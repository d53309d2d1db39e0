"""Pack token sequences of documents into as few fixed-length training sequences as possible.

Documents are dealt to partitions, and each is packed by best-fit decreasing.  A lower
bound from dual feasible functions tells how many sequences a partition needs at
least.  Partitions that used more give their loosest sequences back; those documents
are dealt anew and packed again, until the bounds certify the count or it stops falling.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved

#: How this vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From this length, a run of blanks may be too much for the tokenizer's own search.
LONG_BLANKS = 50_000
PIECES = "key long, piece int, start long, length long, ids_crc32 long"


def encoder(ranks: bytes):
    """The tokenizer for the lines of a ``.tiktoken`` file; an end-of-text mark in a text is one token."""
    import tiktoken

    table = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={"<|endoftext|>": len(table)})


def text_ids(tokens, text: str, marks: bool = False) -> list[int]:
    """The ids of a text; with ``marks``, an end-of-text mark in it is one token.

    The tokenizer's own search for words breaks off at very long runs of blanks; such texts are split here.
    """
    if len(text) < LONG_BLANKS or not regex.search(rf"\s{{{LONG_BLANKS}}}", text):
        return tokens.encode(text, allowed_special="all") if marks else tokens.encode_ordinary(text)
    ids = []
    for n, part in enumerate(text.split("<|endoftext|>") if marks else [text]):
        ids += [tokens.eot_token] * (n > 0)
        ids += [i for word in regex.findall(SPLIT, part) for i in tokens._encode_single_piece(word)]
    return ids


def token_pieces(documents: DataFrame, vocabulary: str, key: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Tokenize whole texts, close each with id 0, and cut only those over ``capacity``.

    ``vocabulary`` is the path of a ``.tiktoken`` file that the calling process can
    read.  All pieces of a document but the first are full.  Null texts count as empty.
    """
    with open(vocabulary, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        tokens = encoder(ranks.value)
        for b in batches:
            rows = []
            for doc, text in zip(b["key"], b["text"], strict=True):
                ids = np.array([*text_ids(tokens, text or "", marks=True), 0], "<u4")
                head = len(ids) % capacity or capacity
                edges = [0, *range(head, len(ids) + 1, capacity)]
                rows += [(doc, i, a, z - a, zlib.crc32(ids[a:z].tobytes())) for i, (a, z) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text")).mapInPandas(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``lengths``, the best of a family of dual feasible functions.

    For each limit, pieces over ``capacity - limit`` count as a whole bin, those below
    the limit as nothing, and those between by their length; pieces over half a bin can't share one.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    mass = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    limit = np.arange(capacity // 2 + 1)
    huge = number[-1] - number[capacity - limit]
    big = number[capacity - limit] - number[capacity // 2]
    big_mass = mass[capacity - limit] - mass[capacity // 2]
    small = mass[capacity // 2] - np.where(limit > 0, mass[limit - 1], 0)
    return int((huge + big + np.maximum(0, -((big * capacity - big_mass - small) // capacity))).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first, each into the fullest bin that still has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, rooms, opened = [[] for _ in range(capacity + 1)], 0, 0  # rooms: bit r is set if a bin has r free
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        if fitting := rooms >> n:
            free = n + (fitting & -fitting).bit_length() - 1
            own = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            own, free, opened = opened, capacity, opened + 1
        bins[i], offsets[i] = own, capacity - free
        if free > n:
            room[free - n].append(own)
            rooms |= 1 << (free - n)
    return bins, offsets


def filler(turn: int, last: bool, capacity: int):
    """The packing of one partition; ``again`` marks pieces that it gives back."""
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("uid")
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        gap = len(filled) > fewest_bins(lengths, capacity)
        loose = filled < capacity if gap else filled <= filled.min()
        number = (turn << 58) + (int(rows["part"].iloc[0]) << 32)
        return rows.assign(sequence_id=number + bins, offset=offsets, again=loose[bins] & (not last)).drop(columns="part")

    return fill


def pack(pieces: DataFrame, capacity: int = 2048, partition_rows: int = 100_000, most_rounds: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    A partition holds about ``partition_rows`` pieces.  Sequences that are not full, in
    partitions above their bound and each partition's last one, are packed again with those of others.
    """
    names = pieces.columns
    table = saved(pieces.withColumn("uid", F.monotonically_increasing_id()), "pieces")
    base = table.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    full = table.where(F.col("length") == capacity).select(*names, F.col("uid").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest = full, table.where(F.col("length") < capacity)
    waiting = rest.count()
    for turn in range(1, most_rounds + 1):
        groups = max(1, -(-waiting // partition_rows))
        last = turn == most_rounds or groups == 1

        dealt = rest.withColumn("part", F.pmod(F.xxhash64("uid", F.lit(turn)), F.lit(groups)))
        packed = saved(dealt.groupBy("part").applyInPandas(filler(turn, last, capacity), f"{base}, sequence_id long, offset long, again boolean"), f"packed-{turn}")
        done = done.union(packed.where("not again").select(*names, "sequence_id", "offset"))
        if last:
            return done
        rest = packed.where("again").select(*names, "uid")
        waiting = rest.count()
    return done


def packed_documents(documents: DataFrame, vocabulary: str, key: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their place in the training sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Repeated
    rows are packed each for itself; columns other than the key and ``text`` are ignored.
    """
    return pack(token_pieces(documents, vocabulary, key, capacity), capacity).withColumnRenamed("key", key)
