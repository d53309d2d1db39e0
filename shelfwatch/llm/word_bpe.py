"""Encode texts with a word-based BPE vocabulary, and turn ids back into text.

Such a vocabulary drops white space, so that no token spans two words.  Every distinct
word is merged once in a task: an array holds the ranks of all adjacent pairs of its
parts, the least rank tells which boundary goes next, and only the ranks beside it
are looked up again.  A text is then a series of known words.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .common import text_runs

#: Rank of a pair that never merges.
NEVER = 1 << 60
#: Scanning all ranks is fast for short words only; longer ones keep their pairs in a heap.
SHORT = 200
#: How such a vocabulary splits a word of ASCII characters in lower case.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+").findall


class WordPieces(dict):
    """Token ids by word, as the bytes of 32-bit numbers; a word that is missing is merged when it is asked for.

    ``vocabulary`` is the text of a tokenizer's JSON file.  At most ``most_words`` words are
    remembered; then the memory starts anew.
    """

    def __init__(self, vocabulary: str, most_words: int = 300_000):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model = spec["model"]
        if spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("the vocabulary must mark word ends and have no decoder of its own")
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.merged = [self.ids[a + b] for a, b in pairs]
        rules = Tokenizer.from_str(vocabulary)
        self.normalized, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.most_words = most_words
        # Each byte has a character of its own in the vocabulary; printable ones stand for themselves.
        self.first = {c: self.ids[c] for c in self.ids if len(c) == 1}
        self.last = {c: self.ids[c + self.end] for c in self.first}
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        text = word.decode()
        plain = text.isascii() and text.isprintable() and "<|" not in text
        self[word] = found = b"".join([self.piece(p) for p in ASCII_PARTS(text.lower())] if plain else self.parts(text))
        return found

    def parts(self, text: str) -> Iterator[bytes]:
        """Ids of a word of any characters, by the vocabulary's own rules; marks in it are ids of their own."""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                yield array("i", [self.special[part]]).tobytes()
            elif part:
                yield from (self.piece(p) for p, _ in self.split(self.normalized(part)))

    def piece(self, piece: str) -> bytes:
        """Ids of a piece of a word, merged once as long as it is remembered."""
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= self.most_words:
                self.pieces.clear()
            ids = self.merge([*map(self.first.__getitem__, piece[:-1]), self.last[piece[-1]]])
            self.pieces[piece] = found = array("i", ids).tobytes()
        return found

    def merge(self, parts: list[int]) -> list[int]:
        """The ids that are left of ``parts`` when the pair of the least rank merges for as long as there is one."""
        if len(parts) > SHORT:
            return self.merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] = self.merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for a long word: a heap finds the least rank, and links skip merged parts."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = lambda i: self.ranks.get((parts[i], parts[after[i]]), NEVER) if after[i] < len(parts) else NEVER
        waiting = [(r, i) for i in range(len(parts)) if (r := rank(i)) != NEVER]
        heapq.heapify(waiting)
        while waiting:
            least, i = heapq.heappop(waiting)
            if parts[i] is None or rank(i) != least:
                continue  # one of the two has merged meanwhile
            gone = after[i]
            parts[i], parts[gone], after[i] = self.merged[least], None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and (r := rank(at)) != NEVER:
                    heapq.heappush(waiting, (r, at))
        return [p for p in parts if p is not None]

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole text in UTF-8."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.int32)


def encoded(documents: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Token ids of every whole text, as ``(key, ids)``; ids equal those of the tokenizers library without added marks.

    ``vocabulary`` is the path of a tokenizer's JSON file that the calling process can read.
    A null text counts as empty and has no ids.  Every row gives a row, also repeated ones and those
    without a key; an empty table gives an empty one.  Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        rules = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPieces(rules.value)
        for b in batches:
            for row, data, offsets in text_runs(b, "text"):
                ids = [words.encode(data[a:z].tobytes()) for a, z in zip(offsets, offsets[1:], strict=False)]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([b.column("key").slice(row, len(ids)), pa.ListArray.from_arrays(bounds, np.concatenate(ids))], ["key", "ids"])

    texts = documents.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with the ``text`` that each row's ``ids`` stand for: their tokens, word ends marked, with a blank between them.

    Marks such as an end of text are kept.  Rows without ids, or with null ones, have an empty text.
    """
    with open(vocabulary, encoding="utf-8") as f:
        rules = tokens.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(rules.value)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        for b in (whole.slice(row, 500) for whole in batches for row in range(0, whole.num_rows, 500)):
            texts = [" ".join(map(names.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else "" for ids in b.column("ids")]
            yield b.append_column("text", pa.array(texts, pa.string()))

    plain = tokens.drop("text")
    return plain.mapInArrow(decode, StructType([*plain.schema, StructField("text", StringType())]))
