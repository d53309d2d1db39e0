"""Tokens of two vocabularies against their libraries, and links between them against brute force, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from shelfwatch.llm import alignment, word_bpe
from shelfwatch.llm.packing import encoder, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
PARTS = [*"aAbB'sΣςİıǅßéé漢字🙂\x00\x1c\x85\xa0 　\n\t<|>12٣½ª_-!?.", "the ", "ing ", "  ", "\n\n", " \n", "token", "Über", "<|startoftext|>", "<|endoftext|>", "</s>", "'LL"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 150))) for _ in range(120)]
    return [None, "", " ", "a▁b", "ab" * 5000 + " x", "a" + " " * 300 + "b", *made, *made[:9]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, one of them without a key, and columns whose names the operators use themselves."""
    rows = [(i or None, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, groups string").repartition(4)


def test_word_tokens_equal_the_library(documents, texts):
    library = tokenizers.Tokenizer.from_file(WORDS)
    got = word_bpe.decoded(word_bpe.encoded(documents, WORDS), WORDS).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"] or 0] or "", add_special_tokens=False).ids
        assert (row["ids"], row["text"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert word_bpe.decoded(word_bpe.encoded(documents.limit(0), WORDS), WORDS).count() == 0


def test_remembered_words_may_run_out():
    with open(WORDS, encoding="utf-8") as f:
        rules = f.read()
    few, many = word_bpe.WordPieces(rules, most_words=2), word_bpe.WordPieces(rules)
    text = "one two three Two, one! three-four one".encode()
    assert few.encode(text).tolist() == many.encode(text).tolist()


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends, strict=False))


def test_links_equal_brute_force(documents, texts):
    with open(BYTES, "rb") as f:
        first = encoder(f.read())
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    as_bytes = lambda p: bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", p)) else p.replace("▁", " ").encode()
    links, expected = [], []
    for text in texts:
        links.append(Counter())
        expected.append((0, 0, 0, 0, ""))
        a, b = first.encode_ordinary(f" {text}"), second.encode(text or "")
        b_bytes = [as_bytes(second.id_to_piece(i)) for i in b]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            continue
        a_spans, b_spans = spans([first.decode_single_token_bytes(i) for i in a]), spans(b_bytes)
        shared = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        within = lambda ids, at, start, end: ",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end)
        groups = [f"{within(a, a_spans, s, e)}|{within(b, b_spans, s, e)}" for s, e in zip([0, *shared], shared, strict=False)]
        j = 0
        for i, (start, end) in zip(a, a_spans, strict=True):
            while b_spans[j][1] <= start:
                j += 1
            for k in range(j, len(b)):
                if b_spans[k][0] >= end:
                    break
                links[-1][i, b[k]] += 1
        expected[-1] = (len(a), len(b), len(shared), links[-1].total(), ";".join(groups))
    rows = Counter(pair for found in links for pair in found)
    best: Counter = Counter()
    for (i, _), n in rows.items():
        best[i] = max(best[i], n)

    got = alignment.with_corpus_counts(alignment.aligned(documents, BYTES, PIECES, block_bytes=3000)).collect()
    assert len(got) == len(texts)
    for row in got:
        found = links[row["doc_id"] or 0]
        counts = (sum(n for pair, n in found.items() if rows[pair] == best[pair[0]]), sum(n * rows[pair] for pair, n in found.items()))
        assert tuple(row)[1:] == (*expected[row["doc_id"] or 0], *counts)
    assert alignment.with_corpus_counts(alignment.aligned(documents.limit(0), BYTES, PIECES)).count() == 0


def test_very_long_runs_of_blanks(spark):
    text = "a" + " " * 1_000_000 + "<|endoftext|> b"
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), BYTES).collect()
    assert sum(p["length"] for p in pieces) == len(library.encode(text, add_special_tokens=False).ids) + 1
    row = alignment.aligned(spark.createDataFrame([(1, text)], "doc_id long, text string"), BYTES, PIECES).first()
    library.encode_special_tokens = True
    assert row["n_a"] == len(library.encode(f" {text}", add_special_tokens=False).ids)
