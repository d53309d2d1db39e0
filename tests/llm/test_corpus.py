"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm import exact_dedup, language_id, line_dedup, ngram_join, packing, repeats, source_mix, url_rules, vector_search, warc_archive
from shelfwatch.llm.suffixes import suffix_order

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row long, keep long, component string"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and very long ones."""
    rng = random.Random(7)
    base, passage = prose(rng, 120), prose(rng, 70)
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in base.split()) for _ in range(12)]
    odd = [None, "", " \t\n", "one", "One", "two words", "x" * 20_000, prose(rng, 6000), "é ü 漢字 \U0001f600 <|endoftext|>"]
    shared = [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 30)}" for _ in range(6)]
    return [base, base, base.upper(), *near, *odd, None, "", *shared, *(prose(rng, 90) for _ in range(15))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with null languages and sources, and with columns whose names the operators use themselves."""
    rows = [(i, t, None, [None, "b", "a", "É"][i % 4], None, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 25))]
        assert suffix_order(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_exact_copies(documents, texts, empty):
    same: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        same.setdefault(t or "", []).append(i)
    got = {r["doc_id"]: r for r in exact_dedup.exact_copies(documents).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        group = same[t or ""]
        assert tuple(got[i])[1:] == (max(group), len(group), i == max(group), hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_dedup.exact_copies(empty).count() == 0


def test_exact_copies_of_many_blocks(spark):
    long = "ab" * 30_000
    rows = [(1, long), (2, long), (3, long[:-1] + "c"), (4, "c" + long[1:]), (5, long + "a")]
    got = {r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 4, 5: 5}


def test_repeated_strings(documents, texts, empty):
    length = 200
    bodies = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    got = {r["doc_id"]: r for r in repeats.without_repeats(documents).collect()}
    for i, b in enumerate(bodies):
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if count[b[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert got[i]["n_removed"] == sum(gone)
    assert repeats.repeat_digest(empty).count() == 0


def test_crowded_repeats_are_split(spark):
    """One short line between different words is no repeat, however many texts have it."""
    rng = random.Random(2)
    line = prose(rng, 25)[:120]
    rows = [(i, f"{prose(rng, 40)} {line} {prose(rng, 40)}") for i in range(60)]
    rows += [(100, rows[0][1][50:400]), (101, rows[0][1][60:390])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ranges = {(r["doc"], r["low"], r["high"]) for r in repeats.repeated_strings(frame, group_rows=5).collect()}
    assert {d for d, *_ in ranges} == {0, 100, 101}


def repeated_starts(rows: list[tuple[int, str]], length: int = 200) -> set[tuple[int, int]]:
    """All starts of strings that occur more than once, by counting every string."""
    count = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    return {(d, i) for d, t in rows for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1}


def found_starts(spark, rows: list[tuple[int, str]]) -> set[tuple[int, int]]:
    ranges = repeats.repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), group_rows=5).collect()
    return {(r["doc"], i) for r in ranges for i in range(r["low"], r["high"] + 1)}


def test_crowded_passages_are_whole(spark):
    """More texts than a group may have rows share a passage, each between words of its own."""
    rng = random.Random(8)
    passages = [prose(rng, 200)[:size] for size in (230, 420)]
    rows = [(i, f"{prose(rng, rng.randint(1, 40))} {passages[i % 2]} {prose(rng, rng.randint(1, 40))}") for i in range(40)]
    assert found_starts(spark, rows) == repeated_starts(rows)


def test_crowded_single_strings_stay(spark):
    """Texts of just one string, each from another place in a line that many longer texts have."""
    rng = random.Random(9)
    passage = prose(rng, 100)[:260]
    rows = [(i, f"{prose(rng, 30)}{passage[i:i + 215]}{prose(rng, 30)}") for i in range(0, 40, 4)]
    rows += [(100 + i, passage[i:i + 200]) for i in range(0, 60, 7)]
    assert found_starts(spark, rows) == repeated_starts(rows)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("block", [1_500_000, 400])
def test_near_duplicates(documents, texts, empty, block):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents, block_shingles=block).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_long_patterned_words_differ(spark):
    """Sums of powers are equal for such a word and its complement."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_lines_one_edit_apart(spark):
    rng = random.Random(3)
    lines = {"".join(rng.choice("abc") for _ in range(9)) for _ in range(3)}
    for b in sorted(lines):
        for _ in range(25):
            i = rng.randrange(9)
            lines |= {b[:i] + rng.choice("xyz") + b[i + 1:], b[:i] + rng.choice("xyz") + b[i:], b[:i] + b[i + 1:]}
    lines = sorted(lines)

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1 if len(a) == len(b) else any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    wanted = {(i, j) for j in range(len(lines)) for i in range(j) if near(lines[i], lines[j])}
    frame = spark.createDataFrame([(i, i, x) for i, x in enumerate(lines)], "id long, first long, line string")
    assert {tuple(sorted(r)) for r in line_dedup.near_lines(frame).collect()} == wanted
    crowded = {tuple(sorted(r)) for r in line_dedup.near_lines(frame, group_rows=3).collect()}
    assert crowded <= wanted and {b for _, b in crowded} == {b for _, b in wanted}


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_repeated_lines_go(spark, empty, monkeypatch, sent):
    monkeypatch.setattr(line_dedup, "BROADCAST_DIGESTS", sent)
    line, other = "a line that many documents have", "words that only this document has"
    rows = [(1, f"{line}\n{other}\nshort\n{line}"), (2, f"short\n{line}"), (3, line.replace("many", "manyy")), (4, None), (5, "")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"{line}\n{other}\nshort", 4, 1), 2: ("short", 2, 1), 3: ("", 1, 1), 4: (None, 0, 0), 5: ("", 1, 0)}
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_mix_reaches_its_targets(documents, texts, empty):
    got = source_mix.mixed_sizes(documents).collect()
    by_source: dict = {}
    for r in got:
        name = [None, "b", "a", "É"][r["doc_id"] % 4]
        size, target, taken = by_source.get(name, (r["source_size"], r["target"], 0))
        by_source[name] = size, target, taken + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(got) == len(texts)
    total, weight = sum(s for s, *_ in by_source.values()), {"a": 1, "b": 2, "É": 3, None: 1}
    full = {n for n, (s, t, _) in by_source.items() if abs(t - 3 * s) < 1e-6}
    rest = total - sum(3 * by_source[n][0] for n in full)
    for name, (size, target, taken) in by_source.items():
        assert abs(taken - target) <= 1
        if name not in full:
            assert target <= 3 * size and target == pytest.approx(rest * weight[name] / sum(w for n, w in weight.items() if n not in full))
    assert sorted(map(tuple, source_mix.mixed_sizes(documents).collect())) == sorted(map(tuple, got))
    assert source_mix.mixed_sizes(empty).count() == 0


def test_mix_takes_documents_without_key(spark):
    """Null and repeated keys: each row is taken as often as the schedule takes its own words."""
    rows = [(None if i % 3 else i % 2, f"{source}{i} " * 50, source) for source in "ab" for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter(r["text"] for r in source_mix.mixed_documents(frame).collect())
    # Of 1200 words, source a gets 400 and b the other 800.
    assert {s: sum(n for t, n in got.items() if t[0] == s) for s in "ab"} == {"a": 8, "b": 16}
    assert all(got[t] in (1, 2) for _, t, s in rows if s == "b")


def test_packing_round_trip(documents, texts, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = os.path.join(folder, "byte_bpe_50k.tiktoken")
    tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, places = {}, {}
    for r in packing.packed_documents(documents, vocabulary).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = np.array([*tokens.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 2048 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
    for filled in places.values():
        ends = np.cumsum([n for _, n in sorted(filled)])
        assert [o for o, _ in sorted(filled)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.packed_documents(empty, vocabulary).count() == 0


def test_bins_keep_to_their_bound():
    rng = np.random.default_rng(4)
    for top in (20, 60, 99):
        lengths = rng.integers(1, top, 3000)
        bins, _ = packing.best_fit(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert packing.fewest_bins(lengths, 100) <= len(set(bins)) <= packing.fewest_bins(lengths, 100) * 1.02 + 1
    assert packing.fewest_bins(np.array([51, 51, 51, 30]), 100) == 3


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    m = rng.normal(0, 0.2, (400, 8))
    m[50:120] = m[50]  # equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(m)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (950, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * m).astype(int)
    wanted = {(q, n + 1, v, -s) for q in range(0, 400, 50) for n, (s, v) in enumerate(sorted((-int(whole[q] @ whole[v]), v) for v in range(400) if v != q)[:5])}
    assert {tuple(r) for r in vector_search.top_matches(frame, "vec_id % 50 = 0", first_rows=20, block_rows=64).collect()} == wanted
    assert vector_search.top_matches(frame.where("false"), "vec_id % 50 = 0").count() == 0


def test_repeated_vectors_take_one_place(spark):
    """A vector whose row is there more than k times leaves room for the next best ones."""
    rows = [(0, [1.0, 0.0])] + [(1, [0.9, 0.0])] * 9 + [(i, [0.9 - i / 10, 0.0]) for i in range(2, 8)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=3, pivots=1, rings=1)
    assert sorted((r["rank"], r["vec_id"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(3, 80), letters), lang) for i in range(400) for lang, letters in [("aa", "abcdef") if i % 2 else ("bb", "defghi")]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id < 300"))
    told = language_id.identify(frame.where("doc_id >= 300"), model)
    assert told.where("lang = lang_pred").count() >= 97 and told.where("rejected").count() <= 2
    odd = language_id.identify(spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string"), model).collect()
    assert {tuple(r)[1:] for r in odd} == {("und", 0.0, True)}
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_url_rules(spark):
    urls = {"https://a.NET/x": ("a.net", "/x", "net/", "block"), "http://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
            "http://a.net": ("a.net", "", None, "allow"), "a.net/x": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages.union(pages), rules).collect()}
    assert got == dict(enumerate(urls.values())) and url_rules.judge_urls(pages.union(pages), rules).count() == 2 * len(urls)


def test_archive_round_trip(spark):
    pages = [(1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/é y", ""), (5, "http://c.example/?q\n", "<p>é</p>")]
    archive = warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), block_captures=2)
    got = {r["page_id"]: r for r in warc_archive.captured(archive).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert got[i]["record_type"] == "revisit" or bytes(got[i]["payload"]) == body
    found = warc_archive.captured(archive, ["http://a.example/", "http://none.example/"]).collect()
    assert [r["page_id"] for r in found] == [2]
    for i, url, _ in pages:
        assert i in {r["page_id"] for r in warc_archive.captured(archive, [url, "http://none.example/"]).collect()}
    assert warc_archive.captured(archive, []).count() == 0
