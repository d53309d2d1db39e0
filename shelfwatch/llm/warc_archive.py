"""WARC archives of web pages with a two-level capture index.

Pages are written as gzipped WARC records; a page whose payload another page also has
becomes a revisit record without a payload.  Captures are sorted by URL key with the
host reversed (``com,example,www)/path``) and packed into compressed blocks; a sparse
directory lists each block's first and last key.  A lookup skips stretches of blocks outside
its keys, finds lines by binary search in a block and reads only the records' byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fresh_folder, join_group_facts, saved

CAPTURE = "url_key string, page_id long, file string, start long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
BLOCK = "first string, last string, captures int, lines binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels from the right, then the rest; null sorts first."""
    rest = (url or "").partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:] if url else ""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record if ``refers_to`` is given.

    A revisit keeps the HTTP headers, with the payload's full length, but not the payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page-ID: {refers_to}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parsed(member: bytes) -> tuple:
    """The fields of RECORD from one gzip member; a response's length and digest come from its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size, digest, payload = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return number("Page-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], number("Refers-To-Page-ID"), payload


@dataclass
class Archive:
    """A written archive: ``blocks`` of the capture index, and the ``directory`` with a row for each block."""

    blocks: DataFrame
    directory: DataFrame


def write_archive(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, file_bytes: int = 1 << 30, block_captures: int = 1000, date: str = "2026-01-01T00:00:00Z") -> Archive:
    """Write ``pages(page_id, url, html)`` as WARC files under ``folder`` and index them.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is the response and all others revisit it.  A null html is an empty payload.
    The folder must be shared by the executors; by default it lies in the checkpoint folder.
    A task that is run again writes files of its own; the index lists only those of finished tasks.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "warc")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    sums = rows.select("page_id", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("digest"))
    groups = saved(sums.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("keep"), F.count("*").alias("copies")).where("copies > 1"), "payloads")
    marked = join_group_facts(rows.withColumn("digest", F.sha1("payload")), groups, "digest", "copies", pages.count())
    marked = marked.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("keep")), F.col("keep")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for b in batches:
            listed = []
            for page, url, payload, keep in zip(b["page_id"].astype(object), b["url"], b["payload"], b["refers_to"].astype(object), strict=True):
                if out is None or at >= file_bytes:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page, keep = (None if pd.isna(x) else int(x) for x in (page, keep))
                member = record(page, url, bytes(payload), keep, date)
                out.write(member)
                listed.append((url_key(url), page, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(listed, columns=["url_key", "page_id", "file", "start", "length"]).astype({"page_id": "Int64"})
        if out:
            out.close()

    captures = saved(marked.mapInPandas(write, CAPTURE), "captures")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        def block(lines: list[str]) -> tuple:
            return lines[0].split("\t")[0], lines[-1].split("\t")[0], len(lines), gzip.compress("\n".join(lines).encode(), mtime=0)
        for b in batches:
            held += [f"{quote(k, safe='/:=&?~#+!$,;@()*[]')}\t{folder}\t{f}\t{s}\t{n}" for k, f, s, n in zip(b["url_key"], b["file"], b["start"], b["length"], strict=True)]
            full = len(held) // block_captures * block_captures
            if full:
                yield pd.DataFrame([block(held[i:i + block_captures]) for i in range(0, full, block_captures)], columns=["first", "last", "captures", "lines"])
                held = held[full:]
        if held:
            yield pd.DataFrame([block(held)], columns=["first", "last", "captures", "lines"])

    ordered = captures.repartitionByRange("url_key", "file", "start").sortWithinPartitions("url_key", "file", "start")
    blocks = saved(ordered.mapInPandas(pack, BLOCK), "capture-blocks")
    return Archive(blocks, blocks.select("first", "last", "captures"))


def read_ranges(lines: list[str]) -> Iterator[tuple]:
    """The records that index lines point to, file by file in the order of their bytes."""
    at, source = None, None
    for _, folder, name, start, length in sorted((x.split("\t") for x in lines), key=lambda x: (x[1], x[2], int(x[3]))):
        if (folder, name) != at:
            if source:
                source.close()
            store, path = fs.FileSystem.from_uri(folder)
            at, source = (folder, name), store.open_input_file(f"{path}/{name}")
        source.seek(int(start))
        yield parsed(source.read(int(length)))
    if source:
        source.close()


def captured(archive: Archive, urls: list[str] | None = None, with_payload: bool = True) -> DataFrame:
    """Read records back through the index: those of ``urls``, or all of them.

    The wanted URLs are a list that the caller states.  Blocks are chosen by their first and
    last keys; in a block, binary search finds the lines, and only their byte ranges are read.
    """
    blocks = archive.blocks
    keys = None if urls is None else sorted({quote(url_key(u), safe="/:=&?~#+!$,;@()*[]") for u in urls})
    if keys is not None:
        # Blocks are stored in the order of their keys, so the outer bounds let whole stretches of them go unread.
        if keys:
            blocks = blocks.where((F.col("last") >= keys[0]) & (F.col("first") <= keys[-1]))
        stated = F.array(*map(F.lit, keys)).cast("array<string>")
        blocks = blocks.where(F.exists(stated, lambda k: k.between(F.col("first"), F.col("last"))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for packed in b["lines"]:
                lines = gzip.decompress(packed).decode().split("\n")
                if keys is not None:
                    names = [x.split("\t", 1)[0] for x in lines]
                    lines = [x for k in keys for x in lines[bisect_left(names, k):bisect_right(names, k)]]
                rows = pd.DataFrame(list(read_ranges(lines)), columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                if not with_payload:
                    rows["payload"] = None
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return blocks.select("lines").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages to an archive, read it back and list what each record says of its page."""
    return captured(write_archive(pages), with_payload=False).drop("payload", "url")
