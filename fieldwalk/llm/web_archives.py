"""Web pages as WARC records inside ZIP packages, written and read back without extraction.

A package holds ``archive/data.warc.gz``, one gzip member per record, and ``indexes/index.cdxj``, one
line per record with its place there.  Both are stored in the package as they are, so a reader goes
from the package's directory to the index and from there to any record.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.llm.texts import staged
from fieldwalk.llm.zip_packages import PackageStream, members

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes that travel from a task to the file writer, and from a package to a reading task, at once.
CHUNK_BYTES = 4 << 20
#: Package bytes that one reading task takes on.
TASK_BYTES = 64 << 20
#: A payload with more than this share of all rows is joined by broadcast; there are fewer than 1000 such.
HOT_SHARE = 0.001
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes bigint, payload_digest string, payload binary")


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Adds the digest, and the page that holds the same payload for those that only point to it."""
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("html"),
                          F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    copies = staged(hashed.where(F.col("n_bytes") >= revisit_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"), "copies")
    hot = F.col("copies") > HOT_SHARE * pages.count()
    hashed = hashed.join(F.broadcast(copies.where(hot).select("digest", F.col("original").alias("hot_original"))),
                         "digest", "left")
    # Rows that need no partner get keys of their own, so that they spread.
    looked_up = F.when((F.col("n_bytes") >= revisit_bytes) & F.col("hot_original").isNull(), F.col("digest"))
    other = copies.where(~hot).select(F.col("digest").alias("key"), "original")
    joined = (hashed.withColumn("key", F.coalesce(looked_up, F.xxhash64("page_id", "url").cast("string")))
              .join(other, "key", "left").withColumn("original", F.coalesce("hot_original", "original")))
    return joined.select("page_id", "url", "digest", "n_bytes", "html",
                         F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))


def _record(page_id: int | None, url: str | None, html: str, digest: str, n_bytes: int, original: int | None,
            date: str) -> bytes:
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if original is not None else http + html.encode("utf-8", "replace")
    fields = {"WARC-Type": "response" if original is None else "revisit",
              "WARC-Record-ID": f"<{PAGE}{name}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else f"{PAGE}{name}",
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if original is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE}{original}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _package(rows: Iterator[tuple], date: str) -> Iterator[bytes]:
    """The bytes of one package; it ends in a line feed."""
    package, index = PackageStream(), []
    yield package.start_member(ARCHIVE)
    for page_id, url, html, digest, n_bytes, original in rows:
        record = _record(page_id, url, html, digest, n_bytes, original, date)
        place = {"url": url, "digest": f"sha1:{digest}", "filename": "data.warc.gz", "offset": package.size,
                 "length": len(record)}
        index.append(f"{PAGE}{'' if page_id is None else page_id} {date} {json.dumps(place)}\n".encode())
        yield package.data(record)
    yield package.end_member()
    yield package.start_member(INDEX)
    for line in index:
        yield package.data(line)
    yield package.end_member()
    yield package.close(comment=b"\n")


def _lines(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """A byte stream that ends in a line feed, cut at line feeds into values of a few megabytes."""
    held = bytearray()
    for piece in pieces:
        held += piece
        if len(held) > CHUNK_BYTES and (cut := held.rfind(b"\n")) >= 0:
            yield bytes(held[:cut])
            del held[:cut + 1]
    if held:
        yield bytes(held[:-1])


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000,
                   written_at: datetime.datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to packages in a new ``folder``.

    Each task writes one package.  Of rows with equal payloads of at least ``revisit_bytes`` bytes, that
    with the largest page_id is stored in full, the others refer to it.  Spark's text writer puts the
    bytes in place, a line feed after each value: any store that Spark writes to will do, and the
    packages of failed tasks never show.

    A null html is an empty payload; a null url is named by the page.  Rows that repeat the page_id stored in full
    are stored in full too.  Rows without a page_id refer to a copy that has one.  Without rows the folder
    holds no package.  Other columns are ignored.
    """
    date = (written_at or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["page_id", "url", "html", "digest", "n_bytes", "original"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                whole = {c: batch[c].astype("Int64").astype(object).where(batch[c].notna(), None)
                         for c in ("page_id", "original")}
                yield from batch.assign(**whole)[columns].itertuples(index=False, name=None)
        source = rows()
        first = next(source, None)
        if first is not None:
            def all_rows():
                yield first
                yield from source
            for value in _lines(_package(all_rows(), date)):
                yield pd.DataFrame({"value": [value]})

    (_with_originals(pages, revisit_bytes).select(*columns).mapInPandas(write, "value binary")
     .select(F.col("value").cast("string").alias("value")).write.text(folder))


def _opened(path: str):
    """A file for random access; Hadoop's name of the S3 scheme is translated."""
    store, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return store.open_input_file(name)


def _spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of neighbouring records, a few megabytes each, from the indexes of packages."""
    for batch in batches:
        for path, length in zip(batch["path"], batch["length"]):
            with _opened(path) as file:
                found = {m.name: m for m in members(file.read_at, length)}
                archives = {name.rsplit("/", 1)[-1]: m.data_at(file.read_at) for name, m in found.items()
                            if name.startswith("archive/") and m.stored}
                out, start, sizes = [], None, []
                for name, index in found.items():
                    if not (name.startswith("indexes/") and index.stored):
                        continue
                    file.seek(index.data_at(file.read_at))
                    for line in file.read(index.size).splitlines():
                        place = json.loads(line[line.index(b"{"):])
                        if place["filename"] not in archives:
                            raise ValueError(f"{path} has no stored member {place['filename']}")
                        at = archives[place["filename"]] + int(place["offset"])
                        if start is None or at != start + sum(sizes) or sum(sizes) > CHUNK_BYTES:
                            out.append((path, start, sizes))
                            start, sizes = at, []
                        sizes.append(int(place["length"]))
                out.append((path, start, sizes))
            yield pd.DataFrame([o for o in out if o[2]], columns=["path", "start", "sizes"])


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(raw: bytes) -> tuple:
    """One WARC record as a row of RECORD_SCHEMA; the digest of a payload at hand is computed anew."""
    raw = gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[:int(warc["content-length"])]
    http = {}
    if warc.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    name, refers_to = (warc.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
    row = (name, warc["warc-type"], warc.get("warc-target-uri"), refers_to)
    if warc["warc-type"] == "revisit":
        stated = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower() or None
        return *row, int(http["content-length"]) if "content-length" in http else None, digest, None
    return *row, len(block), hashlib.sha1(block).hexdigest(), block


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for path, start, sizes in zip(batch["path"], batch["start"], batch["sizes"]):
            with _opened(path) as file:
                raw = memoryview(file.read_at(int(sum(sizes)), int(start)))
            rows, at = [], 0
            for size in sizes:
                rows.append(parse_record(bytes(raw[at:at + size])))
                at += size
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"payload_bytes": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the packages in ``folder``, as RECORD_SCHEMA.

    Tasks read the packages' directories and indexes; the records are then dealt out in runs of a few megabytes
    and read from where they lie, so that one large package feeds many tasks.  Revisits have the digest and
    size of the payload they refer to and a null payload.  Empty files are passed over; a file that is not a
    package, or whose archive is compressed by the package itself, stops the read with its name.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length").where("length > 0"))
    spans = staged(files.mapInPandas(_spans, "path string, start bigint, sizes array<bigint>"), "record-spans")
    total = spans.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda s, x: s + x))).head()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    return spans.repartition(tasks).mapInPandas(_records, RECORD_SCHEMA)
