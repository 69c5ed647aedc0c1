"""Web archives in Zstandard-compressed WARC: writing pages and reading archives back.

An archive begins with a skippable frame that holds the compression dictionary, followed
by one frame per record. A page whose payload was archived before becomes a revisit
record that names the first page with that payload.

Archives are written and read by Spark, so they may lie in any store it reaches. Spark's
text writer ends each file with a line separator; here that is an empty skippable frame,
which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, read_table, stored
from tandem.session import output_dir

#: Magic number of the frame with the dictionary, and an empty frame of another skippable kind.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)
#: Payload bytes of one archive, about; a longer page makes a longer archive.
ARCHIVE_BYTES = 16_000_000
#: The dictionary is learned from about so many pages, each of at most so many characters.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 65_536

_RECORD_ID = "<urn:page:{}>"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_SCHEMA = (
    "archive string, record_id string, page_id long, record_type string, target_uri string, "
    "payload_digest string, refers_to long, payload binary"
)


def digest_of(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like the samples; their plain bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def record(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None) -> bytes:
    """One WARC record: a response with the payload, or a revisit of page ``refers_to`` without it."""
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _RECORD_ID.format(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read a record and check its version, headers, lengths and digest. Raises ``ValueError`` for a bad one."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"bad header line {line!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"headers missing: {', '.join(sorted(missing))}")
    if not headers["content-length"].isdecimal() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the block has {len(rest) - 4} bytes, not {headers['content-length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response":
        told = re.search(rb"(?i)^content-length: *(\d+)", http, re.MULTILINE)
        if told and int(told[1]) != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: the payload has {len(payload)} bytes, not {int(told[1])}")
        if digest and digest != digest_of(payload):
            raise ValueError(f"{headers['warc-record-id']}: the payload does not match its digest")
    return headers | {"payload": payload if headers["warc-type"] == "response" else None, "digest": digest}


def archive(records: list[bytes], dictionary: bytes) -> bytes:
    """Records as frames behind the frame that holds the dictionary."""
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    start = DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
    return start + b"".join(packer.compress(r) for r in records)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends: its header, its blocks, its checksum."""
    head = bytes(data[at : at + 18])
    end = at + zstandard.frame_header_size(head)
    last = False
    while not last:
        told = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = bool(told & 1), told >> 1 & 3, told >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one per frame."""
    data, at, packer = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if at == 0 and data[:4] == DICTIONARY_FRAME:
                known = bytes(data[8:end])
                if known[:4] == zstandard.FRAME_HEADER:
                    known = zstandard.ZstdDecompressor().decompress(known)
                packer = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
        else:
            end = _frame_end(data, at)
            if end > len(data):
                raise ValueError(f"the frame at byte {at} is cut off")
            yield packer.decompress(data[at:end])
        at = end


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages(page_id, url, html)`` into new files in the folder ``path``; other columns are ignored.

    Of pages with equal payloads, the one with the smallest ``page_id`` is archived whole.
    A null payload counts as empty. Repeated rows are archived each.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha1("html"))
    firsts = stored(pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first")))
    place = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = pages.where((place < SAMPLE_PAGES / max(1, pages.count())) & F.length("html").between(1, SAMPLE_CHARS))
    samples = [r["html"].encode("utf-8", "surrogatepass") for r in sample.select("html").limit(2 * SAMPLE_PAGES).collect()]
    dictionary = train_dictionary(samples)

    def archives(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[bytes] = []
        size = 0
        for frame in in_blocks(frames, "html"):
            columns = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("page_id", "url", "html", "refers_to"))
            for page, url, html, refers_to in zip(*columns, strict=True):
                waiting.append(record(page, url, html.encode("utf-8", "surrogatepass"), refers_to))
                size += len(html)
                if size >= archive_bytes:
                    yield pd.DataFrame({"value": [archive(waiting, dictionary)]})
                    waiting, size = [], 0
        if waiting:
            yield pd.DataFrame({"value": [archive(waiting, dictionary)]})

    # as text, for pandas turns whole numbers beside nulls into floats
    page_id = F.col("page_id").cast("string").alias("page_id")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string")).alias("refers_to")
    (
        pages.withColumn("digest", digest).join(firsts, "digest").select(page_id, "url", "html", refers_to)
        .mapInPandas(archives, "value binary")
        .select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", EMPTY_FRAME.decode()).option("maxRecordsPerFile", 1).mode("append").text(path)
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The checked records of all archives in a folder; ``payload`` is null for revisits, or if not asked for.

    ``payload_bytes`` is the length of the payload in the record.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def page(name: str | None) -> int | None:
            found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
            return int(found[1]) if found else None

        for path, content in ((p, c) for f in frames for p, c in zip(f["path"], f["content"], strict=True)):
            rows, size = [], 0
            for r in map(parse_record, read_archive(content)):
                payload = r["payload"]
                rows.append((
                    path, r["warc-record-id"], page(r["warc-record-id"]), r["warc-type"], r.get("warc-target-uri"), r["digest"],
                    page(r.get("warc-refers-to")), payload if payloads else None, None if payload is None else len(payload),
                ))
                size += len(payload or b"") if payloads else 0
                if size > 4_000_000:
                    yield _frame(rows)
                    rows, size = [], 0
            yield _frame(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, f"{RECORD_SCHEMA}, payload_bytes long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload_bytes"]
    out = pd.DataFrame(rows, columns=names, dtype=object)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive the ``pages`` table and report each page's record as read back from the archives.

    A revisit's payload length is that of the record it refers to.
    """
    path = output_dir(spark, "page-archives", out)
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = stored(read_archives(spark, path, payloads=False).drop("archive", "record_id", "target_uri", "payload"))
    whole = records.where("record_type = 'response'").dropDuplicates(["payload_digest"])
    sizes = stored(whole.select("payload_digest", F.col("payload_bytes").alias("whole_bytes")))
    return records.join(sizes, "payload_digest").select(
        "page_id", F.col("whole_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
