"""Web archives (WARC) with an index: write pages as records, read selected records by byte range.

Writing a record also writes its index row: file, offset, length, address and digest. A
reader picks rows from that index first and then fetches only their bytes, neighbours in
one request.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.frames import in_small_batches
from rulefold.session import broadcast_if_bounded, reliable_checkpoint, work_dir
from rulefold.sources.fs import mkdirs, qualified

#: Smaller payloads are always stored, even if equal to another.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1024**3
#: Ranges that lie no further apart are read in one request of at most READ_BYTES.
GAP_BYTES = 64 * 1024
READ_BYTES = 8 * 1024 * 1024
#: Records per task when reading.
READ_RECORDS = 4096

INDEX = "page_id long, url string, file string, offset long, length long, payload_bytes long, payload_digest string, record_type string, refers_to long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: How a revisit record says that its payload equals an earlier one, in the words of WARC 1.1.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + f"Content-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
        "WARC-Target-URI": address, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _name(refers_to)}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    deflate = zlib.compressobj(1, zlib.DEFLATED, 31)
    return deflate.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + deflate.flush()


def decode_record(member: bytes) -> tuple:
    """The values of ``RECORDS`` from one gzip member; raises ValueError if a stored payload does not match its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    size = int(http.rpartition(b"Content-Length: ")[2])
    return _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size, digest, payload if stored else None


def _archiver(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        # A retried task writes a file of its own, so the index only names whole files.
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = html or b""
                    member = encode_record(page_id, url, payload, refers_to, date)
                    out.write(member)
                    rows.append((page_id, url, name, at, len(member), len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
                    at += len(member)
                yield pa.RecordBatch.from_pydict(dict(zip(ARCHIVED.names, zip(*rows))) if rows else {n: [] for n in ARCHIVED.names}, schema=ARCHIVED)
        finally:
            if out is not None:
                out.close()

    return archive


ARCHIVED = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page under ``path``/archives and the index, as Parquet, under ``path``/index.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest
    ``page_id`` is stored as a response; the others become revisit records that refer to it.
    The payload is ``html`` in UTF-8; NULL counts as empty. A NULL ``url`` leaves the address
    out. Rows without a page_id are archived but never referred to; rows that repeat the
    largest page_id are stored each. An empty table gives an empty index. Other columns are
    ignored. ``path`` must be a folder that all executors share.
    """
    pages = in_small_batches(pages).select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary").alias("html"))
    large = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    digests = reliable_checkpoint(large)
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    revisits = digests.join(kept.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(F.col("page_id").alias("revisit_id"), "digest", "refers_to").distinct()
    marked = pages.join(
        broadcast_if_bounded(reliable_checkpoint(revisits)),
        F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.sha1("html") == F.col("digest")), "left",
    )
    folder = qualified(pages.sparkSession, f"{path}/archives")
    mkdirs(pages.sparkSession, folder)
    index = marked.select("page_id", "url", "html", "refers_to").mapInArrow(_archiver(folder, date), INDEX)
    index.write.parquet(f"{path}/index")


def _reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, records in batch.groupby("file", sort=False):
                with store.open_input_file(f"{root}/{name}") as file:
                    spans = list(zip(records["offset"].tolist(), records["length"].tolist()))
                    while spans:
                        base, n, end = spans[0][0], 0, spans[0][0]
                        while n < len(spans) and spans[n][0] - end <= GAP_BYTES and (not n or sum(spans[n]) - base <= READ_BYTES):
                            end = max(end, sum(spans[n]))
                            n += 1
                        data = file.read_at(end - base, base)
                        yield pd.DataFrame([decode_record(data[at - base : at - base + size]) for at, size in spans[:n]], columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        spans = spans[n:]

    return read


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def read_records(selected: DataFrame, path: str) -> DataFrame:
    """Fetch the records that ``selected`` rows of the index name, in sorted and coalesced byte ranges.

    Only the rows' bytes and small gaps between them are read. Revisit records have a NULL
    payload; ``refers_to`` names the page that holds it.
    """
    places = selected.select("file", "offset", "length")
    tasks = 1 + places.count() // READ_RECORDS
    ordered = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(_reader(qualified(selected.sparkSession, f"{path}/archives")), RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then report on every record as read back from the archives."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_records(read_index(spark, path), path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
