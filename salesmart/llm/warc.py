"""Web archives: writing pages as WARC records with an index, and reading them back.

Every task writes one archive of gzipped records and returns an index row for each:
archive, offset, length, URL and digest. Readers pick records from the index alone, sort
them by place and fetch neighbouring ones with one byte-range read. A page whose payload
another page already has is stored as a ``revisit`` of it, without the payload.

Archives lie in the shared job folder and are opened through Arrow's file systems, so any
store that Arrow can reach will do.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import new_job_dir

# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
# Neighbouring records are read together, across gaps up to the first size, in reads up to
# the second.
MAX_GAP_BYTES, MAX_READ_BYTES = 64 << 10, 8 << 20
# What one task reads, about.
TASK_BYTES = 32 << 20

INDEX = ("page_id long, url string, payload_digest string, record_type string, "
         "archive string, offset long, length long")
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PAGE = "<urn:x-page:{}>"


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzipped WARC record."""
    revisit = refers_to is not None
    block = b"" if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _PAGE.format(refers_to) if revisit else None,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _page_id(field: str | None) -> int | None:
    """The page id in a record id; none if the field is absent or its page had no id."""
    number = (field or "").removeprefix(_PAGE.partition("{")[0]).removesuffix(">")
    return int(number) if number else None


def _parse(record: bytes) -> tuple:
    """A row of ``RECORDS`` from a gzipped record. A payload that does not match its
    digest is an error: the archive is damaged."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = block[len(_HTTP):int(fields["Content-Length"])]
        if hashlib.sha256(payload).hexdigest() != digest or len(payload) != size:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _page_id(fields.get("WARC-Refers-To")), size, digest, payload)


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives under ``folder``, in
    UTF-8, and return their index, which is stored there too.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is the response and the others revisit it; repeated rows of that page, and
    pages without an id, are responses too. A null html is an empty payload, a null url is
    left out, and line breaks in a url are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    at = f"{date or datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    html = F.coalesce("html", F.lit("")).cast("binary")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    stored = pages.select("page_id", url.alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    digests = stored.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest").dropna()
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    columns = [*stored.columns, "refers_to"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0  # a repeated task writes a file of its own
        with store.open_output_stream(f"{root}/{archive}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in zip(*(batch[c] for c in columns)):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    record = _record(page_id, url, bytes(payload), digest, refers_to, at)
                    out.write(record)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((page_id, url, digest, kind, archive, offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"page_id": "Int64"})

    records = stored.join(revisits.distinct(), ["page_id", "digest"], "left").select(columns)
    records.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _ranges(rows: pd.DataFrame) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Byte ranges that cover the records: archive, start, end and the records inside."""
    current = None
    for archive, offset, length in zip(rows["archive"], rows["offset"], rows["length"]):
        end = offset + length
        if current and current[0] == archive and offset - current[2] <= MAX_GAP_BYTES and end - current[1] <= MAX_READ_BYTES:
            current = (archive, current[1], end, current[3] + [(offset, length)])
            continue
        if current:
            yield current
        current = (archive, offset, end, [(offset, length)])
    if current:
        yield current


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the chosen ``index`` rows, as ``RECORDS``; revisits have no payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, start, end, inside in _ranges(batch):
                with store.open_input_file(f"{root}/{archive}") as file:
                    data = file.read_at(end - start, start)
                rows = [_parse(data[at - start:at - start + length]) for at, length in inside]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    # The index rows are tiny, so the number of tasks must come from the bytes they stand for.
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES) or 1
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared job folder and read all of them back."""
    folder = new_job_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder), folder)
