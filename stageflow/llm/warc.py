"""Web archives in WARC format: one gzip member per record.

Tasks write archives to the shared folder and report the finished ones, so what
a lost task leaves behind is never read. The reader goes through an archive from
front to back: it inflates one member at a time from a stream, cuts the record
by its content length, and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.storage import new_folder, stored

#: Payloads from this size on are stored once and then referred to.
SHARED_FROM = 1000
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _lines(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload, as a gzip member."""
    revisit = refers_to is not None
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=";/?:@&=+$,#[]!'()*~%"),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_lines("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated members of a gzip stream, read a piece at a time."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def parse(member: bytes) -> dict[str, object]:
    """The fields of a record. Raises ValueError if its length or digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the content length is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["content-length"]), base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    response = fields["warc-type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
    number = {k: int(fields[k].strip("<>").rpartition(":")[2]) if k in fields else None for k in ("warc-record-id", "warc-refers-to")}
    return {
        "page_id": number["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number["warc-refers-to"],
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """(archive, records) of the archives written to `folder`, which every
    executor can reach, with a record per row of `pages` (page_id, url, html).

    A null page has an empty payload. Of equal payloads of SHARED_FROM bytes or
    more, the one with the largest page_id is stored and the others refer to it.
    Repeated rows give repeated records; rows with a null page_id are left out.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.octet_length("payload") >= SHARED_FROM)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least")).where("least < kept")
    kept = stored(kept.select("digest", "kept"), "equal-payloads")
    refers_to = F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to")
    records = pages.join(kept, "digest", "left").select("page_id", "url", "payload", refers_to)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, written, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(name, compression=None) as out:
                while row is not None and written < ARCHIVE_BYTES:
                    member = record(row.page_id, row.url, row.payload, None if pd.isna(row.refers_to) else int(row.refers_to), date)
                    out.write(member)
                    written, count, row = written + len(member), count + 1, next(rows, None)
            yield pd.DataFrame({"archive": [name], "records": [count]})

    return stored(records.mapInPandas(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of `archives` (archive, as `write_archives` reports them).
    The payload is null for a revisit. Damaged archives raise ValueError."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(name, compression=None) as stream:
                    part = []
                    for member in members(stream):
                        part.append(parse(member))
                        if len(part) == 256:
                            yield _table(part)
                            part = []
                    if part:
                        yield _table(part)

    return archives.repartition(max(1, archives.count())).mapInPandas(read, RECORD)


def _table(records: list[dict[str, object]]) -> pd.DataFrame:
    return pd.DataFrame(records).astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: what each record holds."""
    folder = new_folder(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
