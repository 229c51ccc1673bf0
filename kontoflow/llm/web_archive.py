"""Write pages to WARC files with an index, and read selected records back by byte range.

Each task writes its records to archive files of its own, every record as one
gzip member, and returns an index row per record: file, offset, length, URL
and payload digest. The index is the list of what exists: if a task is run
again, the files of the lost attempt have no index rows and are never read.

Reading starts from index rows, filtered in any way. They are sorted by file
and offset, and records that lie close together are fetched in one range read.

Pages with equal payloads are stored once; the others become ``revisit``
records that refer to the stored one.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.session import fresh_folder, stored

#: Bytes after which a task starts a new archive file.
FILE_BYTES = 1 << 30
#: Records at most this far apart are fetched together, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"

INDEX = "page_id {kind}, url string, payload_digest string, record_type string, file string, offset long, length long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*|^/+", "file:///", folder))


def record_bytes(page: object, url: str | None, payload: bytes, digest: str, first: object, date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``first`` if that is not null."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(first)
    block = http if revisit else http + payload
    name = lambda x: "" if pd.isna(x) else quote(str(x), safe="")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID}{name(page)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {re.sub(r'[^!-~]', lambda m: quote(m[0], errors='replace'), url)}")
    if revisit:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{ID}{name(first)}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id (as text), type, digest, referred page and payload of a record; a damaged one raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name = lambda key: unquote(fields[key][len(ID) + 1 : -1]) or None if key in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {name('WARC-Record-ID')}")
    return {
        "page_id": name("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": name("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def write_archive(
    pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write one record per page to WARC files in ``folder`` and return their stored index.

    ``folder`` is storage that all executors reach, by default a new folder
    beside the session's checkpoints. Payloads are the pages in UTF-8, empty
    for null. Of equal payloads the smallest page id is the response, with all
    its rows if it is repeated; the other rows are revisits. A null id counts
    only where no page with that payload has one, and a null URL is left out.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(repeated.drop("n"), "repeated-payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    dealt = rows.join(repeated, "sha1", "left").withColumn("first", other.cast("string"))
    kind = pages.schema[page_id].dataType.simpleString()

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, offset = None, 0
        for part in parts:
            index = []
            for page, url, payload, hexed, first in part[["page_id", "url", "payload", "sha1", "first"]].itertuples(index=False):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(hexed)).decode()
                packer = zlib.compressobj(4, wbits=31)
                record = packer.compress(record_bytes(page, url, payload, digest, first, date)) + packer.flush()
                out.write(record)
                kept = "response" if pd.isna(first) else "revisit"
                index.append((page, url, digest, kept, f"{folder}/{name}", offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(
                index, columns=["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"]
            )
        if out is not None:
            out.close()

    dealt = dealt.withColumn("page_id", F.col("page_id").cast("string"))
    found = dealt.mapInPandas(write, INDEX.format(kind="string"))
    return stored(found.withColumn("page_id", F.col("page_id").cast(kind)), "warc-index")


def byte_ranges(index: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of sorted index rows that one range read fetches."""
    start = 0
    files, offsets, ends = index["file"].tolist(), index["offset"].tolist(), (index["offset"] + index["length"]).tolist()
    for k in range(1, len(index) + 1):
        if (
            k == len(index)
            or files[k] != files[start]
            or offsets[k] - ends[k - 1] > GAP_BYTES
            or ends[k] - offsets[start] > READ_BYTES
        ):
            yield index.iloc[start:k]
            start = k


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name: page id, type, digest, full payload size, referred page, payload.

    A revisit has no payload of its own. An empty index gives no records.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset")

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for run in byte_ranges(part):
                store, path = _open(run["file"].iloc[0])
                start = int(run["offset"].iloc[0])
                size = int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - start
                with store.open_input_file(path) as file:
                    data = memoryview(file.read_at(size, start))
                cut = zip(run["offset"] - start, run["length"])
                yield pd.DataFrame([parse_record(zlib.decompress(data[a : a + n], wbits=31)) for a, n in cut])

    columns = "page_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    found = places.sortWithinPartitions("file", "offset").mapInPandas(read, columns)
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
