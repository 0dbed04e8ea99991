"""WARC archives of web pages, read back through an index.

The index comes first: one row per record with its file, offset, length, URL and
digest. Reading takes any selection of index rows, sorts them by place, and fetches
neighbouring records with one byte-range read.
"""

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.storage import stored
from logtide.plans.common import scratch_dir, table

FILE_BYTES, READ_BYTES, GAP_BYTES = 1 << 30, 8 << 20, 1 << 16
_INDEX = ("page_id long, url string, file string, offset long, length long, record_type string, "
          "payload_digest string")
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _filesystem(path):
    """The file system and path behind a Hadoop-style address, for use inside tasks."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _record(page_id, url, kind, refers_to, digest, payload):
    """One compressed WARC record; a revisit names the record it repeats and has no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    name = "none" if page_id is None else page_id
    head = [b"WARC/1.1", b"WARC-Type: " + kind.encode(), f"WARC-Record-ID: <urn:page:{name}>".encode()]
    if url is not None:
        head.append(b"WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url).encode())
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>".encode(),
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http if kind == "revisit" else http + payload
    head += [b"WARC-Payload-Digest: sha1:" + digest.encode(), b"X-Payload-Length: %d" % len(payload),
             b"WARC-Date: 1970-01-01T00:00:00Z", b"Content-Type: application/http;msgtype=response",
             b"Content-Length: %d" % len(body)]
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"\r\n".join(head) + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _parsed(record):
    head, _, body = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:none>")[10:-1]) != "none" else None
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if "sha1:" + digest != fields["WARC-Payload-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            fields["WARC-Payload-Digest"][5:], int(fields["X-Payload-Length"]), payload)


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and returns the index.

    The payload is the html in UTF-8; null counts as empty. Of records with equal payloads of at
    least ``least`` bytes, the one with the largest ``page_id`` is a response and the others are
    revisits of it. Rows that repeat that page_id are responses too; rows without a
    page_id are revisits unless no equal payload has one. Blanks and control characters in URLs
    are percent-encoded.

    ``folder`` must be reachable from every executor. A task writes files of its own and names
    them in its index rows, so what a lost or repeated task leaves behind is never read.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    copies = (rows.where(F.octet_length("html") >= least).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.withColumn("digest", digest).join(copies, "digest", "left").select("page_id", "url", "html", "first")

    def write(batches):
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        name = out = None
        for batch in batches:
            index = []
            payloads = batch.column("html").cast(pa.binary())
            for i, (page_id, url, first) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "first")))):
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = payloads[i].as_py()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                kind = "response" if first is None or first == page_id else "revisit"
                record = _record(page_id, url, kind, first, digest, payload)
                index.append((page_id, url, name, out.tell(), len(record), kind, digest))
                out.write(record)
            if index:
                yield pa.record_batch([pa.array(x) for x in zip(*index)], [c.split()[0] for c in _INDEX.split(", ")])
        if out:
            out.close()

    return stored(rows.mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, parsed from the archives, their payloads checked against the digests.

    Records of one stretch of a file go to one task, which joins reads that lie close
    together. ``payload`` is null for revisits.
    """
    stretches = (index.groupBy("file", F.floor(F.col("offset") / READ_BYTES).alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records")))

    def read(batches):
        store, root = _filesystem(folder)
        for batch in batches:
            for name, records in zip(*(batch.column(c).to_pylist() for c in ("file", "records"))):
                runs = []
                for record in records:
                    if runs and record["offset"] - (runs[-1][-1]["offset"] + runs[-1][-1]["length"]) <= GAP_BYTES:
                        runs[-1].append(record)
                    else:
                        runs.append([record])
                with store.open_input_file(f"{root}/{name}") as file:
                    for run in runs:
                        start = run[0]["offset"]
                        data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                        for at in range(0, len(run), 256):
                            found = [_parsed(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in run[at:at + 256]]
                            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), _TYPES)],
                                                  [c.split()[0] for c in _RECORD.split(", ")])

    return stretches.select("file", "records").mapInArrow(read, _RECORD)


_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record reads after a round trip through the archives."""
    folder = scratch_dir(spark, "warc")
    index = write_archives(table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
