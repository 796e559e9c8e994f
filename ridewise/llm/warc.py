"""Write pages as WARC archives in deterministic shards, and read them back.

Records are sorted by page and cut into shards at page ids chosen by a keyed
sample, so the same pages always give the same files.  A shard rolls to a new
file when its compressed size is reached.  Payloads that occur before are not
stored again: their records refer to the page that has them.

A task writes each file under a temporary name and renames it when complete.
The manifest, written last, names the files that count, so files of lost or
repeated tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.common import stored, text_or_empty

#: Payload bytes in a shard, and compressed bytes at which its file is full.
SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Sampled pages per shard that place the cuts between shards.
CUT_SAMPLES = 64
WARC_DATE = "2000-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "file string, n_records bigint, n_bytes bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(lines: list[tuple[str, object]]) -> bytes:
    """Named fields; control characters in a value would end its line, so they become spaces."""
    text = "".join(f"{k}: {''.join(c if c >= ' ' else ' ' for c in str(v))}\r\n" for k, v in lines)
    return text.encode("utf-8", "replace")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record, with lengths and digests computed from its content."""
    http = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    ) + b"\r\n"
    block = http + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _urn(page_id)),
        ("WARC-Date", WARC_DATE),
        ("WARC-Target-URI", url or _urn(page_id)[1:-1]),
        ("WARC-Payload-Digest", f"sha1:{_base32_sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{_base32_sha1(block)}"),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + _header(fields) + b"\r\n" + block + b"\r\n\r\n"


class _RollingFile:
    """Compressed records in files that roll by size and appear under their names only when complete."""

    def __init__(self, folder: str, file_bytes: int) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.folder, self.file_bytes = folder, file_bytes
        self.out, self.shard, self.number = None, None, 0

    def write(self, shard: int, record: bytes) -> dict | None:
        """Append a record; returns the manifest line of the file that this completes, if any."""
        full = self.close() if self.out and (shard != self.shard or self.size >= self.file_bytes) else None
        if not self.out:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records = shard, 0, 0
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.size += len(data)
        self.records += 1
        return full

    def close(self) -> dict | None:
        if not self.out:
            return None
        self.out.close()
        self.out = None
        name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
        self.store.move(self.temporary, f"{self.root}/{name}")
        return {"file": f"{self.folder}/{name}", "n_records": self.records, "n_bytes": self.size}


def _cuts(keys: DataFrame, shard_bytes: int) -> list[int]:
    """Page ids that begin a new shard: evenly spaced pages of a sample keyed by page id."""
    n, size = keys.agg(F.count("page_id"), F.sum("payload_bytes")).first()
    shards = -(-(size or 0) // shard_bytes)
    if shards < 2:
        return []
    share = min(1.0, shards * CUT_SAMPLES / n)
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)
    sample = sorted(r[0] for r in keys.filter(chosen & F.col("page_id").isNotNull()).select("page_id").collect())
    return sorted({sample[k * len(sample) // shards] for k in range(1, shards)}) if sample else []


def write_warc(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page into a new ``folder`` and return its manifest.

    ``pages`` has ``page_id``, ``url`` and ``html``.  The payload is the HTML in
    UTF-8.  Of pages with equal payloads of at least ``min_revisit_bytes``, the
    smallest ``page_id`` keeps the payload and the others refer to it.

    A null HTML is an empty payload; a null URL becomes the page's own name.
    Rows that repeat a page and its payload each get a full record if the page
    is the first with that payload, else a reference.  Rows without ``page_id``
    keep their payloads.  No pages give an empty manifest.  Other columns are
    ignored.
    """
    payload = F.encode(text_or_empty("html"), "UTF-8")
    digest = F.sha1(payload).alias("digest")
    keys = stored(pages.select("page_id", digest, F.octet_length(payload).cast("bigint").alias("payload_bytes")), "payloads")
    firsts = (
        keys.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest", "payload_bytes")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .filter(F.col("last") > F.col("refers_to"))
        .drop("last")
    )
    # A mark precedes its page in the sort order, so pages are shuffled once and joined as they are written.
    marks = (
        keys.join(firsts, ["digest", "payload_bytes"])
        .filter(F.col("page_id") > F.col("refers_to"))
        .select("page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    )
    cuts = np.array(_cuts(keys, shard_bytes), dtype=np.int64)

    @F.pandas_udf("int")
    def shard_of(page_ids: pd.Series) -> pd.Series:
        ids = page_ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64)
        return pd.Series(np.searchsorted(cuts, ids, side="right"), dtype="int32")

    records = (
        pages.select("page_id", digest, F.lit(None).cast("bigint").alias("refers_to"), "url", text_or_empty("html").alias("html"))
        .union(marks)
        .withColumn("shard", shard_of("page_id"))
        .repartitionById(len(cuts) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, mark = _RollingFile(folder, file_bytes), [], (None, None, None)
        for batch in batches:
            for page_id, key, first, url, html, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if html is None:
                    mark = page_id, key, first
                    continue
                refers_to = mark[2] if mark[:2] == (page_id, key) else None
                done.append(files.write(shard, warc_record(page_id, url, html.encode("utf-8", "replace"), refers_to)))
        done.append(files.close())
        yield pa.RecordBatch.from_pylist(
            [x for x in done if x],
            pa.schema([("file", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]),
        )

    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    store.create_dir(root)
    records.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record in an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of the files that the manifest in ``folder`` names.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, for responses, ``url`` and ``html``.  A record whose
    block or payload does not match its digest is an error.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    schema = T.StructType.fromDDL(RECORDS + ", url string, html string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as records:
                    for fields, block in parse_warc(records):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        length = int(head.rpartition(b"Content-Length:")[2])
                        response = fields["WARC-Type"] == "response"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Block-Digest"] != f"sha1:{_base32_sha1(block)}" or response and (
                            _base32_sha1(payload) != digest or len(payload) != length
                        ):
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        rows.append({
                            "page_id": _page(fields["WARC-Record-ID"]),
                            "payload_bytes": length,
                            "payload_digest": digest,
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page(fields.get("WARC-Refers-To")),
                            "url": fields["WARC-Target-URI"],
                            "html": payload.decode() if response else None,
                        })
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = max(1, manifest.count())
    return manifest.select("file").repartitionByRange(files, "file").mapInArrow(read, schema)
