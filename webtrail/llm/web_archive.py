"""Converts legacy ARC archives to WARC archives, and reads both.

An ARC file starts with a version block that names the fields of its header
lines; each record is a header line, as many bytes as it declares, and a line
end.  A WARC record gets what ARC lacks: an identifier, an ISO timestamp, a
record type and digests, all derived from the ARC record alone, so converting
again gives the same archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.textbytes import store
from webtrail.session import fresh_dir

#: Records in one WARC file, which bounds the file that one task reads at once.
RECORDS_PER_FILE = 2000
_RECORD = "record_id string, type string, url string, date string, http_headers binary, payload binary, payload_bytes long, digest string, refers_to string"


def unpacked(content: bytes) -> bytes:
    """The bytes of a file that may consist of any number of gzip members."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) if out else content


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, data) of an ARC file's records, by the fields its version block names."""
    at, names = 0, []
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip()
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        values = line.split(" ")
        size = int(values[-1])
        data = content[end + 1 : end + 1 + size]
        if len(data) < size:
            raise ValueError(f"truncated ARC record: {line[:200]}")
        at = end + 1 + size
        if values[0].startswith("filedesc://"):
            # Version and origin, then the field names, such as "URL IP-address Archive-date".
            names = data.decode("utf-8", "replace").splitlines()[1].split(" ")
        elif len(values) != len(names):
            raise ValueError(f"ARC header line with {len(values)} fields instead of {len(names)}: {line[:200]}")
        else:
            yield dict(zip(names, values, strict=True)), data


def _converted(fields: dict[str, str], data: bytes, place: str) -> tuple:
    """The WARC record of an ARC record; ``place`` tells equal captures apart."""
    url, stamp = fields["URL"], fields["Archive-date"].ljust(14, "0")
    headers, payload = b"", data
    if data.startswith(b"HTTP/"):
        headers, gap, payload = data.partition(b"\r\n\r\n")
        headers += gap
    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
    digest = hashlib.sha256(payload).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, " ".join([url, stamp, digest, place]))
    return f"<urn:uuid:{name}>", "response" if headers else "resource", url, date, headers, payload, len(payload), digest, None


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in _RECORD.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def _files(spark: SparkSession, path: str, parse) -> DataFrame:
    """The records that ``parse`` finds in each file of a folder, some at a time."""

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for row in parse(name.as_py().rpartition("/")[2], unpacked(content.as_py())):
                    rows.append(row)
                    if len(rows) == 200:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _RECORD)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of ARC files (plain or gzip) as WARC records: one row each."""
    return _files(spark, path, lambda name, content: (_converted(fields, data, f"{name} {i}") for i, (fields, data) in enumerate(arc_records(content))))


def _warc_record(content: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    end = content.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    return fields, content[end + 4 : end + 4 + size], end + 8 + size


def _warc_rows(name: str, content: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(content):
        fields, block, at = _warc_record(content, at)
        headers, payload = b"", block
        if fields["Content-Type"].startswith("application/http"):
            headers, gap, payload = block.partition(b"\r\n\r\n")
            headers += gap
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
        if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} in {name} doesn't match its digest")
        yield fields["WARC-Record-ID"], kind, fields["WARC-Target-URI"], fields["WARC-Date"], headers, payload, int(fields["WARC-Payload-Length"]), digest, fields.get("WARC-Refers-To")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of WARC files, with payloads checked against their digests."""
    return _files(spark, path, _warc_rows)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files; a revisit is stored without its payload.

    The text writer adds the two line ends that close a record, so any file
    system that Spark writes to can hold the archives.
    """

    def form(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                block = row["http_headers"] + (b"" if row["type"] == "revisit" else row["payload"])
                fields = {
                    "WARC-Type": row["type"],
                    "WARC-Record-ID": row["record_id"],
                    "WARC-Target-URI": row["url"],
                    "WARC-Date": row["date"],
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Payload-Length": row["payload_bytes"],
                    "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
                    "Content-Type": "application/http; msgtype=response" if row["http_headers"] else "application/octet-stream",
                    "Content-Length": len(block),
                }
                if row["refers_to"]:
                    fields |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.append("\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())]).encode() + b"\r\n\r\n" + block)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    text = records.mapInArrow(form, "record binary").select(F.col("record").cast("string"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def with_revisits(spark: SparkSession, records: DataFrame, order: F.Column, least_bytes: int = 100) -> DataFrame:
    """Turn responses whose payload an earlier one (by ``order``) already has into revisits of it.

    Payloads under ``least_bytes`` are always stored.  Only identifiers and
    digests are grouped; payloads move once, joined by record.
    """
    small = store(spark, records.select("record_id", "digest", "payload_bytes", "type", order.alias("order")), "digests").where((F.col("payload_bytes") >= least_bytes) & (F.col("type") == "response"))
    first = small.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct("order", "record_id")).alias("first")).where("copies > 1")
    revisits = small.join(first, "digest").where("record_id <> first.record_id").select("record_id", F.col("first.record_id").alias("original"))
    joined = records.join(revisits, "record_id", "left")
    return joined.withColumn("type", F.when(F.col("original").isNull(), F.col("type")).otherwise("revisit")).withColumn("refers_to", F.col("original")).drop("original")


def convert_archives(spark: SparkSession, arc_path: str, order: F.Column | None = None, warc_path: str | None = None) -> str:
    """Convert a folder of ARC files to a new folder of WARC files and return its path.

    Of equal payloads the first by ``order`` (date, then identifier, if not given) is stored.
    """
    records = read_arc(spark, arc_path)
    path = warc_path or fresh_dir(spark, "warc")
    write_warc(with_revisits(spark, records, F.struct("date", "record_id") if order is None else order), path)
    return path
