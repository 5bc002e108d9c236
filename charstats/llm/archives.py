"""Converting legacy ARC web archives to WARC.

An ARC file opens with a ``filedesc`` record that names its version, and every
record after it is a header line with that version's fields, the last of them
the length of what follows. WARC records also need an identifier, a type, a
timestamp and digests, which are made here from what the ARC record holds. A
payload that was captured before is not stored again: its record becomes a
revisit of the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charstats.llm.shared_files import make_folder, open_file, whole_file
from charstats.llm.stored import stored

#: The fields of a record's header line, by version of the file.
ARC_FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"],
}
RECORD_SCHEMA = "record_id string, archive string, number long, url string, ip string, date string, type string, http_head binary, payload binary"
WARC_SCHEMA = "record_id string, warc_type string, url string, date string, refers_to string, payload_digest string, http_head binary, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


def _plain(stream: BinaryIO) -> BinaryIO:
    """The stream, decompressed if it is gzip (of one member or many)."""
    start = stream.read(2)
    stream.seek(0)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream) if start == b"\x1f\x8b" else stream, 1 << 20)


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """An HTTP response's head, with the blank line that ends it, and its body; no head for anything else."""
    if block.startswith(b"HTTP/"):
        head, end, body = block.partition(b"\r\n\r\n")
        if end:
            return head + end, body
    return None, block


def arc_records(stream: BinaryIO, name: str) -> Iterator[dict[str, Any]]:
    """The records of one ARC file, without its ``filedesc`` records.

    ``length`` counts the bytes that follow the header line; a record that the
    end of the file cuts short keeps the bytes there are. A line that is no
    header of the file's version raises ValueError.
    """
    stream, fields, number = _plain(stream), None, 0
    while line := stream.readline():
        if not line.strip():
            continue
        is_description = line.startswith(b"filedesc://")
        names = ARC_FIELDS[1] if is_description else fields
        # A URL can hold spaces, the other fields can't.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1) if names else []
        if not names or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"{name}: no ARC header after record {number}: {line[:80]!r}")
        content = stream.read(int(values[-1]))
        if is_description:
            version = content.split(None, 1)[0].decode("ascii", "replace") if content.strip() else ""
            if not version.isdigit() or int(version) not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version!r}")
            fields = ARC_FIELDS[int(version)]
            continue
        record = dict(zip(names, values))
        head, payload = split_http(content)
        identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number} {record['url']} {record['date']}")
        yield {
            "record_id": f"<urn:uuid:{identity}>",
            "archive": name,
            "number": number,
            "url": record["url"],
            "ip": record["ip"],
            "date": record["date"],
            "type": record["type"],
            "http_head": head,
            "payload": payload,
        }
        number += 1


def warc_records(stream: BinaryIO, name: str) -> Iterator[dict[str, Any]]:
    """The response, resource and revisit records of one WARC file."""
    stream = _plain(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC header: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if fields["warc-type"] in ("response", "resource", "revisit"):
            head, payload = split_http(block)
            yield {
                "record_id": fields["warc-record-id"],
                "warc_type": fields["warc-type"],
                "url": fields.get("warc-target-uri"),
                "date": fields["warc-date"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "http_head": head,
                "payload": payload,
            }


def _read(spark: SparkSession, folder: str, parse: Callable, schema: str) -> DataFrame:
    """The records of all files below ``folder``, each file read once from front to back by one task."""
    names = [column.split()[0] for column in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=types)

        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        types = pa.schema([(n, kinds[column.split()[1]]) for n, column in zip(names, schema.split(", "))])
        for paths in batches:
            for path in paths["path"].to_pylist():
                with open_file(path) as stream:
                    for record in parse(stream, path.rpartition("/")[2]):
                        rows.append(record)
                        size += len(record["payload"]) + 500
                        if size >= _BATCH_BYTES:
                            yield batch()
                            rows, size = [], 0
        yield batch()

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path").mapInArrow(records, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files below ``folder``, compressed or not; ``date`` is YYYYMMDDhhmmss."""
    return _read(spark, folder, arc_records, RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured response below ``folder``; a revisit has its head, but no payload."""
    return _read(spark, folder, warc_records, WARC_SCHEMA)


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _iso(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own, so that readers can seek to it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value not in (None, "", "-")]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def warc_record(row: dict[str, Any]) -> bytes:
    """The WARC record of one ARC record; a revisit if ``row['first']`` names another record."""
    first, head = row["first"], row["http_head"]
    block = (head or b"") + (b"" if first else row["payload"])
    fields = {
        "WARC-Type": "revisit" if first else "response" if head else "resource",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": _iso(row["date"]),
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response" if head else row["type"],
    }
    if first:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": first["record_id"],
            "WARC-Refers-To-Target-URI": first["url"],
            "WARC-Refers-To-Date": _iso(first["date"]),
        }
    return _record(fields, block)


def convert_arc(spark: SparkSession, source: str, target: str, order: Column | None = None, least_bytes: int = 100) -> DataFrame:
    """Convert the ARC files below ``source`` to WARC files in ``target``; ``(file, n_records)`` of each is returned.

    Of the records with equal payloads of at least ``least_bytes``, the one that
    is first by ``order`` (a column over the records of :func:`read_arc`; by
    default their date) is stored whole, and the others as revisits of it.
    """
    records = read_arc(spark, source).withColumn("digest", F.sha2("payload", 256))
    order = F.col("date") if order is None else order
    long = records.where(F.length("payload") >= least_bytes)
    first = F.min(F.struct(order.alias("place"), "record_id", "url", "date"))
    firsts = long.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts.select("digest", F.col("first").dropFields("place").alias("first")), "first-captures")
    same = F.when(F.col("first.record_id") != F.col("record_id"), F.col("first"))
    # In a fixed order, a task that runs again writes the same file.
    rows = records.join(firsts, "digest", "left").withColumn("first", same).sortWithinPartitions("archive", "number")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        name, n = f"converted-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with whole_file(f"{target}/{name}") as out:
            info = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
                "WARC-Date": _iso(batch["date"][0].as_py()),
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            out.write(_record(info, b"format: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"))
            while batch is not None:
                for i in range(batch.num_rows):
                    out.write(warc_record({name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}))
                n += batch.num_rows
                batch = next(batches, None)
        yield pa.record_batch([pa.array([name]), pa.array([n])], names=["file", "n_records"])

    make_folder(target)
    return stored(rows.mapInArrow(write, "file string, n_records long"), "converted")


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured response below ``folder`` by size and digest of its payload, revisits too.

    ``(record_id, warc_type, url, http_head, payload_bytes, payload_digest, revisited)``.
    The digest is the SHA-256 in lower-case hex. ``revisited`` is NULL for a
    response and otherwise the record that holds the payload, with its
    ``record_id``, ``url``, ``http_head`` and ``payload_bytes``.
    """
    digest = F.when(F.col("warc_type") == "revisit", F.substring("payload_digest", len("sha256:") + 1, 64)).otherwise(F.sha2("payload", 256))
    size = F.length("payload").cast("long").alias("payload_bytes")
    records = read_warc(spark, folder).select("record_id", "warc_type", "url", "http_head", "refers_to", size, digest.alias("payload_digest"))
    records = stored(records, "captures")
    whole = records.where("warc_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.struct("record_id", "url", "http_head", "payload_bytes").alias("revisited")
    )
    joined = records.join(whole, "refers_to", "left").drop("refers_to")
    return joined.withColumn("payload_bytes", F.coalesce("revisited.payload_bytes", "payload_bytes"))
