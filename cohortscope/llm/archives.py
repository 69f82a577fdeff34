"""Turning legacy ARC web archives into WARC archives, and reading those.

An ARC file starts with a block that names its version and the fields of its record lines; each
record is such a line and as many bytes as its last field declares. ARC knows neither record ids
nor types nor digests of the payload: the conversion makes them, and stores a payload that several
records share only once, the others referring to it.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.session import checkpoint_dir

# Shorter payloads are stored anew each time: a reference would not be smaller.
MIN_SHARED_BYTES = 100
# Bytes of records that a task hands on at once.
BATCH_BYTES = 8 << 20
# Records end with this; as the text writer's line separator it makes rows a valid archive.
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORDS = ("record_id string, target_uri string, date string, head binary, payload binary, "
               "payload_bytes bigint, payload_digest string")
WARC_RECORDS = ("record_id string, record_type string, target_uri string, date string, "
                "payload_bytes bigint, payload_digest string, refers_to_uri string, "
                "intact boolean")


# What reading a damaged file raises: cut or broken compression, or a line that is no record line.
_DAMAGE = (EOFError, OSError, zlib.error, ValueError, LookupError)


class _Gunzipped(io.RawIOBase):
    """The contents of gzip members in a row. Where they are cut off, all that can be read comes
    before the error."""

    def __init__(self, content: bytes):
        self.source, self.rest = io.BytesIO(content), b""
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            self.rest = self.rest or self.source.read(1 << 16)
            if self.member.eof:
                if not self.rest:
                    return 0
                self.member = zlib.decompressobj(31)
            data = self.member.decompress(self.rest, len(buffer))
            if not data and not self.rest:
                raise EOFError("the compressed data is cut off")
            self.rest = self.member.unused_data or self.member.unconsumed_tail
            if data:
                buffer[:len(data)] = data
                return len(data)


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(_Gunzipped(content)) if content[:2] == b"\x1f\x8b" \
        else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its empty line) and payload of a stored answer; other blocks are all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def warc_date(arc_date: str) -> str:
    """``20200131120000`` as ``2020-01-31T12:00:00Z``; what is missing or no date starts 1970."""
    digits = arc_date if re.fullmatch("[0-9]{4,14}", arc_date) else ""
    try:
        date = datetime.strptime(digits + "19700101000000"[len(digits):], "%Y%m%d%H%M%S")
    except ValueError:  # such as a 13th month
        return warc_date("")
    return f"{date:%Y-%m-%dT%H:%M:%SZ}".rjust(20, "0")


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, gzipped or not, as rows of ``ARC_RECORDS``. Damage raises an
    error once the records before it are read."""
    stream = _opened(content)
    length = int(stream.readline().rsplit(b" ", 1)[-1])
    fields = stream.read(length).splitlines()[1].decode().split(" ")
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue
        row = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n")
                       .rsplit(" ", len(fields) - 1)))
        block = stream.read(int(row["Archive-length"]))
        if len(block) < int(row["Archive-length"]):
            raise EOFError("a record is cut off")
        number += 1
        head, payload = _http_parts(block)
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}", row["URL"],
               warc_date(row["Archive-date"]), head, payload, len(payload),
               hashlib.sha256(payload).hexdigest())


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``WARC_RECORDS``."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = stream.read(int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]):
            raise EOFError("a record is cut off")
        head, payload = _http_parts(block)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        size, intact = len(payload), None
        if fields["WARC-Type"] == "revisit":
            declared = re.search(rb"(?i)\r\nContent-Length: *([0-9]+)", head)
            size = int(declared[1]) if declared else None
        else:
            intact = hashlib.sha256(payload).hexdigest() == digest
        yield (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields["WARC-Target-URI"],
               fields["WARC-Date"], size, digest, fields.get("WARC-Refers-To-Target-URI"), intact)


def _undamaged(records: Iterator[tuple]) -> Iterator[tuple]:
    """The records up to the first damage."""
    try:
        yield from records
    except _DAMAGE:
        return


def damaged_files(files: DataFrame, kind: str = "arc") -> DataFrame:
    """``path``, readable ``n_records`` and ``damage`` of the ``kind`` of archives (``arc`` or
    ``warc``) that can't be read to their end. Spark's table has no row for a file of no bytes."""
    parse = {"arc": parse_arc, "warc": parse_warc}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                n_records = 0
                try:
                    for _ in parse(path, content.as_py()):
                        n_records += 1
                except _DAMAGE as error:
                    found.append({"path": path, "n_records": n_records,
                                  "damage": f"{type(error).__name__}: {error}"})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("path", pa.string()), ("n_records", pa.int64()), ("damage", pa.string())]))

    return files.select("path", "content").mapInArrow(
        run, "path string, n_records bigint, damage string")


def _records(files: DataFrame, parse, kinds: str, columns: list[str] | None = None) -> DataFrame:
    """Rows that ``parse`` makes of each file of a ``binaryFile`` table, up to a file's first
    damage."""
    names = [part.split()[0] for part in kinds.split(", ")]
    types = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(),
             "boolean": pa.bool_()}
    wanted = [i for i, name in enumerate(names) if columns is None or name in columns]
    chosen = [kinds.split(", ")[i] for i in wanted]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], types[kind.split()[1]])
             for i, kind in zip(wanted, chosen)], [names[i] for i in wanted])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for files_read in batches:
            for at in range(files_read.num_rows):
                for row in _undamaged(parse(files_read["path"][at].as_py(),
                                            files_read["content"][at].as_py())):
                    rows.append(row)
                    held += 200 + sum(len(x) for x in row if isinstance(x, bytes))
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
        yield batch(rows)

    return files.select("path", "content").mapInArrow(run, ", ".join(chosen))


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files (a ``binaryFile`` table). ``intact`` tells whether a stored
    payload has its digest; for revisits it is NULL and the size is the one declared."""
    return _records(files, parse_warc, WARC_RECORDS)


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value,
                    F.lit("\r\n"))


def convert_arc(files: DataFrame, path: str, order: Column | None = None) -> None:
    """Write the records of ARC files (a ``binaryFile`` table) as gzipped WARC files to ``path``.

    Of the records that share a payload of 100 bytes or more, the one with the least ``order``
    (a column over ``target_uri`` and ``date``, by default these two) holds it; the others become
    revisits of it. Equal orders are settled by the record id.

    Of a damaged file, the records before the damage are converted; :func:`damaged_files` names such
    files. An empty payload is a record like others. Without records, an empty archive is written.
    """
    checkpoint_dir(files.sparkSession)
    order = F.struct("target_uri", "date") if order is None else order
    light = _records(files, parse_arc, ARC_RECORDS,
                     ["record_id", "target_uri", "date", "payload_bytes", "payload_digest"])
    light = light.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).select(
        "payload_digest", F.struct(order.alias("order"), "record_id", "target_uri").alias("own"))
    first = light.groupBy("payload_digest").agg(
        F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (light.join(first, "payload_digest").where("own.record_id <> first.record_id")
                .select(F.col("own.record_id").alias("record_id"),
                        F.col("first.record_id").alias("first_id"),
                        F.col("first.target_uri").alias("first_uri")))
    again = F.col("first_id").isNotNull()
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    is_http = F.length("head") > 0
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(again, "revisit").when(is_http, "response")
              .otherwise("resource")),
        _line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.col("target_uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(again, F.concat(
            _line("WARC-Profile", SAME_PAYLOAD),
            _line("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">"))),
            _line("WARC-Refers-To-Target-URI", F.col("first_uri")))).otherwise(""),
        F.when(is_http, _line("Content-Type", "application/http; msgtype=response")).otherwise(""),
        _line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    (_records(files, parse_arc, ARC_RECORDS).join(revisits, "record_id", "left")
     .select(F.concat(record.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))
