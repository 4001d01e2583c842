"""WARC records in ZIP archives: written once, then read by position without extracting anything.

An archive is a ZIP file with two stored (uncompressed) members: ``archive/data.warc`` and
``indexes/index.cdx``, one line per record with its page, offset and length inside the WARC member.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc", "indexes/index.cdx"
ARCHIVE_BYTES = 256 << 20
LEAST_REVISIT = 1000
EPOCH = "1970-01-01T00:00:00Z"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """A file system and path for a URI or a local path; Hadoop writes local URIs with one slash, and S3 as s3a."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri)) if "://" in uri else (fs.LocalFileSystem(), uri)


@dataclass
class Member:
    """A file in an archive: where its bytes begin and how many there are."""

    name: str
    offset: int
    size: int


def stored_members(file) -> list[Member]:
    """The stored members of a seekable ZIP file, from its central directory, ZIP64 or not."""
    file.seek(0, 2)
    length = file.tell()
    tail_at = max(0, length - 22 - 65_535)
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (size, start):
        locator = tail_at + at - 20
        file.seek(locator)
        (record,) = struct.unpack_from("<Q", file.read(20), 8)
        file.seek(record)
        count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, members, at = file.read(size), [], 0
    for _ in range(count):
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, in this order, of the fields that are all ones
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            file.seek(header + 26)
            n_name_here, n_extra_here = struct.unpack("<HH", file.read(4))
            members.append(Member(name, header + 30 + n_name_here + n_extra_here, packed))
        at += 46 + n_name + n_extra + n_comment
    return members


def _record(row) -> bytes:
    """A WARC record with the HTTP header of the page; a revisit leaves the payload out."""
    page = f"<urn:page:{row.page_id}>"
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if row.refers_to is None else 'revisit'}", f"WARC-Record-ID: {page}",
            f"WARC-Date: {EPOCH}", f"WARC-Target-URI: {' '.join((row.url or '').split())}",
            f"WARC-Payload-Digest: sha1:{row.payload_digest}"]
    if row.refers_to is None:
        body += row.payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row.refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record into archives under ``folder``.

    A null html is an empty payload.  Of records with equal payloads of at least 1000 bytes the one with
    the largest page_id holds the payload and the others refer to it.  Returns the written table of
    archives (path, records).  Archives get a name of their own on every attempt, and only those in the
    table count, so a task that runs again leaves no doubled records.  Rows with a null page_id are left out.
    """
    rows = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    holders = materialize(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "holders")
    rows = rows.join(holders, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder").cast("string"))).drop("holder")

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (row for part in parts for row in part.itertuples())
        row = next(records, None)
        while row is not None:
            system, top = _open(folder)
            system.create_dir(top, recursive=True)
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(f"{top}/{name}") as stream, zipfile.ZipFile(stream, "w") as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < ARCHIVE_BYTES:
                        data = _record(row)
                        member.write(data)
                        index.append(f'{row.page_id} {at} {len(data)}\n')
                        at += len(data)
                        row = next(records, None)
                archive.writestr(INDEX_MEMBER, "".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return materialize(rows.mapInPandas(write, "path string, records long"), "archives")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(fields[name][10:-1]) if name in fields else None
    return page("WARC-Record-ID"), size, digest, kind, page("WARC-Refers-To"), payload if kind == "response" else None


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of the archives in ``archives`` (path), each read by its position in the index.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, with the payload on
    request.  A record whose payload does not match its digest fails the job.
    """
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for part in parts for p in part["path"]):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                members = {m.name: m for m in stored_members(file)}
                data, index = members[WARC_MEMBER], members[INDEX_MEMBER]
                file.seek(index.offset)
                lines, found, size = io.BytesIO(file.read(index.size)), [], 0
                for line in lines:
                    _, at, length = map(int, line.split())
                    file.seek(data.offset + at)
                    found.append(_parse(file.read(length))[: 6 if with_payload else 5])
                    size += length
                    if size > 16 << 20:
                        yield _frame(found, with_payload)
                        found, size = [], 0
                yield _frame(found, with_payload)

    # One task an archive: a shuffle without a number would merge these short rows into a single task.
    paths = archives.select("path").repartition(max(1, archives.count()))
    return paths.mapInPandas(read, columns + ", payload binary" * with_payload)


def _frame(rows: list[tuple], with_payload: bool) -> pd.DataFrame:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][: 5 + with_payload]
    return pd.DataFrame(rows, columns=names, dtype=object)  # whole numbers beside nulls would become floats
