"""Web archives (WARC): writing pages, and reading archives that may be damaged.

Writing: every page becomes a ``response`` record with its HTTP headers and the whole page. Of
pages with equal content, only the one with the smallest id is stored in full; the others become
``revisit`` records that refer to it. Content below ``SHORT_PAYLOAD`` bytes is always stored. Rows
that repeat the smallest id are all stored, and pages without an id refer to one that has an id.

Reading: every record is checked (version line, headers, length, the blank lines after it, its
digest if it has one). After a failed check, the reader looks for the next version line or
compressed member that passes all checks and goes on there. The bytes in between are returned as a
gap with the reason. Plain archives and archives with gzip members can be read; each record that is
written is a member of its own.

Null pages are empty pages. Line breaks in addresses are percent-encoded. Other columns are ignored.
An archive is read as a whole by one task, so archives should stay far below a task's memory:
``write_archives`` starts a new one after about ``ARCHIVE_BYTES`` of uncompressed pages.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgercast.llm.documents import whole_text
from ledgercast.session import cut_lineage, run_folder, table_path

SHORT_PAYLOAD = 100
ARCHIVE_BYTES = 64_000_000
_BATCH_BYTES = 8_000_000
_STEP = 65_536
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A member without content may stand between any two members, so it can separate the rows of a text file.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_FOUND = {
    "archive": "string", "begin": "long", "end": "long", "problem": "string",
    "headers": "map<string,string>", "http": "map<string,string>", "payload": "binary",
}


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """Null for null values, which ``concat_ws`` leaves out."""
    return F.concat(F.lit(f"{name}: "), value)


def find_revisits(pages: DataFrame) -> DataFrame:
    """``record`` and ``digest`` of the pages whose content is stored elsewhere, and the record that stores it.

    ``pages`` has page_id, digest and n_bytes. Copies meet their first page as short rows without content.
    """
    long = pages.where(F.col("n_bytes") >= SHORT_PAYLOAD).select("digest", "page_id")
    stored = long.groupBy("digest").agg(F.min("page_id").alias("stored_id"))
    copies = long.join(stored, "digest").where(~F.col("page_id").eqNullSafe(F.col("stored_id")))
    return copies.select(
        _page_urn(F.col("page_id")).alias("record"), "digest", _page_urn(F.col("stored_id")).alias("refers_to")
    ).distinct()


def warc_record(date: Column) -> Column:
    """A whole record, without the blank lines that end it, of record, url, digest, refers_to and html."""
    stored, body = F.col("refers_to").isNull(), whole_text("html")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(stored, F.concat(http, body)).otherwise(http)
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.when(stored, "response").otherwise("revisit")),
        _header("WARC-Record-ID", F.col("record")),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", address),
        _header("WARC-Profile", F.when(~stored, _PROFILE)),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )


@F.pandas_udf(BinaryType())
def _packed(records: pd.Series) -> pd.Series:
    """Each record as a gzip member, with the blank lines that end it."""
    return records.map(lambda record: gzip.compress(record.encode() + b"\r\n\r\n", mtime=0))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes all ``pages`` (page_id, url, html) as compressed archives into the new ``folder``."""
    body = whole_text("html")
    facts = cut_lineage(pages.select(
        "page_id", F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("n_bytes")
    ))
    mean = facts.agg(F.avg("n_bytes")).first()[0] or 0
    rows = pages.select(_page_urn(F.col("page_id")).alias("record"), "url", "html", F.sha2(body, 256).alias("digest"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = rows.join(find_revisits(facts), ["record", "digest"], "left").select(_packed(warc_record(now)).cast("string"))
    # the text writer passes bytes through as they are; the encoding only tells how the separator is meant
    records.write.options(
        lineSep=_EMPTY_MEMBER, encoding="ISO-8859-1", maxRecordsPerFile=max(1, int(ARCHIVE_BYTES / (mean + 1_000)))
    ).text(folder)


@dataclass
class Found:
    """A record, or a gap if ``problem`` is set; positions are bytes of the archive, ``end`` is exclusive."""

    begin: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


class Damage(Exception):
    """What a check of a record found."""


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields with names in lower case; lines that start with white space go on with the field before."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace")).split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise Damage("header line without a name")
        fields[name.strip().lower()] = value.strip()
    return fields


def _check_digest(block: bytes, labelled: str) -> None:
    """Digests may be written in hexadecimal or base 32; unknown algorithms are not checked."""
    algorithm, _, value = labelled.partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if value.lower() != digest.hex() and value.upper().rstrip("=") != base64.b32encode(digest).decode().rstrip("="):
            raise Damage("digest differs")


def read_record(data: bytes, begin: int) -> Found:
    """The uncompressed record at ``begin``; raises ``Damage`` if it fails a check."""
    version = _START.match(data, begin)
    if not version:
        raise Damage("no version line")
    head = data.find(b"\r\n\r\n", version.end())
    if head < 0:
        raise Damage("headers do not end")
    headers = _fields(data[version.end():head])
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise Damage("no length")
    end = head + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damage("wrong length")
    block = data[head + 4:end]
    _check_digest(block, headers.get("warc-block-digest", ""))
    return Found(begin, end + 4, headers=headers, block=block)


def read_member(data: bytes, begin: int) -> tuple[list[Found], int]:
    """Records of the gzip member at ``begin``, with the member's positions, and its end."""
    inflate, content, at = zlib.decompressobj(31), [], begin
    while not inflate.eof:
        if at >= len(data):
            raise Damage("compressed member does not end")
        try:
            content.append(inflate.decompress(data[at:at + _STEP]))
        except zlib.error as error:
            raise Damage("compressed member is damaged") from error
        at += _STEP
    end = min(at, len(data)) - len(inflate.unused_data)
    found = [Found(begin, end, x.problem, x.headers, x.block) for x in salvage(b"".join(content))]
    if found and all(x.problem for x in found):
        raise Damage("compressed member without a record")
    return found, end


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive that pass their checks, and the gaps between them, in order."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b\x08", at):
                found, end = read_member(data, at)
            else:
                found, end = [record := read_record(data, at)], record.end
        except Damage as damage:
            if gap is None:
                gap, problem = at, str(damage)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at, problem)
            gap = None
        yield from found
        at = end
        while data.startswith(b"\r\n", at):  # more blank lines than a record needs
            at += 2
    if gap is not None:
        yield Found(gap, len(data), problem)


def _row(archive: str, found: Found) -> tuple:
    http, payload = {}, found.block
    if found.headers.get("content-type", "").startswith("application/http"):
        head, _, payload = found.block.partition(b"\r\n\r\n")
        http = dict(
            (name.strip().lower(), value.strip())
            for name, colon, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]) if colon
        )
    return archive, found.begin, found.end, found.problem, found.headers, http, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``; gaps have a ``problem`` and neither headers nor payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for found in salvage(data):
                    rows.append(_row(archive, found))
                    size += len(found.block)
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=[*_FOUND])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=[*_FOUND])

    schema = ", ".join(f"{name} {kind}" for name, kind in _FOUND.items())
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, schema)


def _page_id(urn: Column) -> Column:
    return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages into archives, reads these back, and returns what each page's record says.

    What was read is kept beside the archives: records under ``read/gap=false``, gaps under ``read/gap=true``.
    """
    folder = run_folder(spark, "web_archive")
    write_archives(spark.read.parquet(table_path(root, "pages")), f"{folder}/warc")
    stored = F.col("headers")["warc-type"] == "response"
    found = read_archives(spark, f"{folder}/warc").select(
        _page_id(F.col("headers")["warc-record-id"]).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http")["content-length"]).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(
            F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
        ).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        _page_id(F.col("headers")["warc-refers-to"]).alias("refers_to"),
        "archive", "begin", "end", "problem", F.col("problem").isNotNull().alias("gap"),
    )
    found.write.partitionBy("gap").parquet(f"{folder}/read")
    return spark.read.schema(found.schema).parquet(f"{folder}/read").where("NOT gap").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
