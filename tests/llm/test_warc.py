"""Web archives: round trips of made-up pages, and archives that the test damages on purpose."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from ledgercast.llm import warc
from ledgercast.session import table_path

PAGE = "<html>" + "the same page " * 20 + "</html>"


def expected(pages: list[tuple]) -> dict:
    """Per (page_id, digest): size, type and what it refers to, from (page_id, html) rows."""
    first: dict[bytes, int] = {}
    bodies = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, body in bodies:
        if page_id is not None:
            first[body] = min(page_id, first.get(body, page_id))
    rows = {}
    for page_id, body in bodies:
        other = first.get(body) if len(body) >= 100 and first.get(body) != page_id else None
        rows[page_id, hashlib.sha256(body).hexdigest()] = len(body), "response" if other is None else "revisit", other
    return rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_pages_come_back_from_their_archives(spark, request, tables):
    root = request.getfixturevalue(tables)
    pages = [tuple(r) for r in spark.read.parquet(table_path(root, "pages")).select("page_id", "html").collect()]
    got = warc.archive_pages(spark, root).collect()
    assert len(got) == len(pages)
    assert {(r[0], r[2]): (r[1], r[3], r[4]) for r in got} == expected(pages)


def test_copies_refer_to_the_first_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5_000)
    embedded = "é WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n " * 9
    pages = [(5, PAGE), (3, PAGE), (3, PAGE), (9, PAGE), (None, PAGE), (1, None), (2, ""), (4, "short"), (6, "short"),
             (7, embedded), (8, "x" * 3_000_000)]
    rows = [(k, f"http://a/{k}\r\nb c", html, "x") for k, html in pages]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, digest string").repartition(2)
    warc.write_archives(table, str(tmp_path / "warc"))
    got = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert len({r["archive"] for r in got}) > 2 and not any(r["problem"] for r in got)
    texts = sorted((r["headers"]["warc-record-id"], r["payload"].decode()) for r in got)
    copies = {5, 9, None}
    assert texts == sorted((f"<urn:page:{'' if k is None else k}>", "" if k in copies else html or "") for k, html in pages)
    assert {r["headers"]["warc-refers-to"] for r in got if r["headers"]["warc-type"] == "revisit"} == {"<urn:page:3>"}
    assert {r["headers"]["warc-target-uri"] for r in got} >= {"http://a/7%0D%0Ab c"}
    warc.write_archives(table.where("false"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def record(name: str, body: bytes) -> bytes:
    digest = hashlib.sha1(body).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nX-Folded: a\r\n b\r\nWARC-Block-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


RECORDS = [record(str(k), b"body %d " % k * 30 + b"\x1f\x8b\x08 WARC/1.0\r\n") for k in range(6)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(pack):
    parts = [pack(r) for r in RECORDS]
    parts[1] = parts[1][:-40] + b"?" + parts[1][-39:]  # a changed byte
    parts[3] = parts[3][: len(parts[3]) // 2]  # a lost end
    parts.append(b"\x00" * 10)
    data = b"".join(parts)
    found = list(warc.salvage(data))
    assert [x.headers.get("warc-record-id") for x in found] == ["0", None, "2", None, "4", "5", None]
    assert [x.begin for x in found] == [sum(map(len, parts[:k])) for k in range(7)]
    assert [x.end for x in found] == [*[x.begin for x in found[1:]], len(data)]
    assert all(x.problem for x in found if not x.headers) and found[0].headers["x-folded"] == "a b"
    assert found[2].block.startswith(b"body 2 ")


def test_archives_packed_as_a_whole_and_empty_ones():
    assert [x.headers["warc-record-id"] for x in warc.salvage(gzip.compress(b"".join(RECORDS)))] == list("012345")
    assert list(warc.salvage(b"")) == []
    assert [(x.begin, x.end, bool(x.problem)) for x in warc.salvage(b"no archive")] == [(0, 10, True)]


def test_gaps_of_damaged_files_are_returned_beside_the_records(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(RECORDS[0] + b"lost bytes" + RECORDS[1])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(RECORDS[2]))
    got = warc.read_archives(spark, str(tmp_path)).collect()
    gap, = [r for r in got if r["problem"]]
    assert len(got) == 4 and (gap["begin"], gap["end"]) == (len(RECORDS[0]), len(RECORDS[0]) + 10)
    assert gap["archive"].endswith("a.warc") and not gap["headers"]
