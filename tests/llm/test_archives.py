"""Conversion of hand-made ARC files of both versions, read back record by record."""

import gzip
import hashlib

from pyspark.sql.functions import regexp_extract

from cohortscope.llm.archives import convert_arc, damaged_files, read_warc, warc_date

PAGE = b"<html>" + b"same page " * 20 + b"</html>"


def answer(body: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    between = {1: "", 2: "200 - - 0 old.arc "}[version]
    names = "URL IP-address Archive-date Content-type " + {
        1: "", 2: "Result-code Checksum Location Offset Filename "}[version] + "Archive-length"
    about = f"{version} 0 Maker\n{names}\n".encode()
    out = f"filedesc://old.arc 0.0.0.0 19990101000000 text/plain {between}{len(about)}\n".encode()
    out += about + b"\n"
    for url, date, block in records:
        out += f"{url} 192.0.2.7 {date} text/html {between}{len(block)}\n".encode() + block + b"\n"
    return out


def test_both_versions_become_one_archive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(arc(1, [
        ("http://b.org/", "19990203040506", answer(PAGE)),
        ("http://b.org/with space", "1999", answer(b"")),
        ("http://c.org/", "bad", answer(b"short\r\n\r\nWARC/1.1\r\n")),
        ("dns:b.org", "19990203040506", b"no http \xff\x00 at all")]))
    (tmp_path / "in/b.arc.gz").write_bytes(gzip.compress(arc(2, [
        ("http://a.org/", "20000203040506", answer(PAGE)),
        ("http://c.org/2", "20000203040506", answer(b"short\r\n\r\nWARC/1.1\r\n")),
        ("http://z.org/", "20000203040506", answer(PAGE))])[:-150]))  # the last one is cut off
    read = lambda path: spark.read.format("binaryFile").load(path)
    convert_arc(read(str(tmp_path / "in")), str(tmp_path / "out"))
    rows = {r.target_uri: r for r in read_warc(read(str(tmp_path / "out"))).collect()}

    assert len(rows) == 6 and len({r.record_id for r in rows.values()}) == 6
    first, again = rows["http://a.org/"], rows["http://b.org/"]
    assert (first.record_type, again.record_type) == ("response", "revisit")
    assert again.refers_to_uri == "http://a.org/" and again.date == "1999-02-03T04:05:06Z"
    for row in (first, again):
        assert row.payload_bytes == len(PAGE)
        assert row.payload_digest == hashlib.sha256(PAGE).hexdigest()
    assert rows["http://c.org/"].record_type == rows["http://c.org/2"].record_type == "response"
    assert rows["http://b.org/with space"].payload_bytes == 0
    assert rows["dns:b.org"].record_type == "resource"
    assert rows["dns:b.org"].payload_bytes == len(b"no http \xff\x00 at all")
    assert all(r.intact is not False for r in rows.values())


def test_dates():
    assert warc_date("20200131120000") == "2020-01-31T12:00:00Z"
    assert warc_date("1999") == "1999-01-01T00:00:00Z"
    assert warc_date("soon") == warc_date("19991399256199") == "1970-01-01T00:00:00Z"


def test_damaged_files_give_what_stands_before_the_damage(spark, tmp_path):
    good = arc(1, [(f"http://a.org/{i}", "2000", answer(PAGE + b"%d" % i)) for i in range(3)])
    files = {"good.arc": (good, 3), "cut.arc": (good[:-9], 2), "empty.arc": (b"", 0),
             "cut.arc.gz": (gzip.compress(good + bytes(range(256)) * 9)[:-8], 3),
             "odd.arc": (good + b"no record line\n", 3), "none.arc": (b"no archive\n", 0)}
    (tmp_path / "in").mkdir()
    for name, (content, _) in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    read = spark.read.format("binaryFile").load(str(tmp_path / "in"))
    convert_arc(read, str(tmp_path / "out"))
    found = read_warc(spark.read.format("binaryFile").load(str(tmp_path / "out")))
    assert found.count() == sum(n for _, n in files.values())
    assert {row.path.rsplit("/", 1)[1]: row.n_records for row in damaged_files(read).collect()} == {
        name: n for name, (_, n) in files.items() if name not in ("good.arc", "empty.arc")}


def test_shared_payloads_by_comparing_all(spark, tmp_path):
    sizes = [0, 0, 99, 99, 100, 100, 300, 100, 101, 300]  # a reference is made from 100 bytes on
    pages = {f"http://a.org/{i}": b"x" * size for i, size in enumerate(sizes)}
    (tmp_path / "in").mkdir()
    for part in (0, 1):
        (tmp_path / "in" / f"{part}.arc").write_bytes(arc(1 + part, [
            (url, "2000", answer(body)) for i, (url, body) in enumerate(pages.items())
            if i % 2 == part]))
    order = regexp_extract("target_uri", "[0-9]+$", 0).cast("int")
    convert_arc(spark.read.format("binaryFile").load(str(tmp_path / "in")), str(tmp_path / "out"),
                order=order)
    found = read_warc(spark.read.format("binaryFile").load(str(tmp_path / "out"))).collect()
    assert len(found) == len(pages)
    for row in found:
        body = pages[row.target_uri]
        first = min(url for url in pages if pages[url] == body)
        revisit = len(body) >= 100 and row.target_uri != first
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to_uri == (first if revisit else None)
        assert row.payload_bytes == len(body)
