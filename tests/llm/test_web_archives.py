"""Pages written to archives and read back; packages of other writers and readers."""

import hashlib
import io
import zipfile
from pathlib import Path

import pytest

from fieldwalk.llm import web_archives, zip_packages
from fieldwalk.llm.web_archives import parse_record, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, key int"


def packages(folder):
    return [p for p in Path(folder).glob("part-*") if p.stat().st_size]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", 2000)  # several values per package and spans per index
    long = "<p>é\r\n\r\n</p>" * 100
    # Made up: a payload shared by most rows, a pair of copies, short copies, nulls, odd addresses, repeated and missing ids.
    rows = [(i, f"http://a.example/{i}", long) for i in range(60)]
    rows += [(100, "http://b.example/x y\r\nz", "q" * 1000), (101, None, "q" * 1000), (102, "u", "q" * 999), (103, "u", "q" * 999)]
    rows += [(104, "u", None), (105, "u", ""), (106, "u", "z" * 300_000), (107, "u", "r" * 2000), (107, "u", "r" * 2000),
             (None, "u", "only copy " * 200), (None, "u", "q" * 1000), (-5, "u", "negative " * 200)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA), folder)
    largest = {}
    for page, _, html in rows:
        if page is not None:
            largest[html or ""] = max(page, largest.get(html or "", page))
    want = []
    for page, _, html in rows:
        payload = (html or "").encode()
        other = largest.get(html or "", page) if len(payload) >= 1000 else page
        want.append((f"urn:page:{'' if page is None else page}", "response" if other == page else "revisit",
                     None if other == page else f"urn:page:{other}", len(payload), hashlib.sha1(payload).hexdigest(),
                     payload if other == page else None))
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
            None if r.payload is None else bytes(r.payload)) for r in read_archives(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    for path in packages(folder):  # another reader finds the same members whole
        assert zipfile.ZipFile(path).testzip() is None


def test_no_pages_make_no_packages(spark, tmp_path):
    folder = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert packages(folder) == [] and read_archives(spark, folder).count() == 0


def read_at(content):
    return lambda size, offset: content[offset:offset + size]


@pytest.mark.parametrize("comment", [b"", b"a comment that holds PK\x05\x06 and more than twenty-two bytes"])
def test_directories_of_other_writers(comment):
    """Members with and without the 64-bit form, stored and compressed."""
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as package:
        package.writestr("archive/a", b"stored bytes")
        package.writestr("b", b"c" * 1000, zipfile.ZIP_DEFLATED)
        with package.open("wide", "w", force_zip64=True) as member:
            member.write(b"wide form")
        package.comment = comment
    content = target.getvalue()
    found = {m.name: m for m in zip_packages.members(read_at(content), len(content))}
    assert {n: m.stored for n, m in found.items()} == {"archive/a": True, "b": False, "wide": True}
    for name, data in (("archive/a", b"stored bytes"), ("wide", b"wide form")):
        start = found[name].data_at(read_at(content))
        assert content[start:start + found[name].size] == data


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP package"):
        list(zip_packages.members(read_at(b"plain text" * 100), 1000))


def test_plain_records_are_understood():
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: text/plain\r\n"
              b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    assert parse_record(record) == ("urn:x:1", "resource", None, None, 5, hashlib.sha1(b"hello").hexdigest(), b"hello")
