"""Archives written and read back, whole and damaged on purpose.  All pages are made up."""

from __future__ import annotations

import zlib

import pytest

from shopflow.llm.web_archives import payload_digest, read_archives, record_bytes, salvage, write_archives

PAGES = [(1, "http://a.example/x y?q=ä", "same"), (2, None, "same"), (9, "http://b.example/", "same"), (3, "http://c.example/", None),
         (4, "", ""), (5, "http://d.example/", "Größe \r\n\r\nWARC/1.1\r\n\x00"), (None, "http://e.example/", "same"),
         (None, "http://f.example/", "alone"), (7, "http://g.example/", "x" * 17_000_000)]
DATE = "2024-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "new")
    write_archives(spark.createDataFrame([(*page, "own") for page in PAGES], "page_id long, url string, html string, digest string"), folder)
    return {(row.record_id, row.target_uri): row for row in read_archives(spark, folder).collect()}


def test_equal_payloads_are_stored_once(archived):
    rows = {key[0]: row for key, row in archived.items()}
    assert len(archived) == len(PAGES) and not any(row.problem for row in archived.values())
    assert {name: row.refers_to for name, row in rows.items() if row.record_type == "revisit" and name != "urn:page:"} == {
        "urn:page:1": "urn:page:9", "urn:page:2": "urn:page:9", "urn:page:3": "urn:page:4"}
    for page_id, _, html in PAGES:
        if page_id is not None:
            data = (html or "").encode()
            row = rows[f"urn:page:{page_id}"]
            assert (row.payload_bytes, row.payload_digest) == (len(data), payload_digest(data))
            assert row.payload == (data if row.record_type == "response" else None)
    assert archived["urn:page:", "http://e.example/"].refers_to == "urn:page:9"
    assert archived["urn:page:", "http://f.example/"].record_type == "response"
    assert rows["urn:page:1"].target_uri == "http://a.example/x%20y?q=%C3%A4"


def test_an_empty_table_gives_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_records_after_damage_are_recovered(packed):
    records = [record_bytes(f"urn:page:{i}", "http://a.example/", f"page {i} ".encode() * 300, None, DATE) for i in range(6)]
    parts = [zlib.compress(record, 6, 31) if packed else record for record in records]
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    data = bytearray(b"".join(parts))
    # Record 1 is cut short, bytes inside record 3 (its lengths, if uncompressed) are overwritten, and the file ends in record 5.
    header = starts[3] + (len(parts[3]) // 2 if packed else records[3].index(b"Content-Length: "))
    data[header:header + 20] = b"\xff" * 20
    damaged = bytes(data[:starts[2] - 9] + data[starts[2]:-5])
    found = [(at, size, record and record.fields["warc-record-id"]) for at, size, record in salvage(damaged)]
    assert [name for *_, name in found] == ["<urn:page:0>", None, "<urn:page:2>", None, "<urn:page:4>", None]
    assert found[1][:2] == (starts[1], len(parts[1]) - 9) and found[3][:2] == (starts[3] - 9, len(parts[3]))
    assert sum(size for _, size, _ in found) == len(damaged)


def test_a_payload_that_differs_from_its_digest_is_reported(spark, tmp_path):
    good = record_bytes("urn:page:1", "http://a.example/", b"sound", None, DATE)
    (tmp_path / "a.warc").write_bytes(good.replace(b"sound", b"found") + good + b"left over")
    rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.problem for row in rows] == ["payload differs from its digest", None, "unreadable"]
    assert (rows[2].offset, rows[2].length) == (2 * len(good), 9)
