"""Archive conversion on hand-written records; all captures are made up for the tests."""

import os
from urllib.parse import urlparse

import pytest

from webtrail.llm.web_archive import arc_records, convert_archives, read_warc

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def archive(version, records):
    fields = b"" if version is V1 else b" 200 - - 0 a.arc"
    out = b"filedesc://a.arc 0.0.0.0 20200102030405 text/plain%s %d\n%s\n" % (fields, len(version), version)
    for url, data in records:
        out += b"%s 192.0.2.1 20200102030405 text/html%s %d\n%s\n" % (url, fields, len(data), data)
    return out


def test_both_versions_convert(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    body = b"\xff\r\n\r\nbody " * 20
    os.makedirs(folder := urlparse(scratch).path)
    for name, version, records in (("a", V1, [(b"http://a/", http + body), (b"dns:a", b"1.2.3.4")]), ("b", V2, [(b"http://b/", http + body), (b"http://c/", http)])):
        with open(f"{folder}/{name}.arc", "wb") as file:
            file.write(archive(version, records))
    rows = {r.url: r for r in read_warc(spark, convert_archives(spark, scratch)).collect()}
    assert sorted(rows) == ["dns:a", "http://a/", "http://b/", "http://c/"]
    assert sorted(rows[u].type for u in ("http://a/", "http://b/")) == ["response", "revisit"]
    stored, again = sorted((rows["http://a/"], rows["http://b/"]), key=lambda r: r.type)
    assert bytes(stored.payload) == body and again.refers_to == stored.record_id and again.payload_bytes == len(body)
    assert rows["dns:a"].type == "resource" and rows["http://c/"].payload_bytes == 0
    assert stored.date == "2020-01-02T03:04:05Z"


def test_truncated_record_is_an_error():
    with pytest.raises(ValueError):
        list(arc_records(archive(V1, [(b"http://a/", b"data")])[:-3]))
