import gzip
import hashlib
import io
import os

import pytest

from charstats.llm.archives import arc_records, convert_arc, read_arc, read_warc

V1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def arc(version, description, records):
    """A made-up ARC file of (url, date, content) records."""
    out = b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(description), description)
    for url, date, content in records:
        middle = b"" if version == 1 else b"200 - - 0 made-up.arc "
        out += b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url.encode(), date.encode(), middle, len(content), content)
    return out


def test_header_lines_of_both_versions():
    records = [("http://a.example/b c", "20010203040506", PAGE + b"\n\nline\nfiledesc://x"), ("dns:a", "20010203", b""), ("http://b/", "20010203040507", b"plain")]
    for version, description in ((1, V1), (2, V2)):
        data = arc(version, description, records)
        for stored in (data, gzip.compress(data[:150]) + gzip.compress(data[150:])):
            found = list(arc_records(io.BytesIO(stored), "x.arc"))
            assert [(f["url"], f["date"], (f["http_head"] or b"") + f["payload"]) for f in found] == records
            assert found[0]["http_head"] == PAGE and found[1]["http_head"] is None
            assert len({f["record_id"] for f in found}) == 3


@pytest.mark.parametrize("data", [b"http://a/ 1.1.1.1 2001 text/html 3\nabc\n", arc(1, V1, []) + b"no header\n", arc(1, b"7 0 x\n", [])])
def test_anything_else_is_refused(data):
    with pytest.raises(ValueError, match="x.arc"):
        list(arc_records(io.BytesIO(data), "x.arc"))


def test_round_trip_with_revisits(spark, workdir):
    long, odd = b"the same page " * 20, bytes(range(256)) * 3
    first = [("http://a/", "20010203040506", PAGE + long), ("http://short/", "20010203040500", PAGE + b"x"), ("http://odd/", "2001020304", odd)]
    second = [("http://b/", "20010203040505", PAGE + long), ("http://short/2", "20010203040501", PAGE + b"x"), ("http://none/", "20010203040502", PAGE)]
    os.makedirs(workdir + "/arc/sub dir")
    with open(workdir + "/arc/one.arc", "wb") as out:
        out.write(arc(1, V1, first))
    with open(workdir + "/arc/sub dir/two 2.arc.gz", "wb") as out:
        out.write(gzip.compress(arc(2, V2, second)))
    assert read_arc(spark, workdir + "/arc").count() == 6
    files = convert_arc(spark, workdir + "/arc", workdir + "/warc").collect()
    assert sum(f.n_records for f in files) == 6
    found = {r.url: r for r in read_warc(spark, workdir + "/warc").collect()}
    contents = {url: content for url, _, content in first + second}
    assert found.keys() == contents.keys()
    for url, r in found.items():
        body = contents[url].removeprefix(PAGE)
        assert r.payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
        assert r.payload == (b"" if url == "http://a/" else body)
        assert r.warc_type == {"http://a/": "revisit", "http://odd/": "resource"}.get(url, "response")
    assert found["http://a/"].refers_to == found["http://b/"].record_id and found["http://odd/"].date == "2001-02-03T04:00:00Z"

    # Each record is a gzip member of its own.
    with open(f"{workdir}/warc/{files[0].file}", "rb") as file:
        assert file.read().count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00") == files[0].n_records + 1
