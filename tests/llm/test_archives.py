"""ARC archives of both versions, converted to WARC and read back."""

import hashlib

import pytest

from tarmac.llm import archives

V1 = b"filedesc://a.arc 0.0.0.0 20010203 text/plain 9\n1 0 Made\n\n"
V2 = b"filedesc://b.arc 0.0.0.0 20010203 text/plain 9\n2 0 Made\n\n"


def convert(spark, contents, path):
    records = archives.parse_arcs(spark.createDataFrame([(c,) for c in contents], "content binary"))
    archives.write_warc(archives.find_revisits(records), path)
    return archives.read_warc(spark, path)


def test_both_versions_round_trip_with_revisits(spark, tmp_path):
    big, tricky = b"x" * 100, b"\r\n\r\nWARC/1.1\r\n\n\xff\x00" * 9
    v1 = V1 + b"".join(b"http://e.org/%d 1.2.3.4 20010203040506 text/html %d\n%s\n" % (k, len(p), p) for k, p in enumerate([big, b"", tricky, b"small"]))
    v2 = V2 + b"".join(b"http://f.org/a b%d 1.2.3.4 200102 text/html 200 - - 0 b.arc %d\n%s\n" % (k, len(p), p) for k, p in enumerate([big, b"small"]))
    rows = {r.headers["WARC-Target-URI"]: r for r in convert(spark, [v1, v2, None], str(tmp_path / "w")).collect()}
    assert len(rows) == 6
    assert rows["http://e.org/2"].payload == tricky
    revisit = rows["http://f.org/a b0"]
    assert revisit.headers["WARC-Type"] == "revisit" and revisit.headers["WARC-Refers-To-Target-URI"] == "http://e.org/0"
    assert revisit.payload == b"" and revisit.headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(big).hexdigest()
    assert rows["http://f.org/a b1"].headers["WARC-Type"] == "response"
    assert rows["http://f.org/a b1"].headers["WARC-Date"] == "2001-02-01T00:00:00Z"
    assert len({r.headers["WARC-Record-ID"] for r in rows.values()}) == 6


def test_no_archives(spark, tmp_path):
    assert convert(spark, [], str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("content", [b"nonsense\n", V1 + b"http://e.org 1.2.3.4 2001 text/html 10\nshort", V1.replace(b"1 0", b"9 0")])
def test_broken_archives_are_errors(content):
    with pytest.raises(ValueError):
        list(archives.read_arc(memoryview(content)))
