"""WARC archives: what is written is read back once, however the files are split."""

import pytest

from slotmill.llm import warc


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_round_trip(spark, tmp_path, split_bytes):
    # Invented pages: copies, nulls, empty ones, and text that looks like a record.
    html = ["<p>é</p>", "<p>é</p>", None, "", "WARC/1.1\r\n\r\nx", "y" * 50_000, *[f"page {i}" * i for i in range(40)], "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://x.test/{i}", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    files = warc.write_archives(pages.repartition(3), str(tmp_path)).persist()
    rows = warc.read_archives(files, split_bytes).collect()
    assert sorted(int(r.id) for r in rows) == list(range(len(html)))
    for r in rows:
        payload = (html[int(r.id)] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "").encode() == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.sha1_base32(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if last == int(r.id) else ("revisit", str(last)))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload
    files.unpersist()


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_and_read(spark, pages, str(tmp_path / "none")).count() == 0
