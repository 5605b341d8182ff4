"""Archives of made-up pages: an exact round trip, revisits, and reading single records."""

from __future__ import annotations

import hashlib
import io

import zstandard

from tillroll.llm import web_bundles as wb
from tillroll.session import materialize


def test_round_trip(spark, monkeypatch):
    long, short = "<p>ä\r\n\r\n</p>" * 20, "<p>x</p>"
    pages = [(i, f"http://a.example/{i}", f"<h1>{i}</h1>" * (i % 40)) for i in range(300)]
    pages += [(k, "http://b.example/a b\r\nX: y", long) for k in (900, 501, 700)] + [(k, None, short) for k in (801, 802)]
    pages += [(803, "u", None), (804, "u", ""), (None, "u", long), (805, "u", "z" * 3_000_000)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(4)
    bundles = materialize(wb.write_bundles(wb.choose_revisits(table)))
    got = {r.id: r for r in wb.read_bundles(bundles).collect()}
    seen: dict[str, int] = {}
    for i, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        body = (html or "").encode()
        first = seen.setdefault(html, i) if len(body) >= 100 else i
        row = got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert row.payload == (body if first == i else None)
    assert len(got) == len(pages) and got[None].record_type == "response"
    some = wb.read_bundles(bundles, spark.createDataFrame([(5,), (805,), (12345,)], "id long")).collect()
    assert {r.id: r.payload_bytes for r in some} == {5: got[5].payload_bytes, 805: 3_000_000}
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundles.first().content), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wb.read_bundles(wb.write_bundles(wb.choose_revisits(pages))).count() == 0
