"""Pages written to an archive and read back through its index."""

import hashlib
import random

import tripwire.llm.archive as module
from tripwire.llm.archive import read_captures, reversed_host_key, write_archive


def test_keys_put_domains_together():
    assert reversed_host_key("https://me@WWW.Example.com:80/a?b=c.d") == "com,example,www)/a?b=c.d"
    assert reversed_host_key("http://10.1.2.3/x") == "10.1.2.3)/x"
    assert reversed_host_key(None) == reversed_host_key("") == ")"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_LINES", 7)
    rng = random.Random(1)
    payloads = [None, "", "short", "é" * 499, "é" * 500, "x" * 999, "y\r\n\r\nz" * 900, "<html>" * 200_000]
    rows = [(i, rng.choice([None, "", "http://a.b/c d\n", f"https://h{i % 9}.example.org/{i % 4}", "same.org/"]),
             rng.choice(payloads) if i % 3 else f"<p>{i}</p>" * 150, "x") for i in range(400)]
    rows += [(None, "http://no.id/", "n" * 2000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in read_captures(spark, write_archive(spark, pages), pages).collect()}
    assert len(got) == len(rows)
    keeper = {}
    for i, _, html, _ in rows:
        if html and len(html.encode()) >= 1000 and i is not None:
            keeper[html] = max(i, keeper.get(html, i))
    for i, _, html, _ in rows:
        data, r = (html or "").encode(), got[i]
        refers = keeper.get(html) if keeper.get(html) != i else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if refers is not None else "response", refers)


def test_repeated_rows_missing_pages_and_empty_table(spark):
    schema = "page_id long, url string, html string"
    twice = spark.createDataFrame([(1, "http://a/", "t" * 10)] * 2, schema)
    archive = write_archive(spark, twice)
    assert read_captures(spark, archive, twice).count() == 2
    assert read_captures(spark, archive, spark.createDataFrame([(2, "http://a/", "")], schema)).count() == 0
    empty = spark.createDataFrame([], schema)
    assert read_captures(spark, write_archive(spark, empty), empty).count() == 0
