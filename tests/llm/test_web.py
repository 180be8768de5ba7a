import base64
import gzip
import hashlib
import io
from collections import Counter

from pyspark.sql import functions as F

from hirescope.llm import jobs, url_rules, warc

# Made-up pages: repeated payloads, missing values, and a page that holds gzip's first bytes as text.
PAGES = [(1, "http://a.org/x", "<p>same</p>"), (2, "http://b.org", "<p>same</p>"), (3, None, None), (4, "no scheme", ""),
         (5, "HTTP://WWW.Example.ORG/es/1?q=a", "\x1f\x08 text \r\n\r\n more"), (6, "https://x.de.com/de/a.html#f", "é" * 300_000),
         (6, "https://x.de.com/de/a.html#f", "é" * 300_000), (None, "http://c.net/en/1\nX", "<p>same</p>"), (7, "://org/a://b/c", "x")]


def pages(spark):
    return spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, size int, payload string")


def expected_records(rows):
    largest = {}
    for i, _, html in rows:
        if i is not None:
            largest[html or ""] = max(i, largest.get(html or "", i))
    out = Counter()
    for i, _, html in rows:
        data, best = (html or "").encode(), largest.get(html or "")
        revisit = best is not None and best != i
        out[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", best if revisit else None] += 1
    return out


def fields(rows):
    return Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)


def test_archives_round_trip(spark, scratch):
    written = warc.write_archives(pages(spark), f"file://{scratch}/out")
    for size in (64, 1000, 1 << 20):
        rows = warc.read_archives(written, f"file://{scratch}/out", range_bytes=size).collect()
        assert fields(rows) == expected_records(PAGES)
    payloads = Counter(r.payload.decode() for r in rows if r.record_type == "response")
    assert payloads == Counter({"<p>same</p>": 1, "": 1, PAGES[4][2]: 1, PAGES[5][2]: 2, "x": 1})
    none = warc.write_archives(pages(spark).where("page_id < 0"), f"file://{scratch}/none")
    assert warc.read_archives(none, f"file://{scratch}/none").count() == 0


def test_archives_are_plain_gzip(spark, scratch):
    path = warc.write_archives(pages(spark).coalesce(1), f"file://{scratch}/out").first().path
    with gzip.open(path) as file:
        assert file.read().count(b"WARC/1.1\r\n") >= 1


def test_ranges_own_what_starts_inside(spark, scratch):
    data = b"".join(gzip.compress(warc._record(i, "http://a.org", bytes([65 + i]) * 50 * i, None, "2020-01-01T00:00:00Z")) for i in range(20))
    for step in (1, 7, 50, 333):
        found = [h["warc-record-id"] for start in range(0, len(data), step)
                 for h, _ in warc.records_in_range(io.BytesIO(data), len(data), start, min(len(data), start + step))]
        assert found == [f"<urn:page:{i}>" for i in range(20)]


def judged(url):
    """Host, path and written rule by plain string steps."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), h + p, v) for v, h, p in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def check_urls(rows):
    for r in rows:
        host, path, rule, verdict = judged(r.row.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_mined_combinations(spark):
    urls = [(f"https://s{i % 7}.{'bad' if i % 2 else 'good'}.com/{'ads' if i % 3 else 'news'}/{i}?id={i}", bool(i % 2 and i % 3)) for i in range(600)]
    found = url_rules.mine_blocked_tokens(spark.createDataFrame([*urls, (None, True), ("http://a.b/", None)], "url string, blocked boolean"))
    assert {frozenset(f) for f in found} == {frozenset(("site:bad.com", "folder:ads"))}
    got = url_rules.judge_urls(spark.createDataFrame(urls, "url string, label boolean"), [], found).collect()
    assert all((r.verdict == "block") == r.row.label for r in got)
    assert url_rules.mine_blocked_tokens(spark.createDataFrame([], "url string, blocked boolean")) == []


def test_a_blocked_folder_of_one_host_stays_open_elsewhere(spark, sf001):
    rows = jobs.url_verdicts(spark, sf001).where("rule is null").collect()
    assert rows and all(r.verdict == "allow" for r in rows if r.path.startswith("/es/"))


def test_all_parts_of_a_url_are_tokens(spark):
    url = "https://www.cheap-pills.example.com/en/news/a.html?id=1"
    got = spark.createDataFrame([(url,)], "url string").select(url_rules.url_tokens(F.col("url"))).first()[0]
    assert set(got) == {"scheme:https", "top:com", "site:example.com", "label:www", "label:cheap-pills", "folder:en", "folder:news",
                        "type:html", "argument:id"}


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def test_small_records_are_read_about_once():
    one = gzip.compress(warc._record(1, "http://a.org", b"x" * 900, None, "2020-01-01T00:00:00Z"))
    file = CountingFile(one * 20_000)
    size = len(one) * 20_000
    assert sum(1 for _ in warc.records_in_range(file, size, 0, size)) == 20_000
    assert file.bytes_read < 1.1 * size
