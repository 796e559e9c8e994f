"""HTML rendering and the WARC round trip."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import pytest

from ridewise.llm import html_text, warc
from ridewise.session import fresh_work_dir


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("a &amp; b  <b>c</b>\n d", "a & b c d"),
    ("<title>t</title><h1>H</h1><p>One<p>Two<br>lines<div>x</div><div>y</div>", "H\n\nOne\n\nTwo\nlines\n\nx\ny"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>end", "- a\n- b\n  3. x\n  4. y\n\nend"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple<td>3<tr><td>watermelon<td>12</table>",
     "Name        Qty\napple       3\nwatermelon  12"),
    ("<script>var a='</p>'</script><p hidden>no<p style='display:none'>no<p>yes<template>no</template>", "yes"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("1 < 2 <unclosed", "1 < 2 <unclosed"),
    ("<html><head><title>T</title>\n<meta charset=utf-8><p>Text<p>More", "Text\n\nMore"),
    ("<head><title>T</title>Text<style>p {}</style>", "Text"),
    ("<head><noscript><img alt=pixel></noscript><title>T</title></head><body>Text", "Text"),
    ("<table><tbody>loose <b>text</b><tr><td>a<td>b</table>", "loose text\na  b"),
    ("<div>" * 197 + "<table><tbody><tr><td>a<td>b<tr><td>c<script>s</script><p hidden>h</table>z", "a  b\nc\n\nz"),
    ("<div>" * 250 + "<table><tr><td>a<td>b</table>c<script>s</script><p hidden>h<b>h</b></p>" + "</div>" * 250 + "d", "a\nb\nc\nd"),
    ("a<![foo[bar]]>b<![if !IE]>c<![endif]>d", "abcd"),
    ("a<![ x", "a<![ x"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>", "a  b  c\n   d  e\nf     g"),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
])
def test_visible_text(html, text):
    assert html_text.html_to_text(html) == text


def test_broken_markup_never_fails():
    """Made-up pieces of markup in random order."""
    rng = random.Random(9)
    pieces = ["<", ">", "<!", "<![", "<!--", "-->", "--", "<?", "</", "<a ", "<p>", "</p>", "<td rowspan=3>", "<tr>", "<table>", "</table>",
              "<script>", "</script>", "<li>", "<ol start=x>", "&amp", "&#x;", "&#99999999;", "]]>", "[", "'", '"', "=", "text", " ", "\n", "\x00", "<!doctype", "<head>"]
    for _ in range(4000):
        html_text.html_to_text("".join(rng.choices(pieces, k=rng.randint(1, 40))))


@pytest.mark.parametrize("piece", ["<a ", "<!-- x>", "<![ x", "</a", "<p", "<script></", "<td rowspan=9>", "<a b='", "&#", "<!--", "<table>"])
def test_broken_markup_takes_linear_time(piece):
    def seconds(n: int) -> float:
        started = time.process_time()
        html_text.html_to_text(piece * n)
        return time.process_time() - started

    seconds(100)
    assert seconds(40_000) < 40 * max(0.05, min(seconds(4_000) for _ in range(3)))


def test_extract_text_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (None, "u", "<p>x", 6), (None, "u", "<p>x", 6),
                                   (2, "u", "<![foo[bar]]>", 7)],
                                  "page_id long, url string, html string, text int")
    got = html_text.extract_text(pages).collect()
    assert sorted(r.text for r in got) == ["", "", "x", "x"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_warc_round_trip(spark):
    rows = [(k, f"http://e/{k}", f"<p>é {k % 40}" * (k % 40)) for k in range(300)]
    rows += [(400, None, None), (401, "http://e/\r\nInjected: x", ""), (7, "http://again/", "<p>é 7" * 7), (None, "http://none/", "n")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    folder = fresh_work_dir(spark, "warc-test")
    manifest = warc.write_warc(pages, folder, shard_bytes=8_000, file_bytes=600)
    files = [(r.file.rpartition("/")[2], r.n_records, r.n_bytes) for r in manifest.collect()]
    assert len({f[:12] for f, _, _ in files}) > 2 and any(f.endswith("0001.warc.gz") for f, _, _ in files)
    got = warc.read_warc(spark, folder).collect()
    first: dict[str, int] = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(first.get(html or "", page), page)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = None if page is None or first[html or ""] == page else first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "response" if refers is None else "revisit"
        expected.append((page, len(data), digest, kind, refers, (html or "") if refers is None else None))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in got), key=key) == sorted(expected, key=key)
    again = fresh_work_dir(spark, "warc-test")
    repeat = warc.write_warc(pages.repartition(7), again, shard_bytes=8_000, file_bytes=600).collect()
    assert sorted(files) == sorted((r.file.rpartition("/")[2], r.n_records, r.n_bytes) for r in repeat)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, folder)


def test_warc_small_payloads_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    folder = fresh_work_dir(spark, "warc-test")
    warc.write_warc(pages, folder, min_revisit_bytes=3)
    assert {r.page_id: r.refers_to for r in warc.read_warc(spark, folder).collect()} == {1: None, 2: None, 3: None, 4: 3}
    folder = fresh_work_dir(spark, "warc-test")
    warc.write_warc(pages.limit(0), folder)
    assert warc.read_warc(spark, folder).count() == 0
