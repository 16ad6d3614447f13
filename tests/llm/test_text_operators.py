"""Decontamination, HTML text, URL rules and WARC archives, against plain Python."""

import gzip
import hashlib
import re

from ledgerloom.llm.decontamination import contaminated, find_benchmark_passages
from ledgerloom.llm.html_text import render_html
from ledgerloom.llm.url_filter import LISTED, judge_urls
from ledgerloom.llm.warc import read_warc, write_warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_benchmark_passages_match_a_word_by_word_search(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = [(1, long), (2, "Short Item"), (3, None), (4, "..."), (5, "é-é"), (6, "short item"), (None, "no id here")]
    texts = [None, "", "a SHORT, item! b short", f"before {long.upper()} after", "w1 w2 " + " ".join(f"w{i}" for i in range(3, 16)),
             "x é é é", "No id -- here", "unrelated " * 50 + "short item", "shortitem short"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), scan_characters=100)
             .withColumn("bad", contaminated()).collect()}
    for i, text in enumerate(texts):
        words, hit, occurring = plain_words(text), set(), set()
        for item, body in items:
            own = plain_words(body)
            for s in range(max(1, len(own) - 12)) if own else ():
                window = own[s:s + 13]
                for p in range(len(words) - len(window) + 1):
                    if words[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        occurring |= {str(item)} if item is not None else set()
        r = found[i]
        assert (r.n_words, r.n_hit, r.hit_items, r.bad) == (len(words), len(hit), sorted(occurring), bool(hit) and 20 * len(hit) >= len(words))
        assert [w for s in r.hit_spans for w in plain_words(text[s.start:s.end])] == [words[p] for p in sorted(hit)]


def test_html_layout():
    page = """<head><title>no</title></head><h1>A&amp;B</h1><p>one  <b>two</b><p>three<br>four<ul><li>x<li>y<ol><li>1<li hidden>no<li>2</ol></ul>
    <table><tr><th>a<th>wide head<tr><td>longer cell<td>b</table><div style="display: none">no</div><script>"</p>"</script>
    <a title="hidden">seen</a><pre>  p
 q</pre>3 < 4<!-- no -->"""
    assert render_html(page) == ("A&B\n\none two\n\nthree\nfour\n\n- x\n- y\n\n  1. 1\n  2. 2\n\na           | wide head\n"
                                 "longer cell | b\n\nseen\n\n  p\n q\n\n3 < 4")
    assert render_html(None) == render_html("") == render_html("<p></p>") == ""
    assert render_html("<ul><li>" * 400 + "deep").endswith("deep")
    assert render_html("<div>" * 5000 + "deep") == "deep"


def test_columns_numbers_and_preformatted_parts():
    assert render_html("<table><tr><td colspan=2>both<td>c<tr><td>1<td>2<td>3</table>") == "both  | c\n1 | 2 | 3"
    assert render_html("<table><tr><td colspan='2'>a long title<td>c<tr><td>1<td>2<td>3</table>") == "a long title | c\n1 | 2        | 3"
    assert render_html("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"
    assert render_html("<pre>x  y\n z<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>end</pre>") == "x  y\n z\n\n- a\n- b\n\n1 | 2\n\nend"


def test_visibility_rules():
    assert render_html("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert render_html("<ul><li style='visibility:hidden'>no<li>yes</ul><p hidden>no<p hidden=until-found>found") == "- yes\n\nfound"
    page = """<style>/* .e{display:none} */ .a, p#b {display: none} div.c{visibility:hidden} .d{display:none} b.d{display:inline}
    @media print { .e {display:none} } .f .e {display:none} i:hover{display:none}</style><style media="print">.e{display:none}</style>
    <i class="x a">no</i><p id=b>no</p><div class=c>no<b class="c">no</b><b style="visibility:visible">yes</b></div><b class=d>bold</b><i class=d>no</i><i class=e>seen</i>
    <b class=d style="display:none">no</b><i class=a style="display:inline">own</i>"""
    assert render_html(page) == "yes\nboldseen own"


def test_one_long_cell_does_not_blow_up_a_table():
    page = "<table><tr><td>" + "long cell " * 4000 + "<td>x" + "<tr><td>a<td>b" * 1000 + "</table>"
    text = render_html(page)
    assert len(text) < 2 * len(page) and text.split() == ("long cell " * 4000 + "x" + " a b" * 1000).split()


def test_labels_of_drawings_are_visible():
    page = """<p>Sales <svg viewBox="0 0 9 9"><title>no</title><desc>no</desc><defs><text>no</text></defs><defs/><title/>
    <rect style="display: none"/><path d="M0 0"/><text x="1">Jan</text><text x="5">Feb<tspan dy="1em">2025</tspan></text><text>H<tspan>2</tspan>O</text></svg>rose</p>
    <svg/><desc>seen</desc>"""
    assert render_html(page) == "Sales Jan Feb 2025 H2O rose\n\nseen"


def test_url_rules_and_mined_verdicts(spark):
    urls = {"http://A.example.net/x?y#z": ("a.example.net", "/x", "net/", "block"), "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
            "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"), "http://b.org/fr/a": ("b.org", "/fr/a", "org/fr/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, None), "http://x.net": ("x.net", "", None, None),
            "http://h.org?q=://a/": ("h.org", "", None, None), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://z.com/pills/de/": ("z.com", "/pills/de/", None, "block")}
    learnt = [f"http://shop{i}.net/pills/{i}" for i in range(30)]
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, *urls, *learnt]], "url string, rule string")
    found = judge_urls(pages, LISTED).collect()
    assert len(found) == 2 * len(urls) + len(learnt)
    for r in found:
        if r.url in urls:
            host, path, rule, verdict = urls[r.url]
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), LISTED).count() == 0


def test_warc_round_trip(spark, tmp_path):
    big, odd = "<p>é</p>" * 200, "WARC/1.1\r\n\r\n\r\n"
    rows = [(1, "http://a/ b\r\n", big), (2, None, big), (3, "u", big), (4, "u", "small"), (5, "v", "small"), (6, "w", None), (None, "n", big), (7, "o", odd)]
    folder = str(tmp_path / "archive")
    manifest = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, "2025-01-01T00:00:00Z", file_bytes=300).collect()
    assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 1
    found = {r.key: r for r in read_warc(spark, folder).collect()}
    for key, _, html in rows:
        data, revisit, r = (html or "").encode(), html == big and key != 3, found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 3, None) if revisit else ("response", None, html or ""))
    with gzip.open(f"{folder}/{manifest[0].file}") as stream:
        assert stream.readline() == b"WARC/1.1\r\n"
