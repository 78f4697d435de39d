"""Link extraction, selection and fetch bookkeeping on small pages built here.

The pages, paths and fetch results below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from html.parser import HTMLParser

from surveyspark.operators import catalog as C

PAGE = """<html><head><script>var u='<a href="/x/FAKE.XPT">x</a>';</script></head><body>
<!-- <a href="/old/OLD_DEMO.XPT">old</a> -->
<a href="/a/demo_b.xpt">demo</a>
<A HREF='a/MCQ.XPT'>mcq</A>
<a class="f" href="/a/P_DEMO.xpt">p</a>
<a href="/a/BPXO_L.xpt">bpxo</a>
<a href="/a/DEMO.htm">doc</a>
<a href="/q/bmx_b.xpt?v=2&amp;lang=en">mirror</a>
<a name="top">no href</a>
<a href="/a/demo_b.xpt">again</a>
</body></html>"""


def pages(spark):
    return spark.createDataFrame(
        [("2001-2002", 1, PAGE), ("2001-2002", 2, '<a href="https://h.example/a/DEMO_B.XPT">late</a>')],
        "cycle string, page_order int, html string",
    )


def test_extract_links_skips_comments_and_scripts(spark):
    rows = C.extract_links(pages(spark)).filter("page_order = 1").orderBy("pos").collect()
    assert [r["href"] for r in rows] == [
        "/a/demo_b.xpt", "a/MCQ.XPT", "/a/P_DEMO.xpt", "/a/BPXO_L.xpt", "/a/DEMO.htm",
        "/q/bmx_b.xpt?v=2&lang=en", "/a/demo_b.xpt",
    ]
    assert [r["pos"] for r in rows] == list(range(1, 8))


def test_select_links_truth_table(spark):
    sel = C.select_links(C.extract_links(pages(spark)), host="https://h.example")
    got = {(r["page_order"], r["pos"]): (r["filename"], r["url"]) for r in sel.collect()}
    assert got[(1, 1)] == ("DEMO_B.XPT", "https://h.example/a/demo_b.xpt")
    assert got[(1, 2)] == ("MCQ.XPT", "a/MCQ.XPT")
    assert got[(1, 6)] == ("BMX_B.XPT?V=2&LANG=EN", "https://h.example/q/bmx_b.xpt?v=2&lang=en")
    assert (1, 3) not in got and (1, 4) not in got and (1, 5) not in got


def test_dedupe_keeps_first_in_fetch_order(spark):
    sel = C.select_links(C.extract_links(pages(spark)), host="https://h.example")
    got = {r["filename"]: r["url"] for r in C.dedupe_links(sel).collect()}
    assert got["DEMO_B.XPT"] == "https://h.example/a/demo_b.xpt"


def test_payload_and_fetch_acceptance(spark):
    t = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [
            ("u1", 200, 50000, t, 1),
            ("u1", 200, 50001, t + dt.timedelta(minutes=1), 2),
            ("u2", 404, 60000, t, 1),
            ("u3", 503, 10, t, 1),
            ("u3", 200, 70000, t + dt.timedelta(minutes=5), 3),
            ("u3", 429, 10, t + dt.timedelta(minutes=2), 2),
        ],
        "url string, status int, body_bytes bigint, fetched_at timestamp, attempt int",
    )
    v = {(r["url"], r["attempt"]): (r["accepted"], r["reason"]) for r in C.validate_payloads(log).collect()}
    assert v[("u1", 1)] == (False, "too_small")
    assert v[("u1", 2)] == (True, None)
    assert v[("u2", 1)] == (False, "status")
    a = {r["url"]: r for r in C.accept_fetches(log).collect()}
    assert a["u1"]["accepted"] and a["u1"]["attempts"] == 2 and a["u1"]["last_status"] == 200
    assert not a["u2"]["accepted"] and a["u2"]["first_ok_at"] is None
    assert a["u3"]["first_ok_at"] == t + dt.timedelta(minutes=5) and a["u3"]["last_status"] == 200


def test_discover_component_files(spark):
    held = spark.createDataFrame(
        [
            ("data/raw/c1/DEMO_X.XPT", 10), ("data/raw/c1/DEMO_X.xpt", 11), ("data/raw/c1/P_DEMO.xpt", 12),
            ("data/raw/c1/MCQ_X.XPT", 13), ("data/raw/c1/mcq_x.xpt", 14), ("data/raw/c1/BPXO_X.XPT", 15),
            ("data/raw/c1/BPX_X.htm", 16), ("data/raw/c2/MCQ_Y.XPT", 17), ("data/raw/c3/P_DEMO.XPT", 18),
        ],
        "path string, length bigint",
    )
    got = {(r["cycle"], r["component"]): r["path"] for r in C.discover_component_files(held).collect()}
    assert got[("c1", "DEMO")] == "data/raw/c1/DEMO_X.xpt"
    assert got[("c1", "MCQ")] == "data/raw/c1/MCQ_X.XPT"
    assert got[("c1", "BPX")] == "data/raw/c1/BPXO_X.XPT"
    assert ("c2", "MCQ") not in got  # no demographics file in c2
    assert got[("c3", "DEMO")] == "data/raw/c3/P_DEMO.XPT"


def test_pending_and_reconcile(spark):
    held = spark.createDataFrame(
        [("data/raw/c1/DEMO.XPT", 60000), ("data/raw/c1/MCQ.XPT", 50000), ("data/raw/c1/ZZZ.XPT", 9)],
        "path string, length bigint",
    )
    manifest = spark.createDataFrame(
        [("c1", "DEMO", "DEMO.XPT", "data/raw/c1/DEMO.XPT"), ("c1", "MCQ", "MCQ.XPT", "data/raw/c1/MCQ.XPT"),
         ("c1", "BMX", "BMX.XPT", "data/raw/c1/BMX.XPT")],
        "cycle string, component string, file_name string, path string",
    )
    got = {r["component"]: r["reason"] for r in C.pending_files(manifest, held).collect()}
    assert got == {"MCQ": "stub", "BMX": "missing"}
    listed = spark.createDataFrame(
        [("c1", "DEMO.XPT", "u"), ("c1", "MCQ.XPT", "u"), ("c1", "BMX.XPT", "u")], "cycle string, filename string, url string"
    )
    rec = {r["filename"]: r["status"] for r in C.reconcile_catalog(listed, held).collect()}
    assert rec == {"DEMO.XPT": "ok", "MCQ.XPT": "stub", "BMX.XPT": "missing", "ZZZ.XPT": "unlisted"}


def test_manifest_takes_file_names_from_addresses(spark):
    urls = spark.createDataFrame(
        [("1999-2000", "GHB", "https://x/1999/lab10.xpt"), ("1999-2000", "HDL", "https://x/LAB13.XPT"), ("2021-2023", "GHB", "https://x/GHB_L.xpt"),
         ("1999-2000", "TCHOL", "https://x/LAB13.XPT"), ("2017-2020", "DEMO", "P_DEMO.XPT")],
        "cycle string, component string, url string",
    )
    held = spark.createDataFrame([("data/raw/1999-2000/LAB10.XPT", 60000), ("data/raw/1999-2000/LAB13.XPT", 10)], "path string, length bigint")
    pending = {(r["component"], r["path"], r["reason"]) for r in C.pending_files(C.build_manifest(urls), held).collect()}
    assert pending == {
        ("HDL", "data/raw/1999-2000/LAB13.XPT", "stub"), ("TCHOL", "data/raw/1999-2000/LAB13.XPT", "stub"),
        ("GHB", "data/raw/2021-2023/GHB_L.XPT", "missing"), ("DEMO", "data/raw/2017-2020/P_DEMO.XPT", "missing"),
    }


def test_all_entities_of_links_are_decoded_once(spark):
    page = """<a href="/a&#38;b&#x2f;c&eacute;.xpt?x=1&copy=2">1</a> <a href='&amp;#38;'>2</a>"""
    pages = spark.createDataFrame([("c", 1, page)], "cycle string, page_order int, html string")
    assert [r["href"] for r in C.extract_links(pages).orderBy("pos").collect()] == ["/a&b/cé.xpt?x=1&copy=2", "&#38;"]


class Anchors(HTMLParser):
    """The first href of every anchor, as Python's HTML parser sees the page."""

    def __init__(self, page):
        super().__init__()
        self.found = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        hrefs = [value or "" for name, value in attrs if name == "href"]
        if tag == "a" and hrefs:
            self.found.append(hrefs[0])


def test_links_agree_with_an_html_parser(spark):
    """Pages made up of markup that holds other markup."""
    pieces = [
        '<a href="/1.xpt">x</a>', "<A\n class=c HREF = '/2?a=1&amp;b=2'>", "<a href=/3/plain.xpt>", '<a title="see href=\'/no\'" href="/4">', "<a name=top>", "<a data-href='/no'>",
        "<a href>", '<a href="">', "<a/href='/5'/>", '<a href="/6"class="k">', '<a href="/7" href="/no">', "<abbr href='/no'>", '<div title="<a href=\'/no\'>">', "<p>a < b </p>", "</a>",
        "<!-- <a href='/no'> -->", "<!-- <script> -->", "<script>var a = '<!-- ';</script>", '<script type="a>b">if (a<b) x = "<a href=\'/no\'>";</SCRIPT>', "<style>a > b { } <a href='/no'></style>",
        " text 'quote ", '"', "<scripts>", "<a title='>' href='/8'>", "<a title=it's href='/9'>", "\n",
    ]
    draw = random.Random(11)
    made = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 25))) for _ in range(400)] + ["<a " + "x=1 " * 20_000 + "href='/long'>", "<!-- " + "<a href='/no'>" * 20_000]
    df = spark.createDataFrame([("c", i, page) for i, page in enumerate(made)] + [("c", -1, None)], "cycle string, page_order int, html string")
    found = {}
    for r in C.extract_links(df).orderBy("page_order", "pos").collect():
        found.setdefault(r["page_order"], []).append(r["href"])
    assert found.pop(400) == ["/long"] and 401 not in found
    assert found == {i: Anchors(page).found for i, page in enumerate(made[:400]) if Anchors(page).found}
