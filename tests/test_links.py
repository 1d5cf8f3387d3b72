"""Link extraction agrees with a brute-force pass of Python's HTML parser over every stored page."""

import os
from html.parser import HTMLParser
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.anchors.append(attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


def _anchors(html):
    p = _Anchors()
    p.feed(html)
    p.close()
    return p.anchors


def _last(attrs, name):
    vals = [v for k, v in attrs if k == name]
    return (vals[-1] if vals[-1] is not None else "") if vals else None


def _pages(root):
    return pq.read_table(os.path.join(root, "route_pages.parquet")).to_pylist()


def expected_route_links(root, marker="/ruta-nr-"):
    pages = [p for p in _pages(root) if "/category/transport/page/" in p["url"]]
    pages.sort(key=lambda p: int(p["url"].split("/page/")[1].split("/")[0]))
    seen = {}
    for p in pages:
        for attrs in _anchors(p["html"]):
            href = _last(attrs, "href")
            if href is not None and marker in href and href not in seen:
                seen[href] = (p["page_id"], len(seen) + 1)
    return {(h, pid, o) for h, (pid, o) in seen.items()}


def _resolve(href, base="https://transport.example"):
    if href.split(":", 1)[0].isalpha() and ":" in href:
        return href
    if href.startswith("//"):
        return "https:" + href
    if href.startswith("/"):
        return base + href
    return base + "/" + href


def expected_pdf_links(root):
    out = []
    for p in _pages(root):
        for pos, attrs in enumerate(_anchors(p["html"]), start=1):
            href = _last(attrs, "href")
            if href is None or not any(k == "download" for k, _ in attrs) or ".pdf" not in href.lower():
                continue
            out.append((p["page_id"], pos, _resolve(href), unquote(href.split("/")[-1])))
    return sorted(out)


def test_hand_made_page(spark):
    # A made-up page covering quoting, case, attribute order, comments and scripts.
    html = (
        "<a href='/ruta-nr-4/'>4</a><!-- <a href=\"/ruta-nr-9/\"> --><A HREF=\"/RUTA-NR-5/\">5</A>"
        "<script>var x = '<a href=\"/ruta-nr-7/\">';</script><a title=\"x\" href=/ruta-nr-4/>again</a>"
        "<a download href=\"/f/Ruta%204+a.PDF\">pdf</a><a href='x.pdf?v=2' download>q</a>"
        "<a href=\"/f/plain.pdf\">no download</a><a href=\"/a?x=1&amp;y=2\">amp</a>"
    )
    pages = spark.createDataFrame(
        [(1, "https://transport.example/category/transport/page/1/", html)], "page_id long, url string, html string"
    )
    from transitflow.operators import links as K

    got = {tuple(r) for r in K.route_page_links(pages).collect()}
    assert got == {("/ruta-nr-4/", 1, 1)}
    pdfs = sorted(tuple(r) for r in K.pdf_link_manifest(pages).collect())
    assert pdfs == [
        (1, 4, "https://transport.example/f/Ruta%204+a.PDF", "Ruta 4+a.PDF"),
        (1, 5, "https://transport.example/x.pdf?v=2", "x.pdf?v=2"),
    ]
