"""Links on the operator's stored web pages: route pages and timetable PDFs.

Pages are rows ``(page_id, url, html)``; nothing is fetched.  Anchors are
exploded with their position, so each page is handled in parallel and only
matching links move on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions import html as H
from transitflow.operators.ordered import running_count

LISTING_PATH_MARKER = "/category/transport/page/"
ROUTE_LINK_MARKER = "/ruta-nr-"
SITE_ROOT = "https://transport.example"


def page_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor: page_id, url, 1-based position among the page's anchors, tag."""
    return pages.select(
        "page_id", "url", F.posexplode(H.anchor_tags(F.col("html"))).alias("pos0", "tag")
    ).select("page_id", "url", (F.col("pos0") + 1).cast("int").alias("position"), "tag")


def route_page_links(pages: DataFrame, marker: str = ROUTE_LINK_MARKER,
                     listing_marker: str = LISTING_PATH_MARKER) -> DataFrame:
    """Distinct hrefs containing ``marker`` on listing pages, ranked by first occurrence.

    Listing pages are taken in ascending page number.  The rank is a running
    count over pages: each page ranks its own new links, and counts from
    earlier pages are carried in, so no single task sees every link.
    """
    number = F.regexp_extract("url", re.escape(listing_marker) + r"(\d+)", 1)
    listing = pages.withColumn("page_no", number.try_cast("bigint")).where(F.col("url").contains(listing_marker))
    tags = listing.select("page_id", "page_no", F.posexplode(H.anchor_tags(F.col("html"))).alias("position", "tag"))
    hrefs = tags.select("page_id", "page_no", "position", H.attribute_value(F.col("tag"), "href").alias("href")).where(
        F.col("href").contains(marker)
    )
    first = hrefs.groupBy("href").agg(F.min(F.struct("page_no", "page_id", "position")).alias("f"))
    flat = first.select(
        "href", F.col("f.page_no").alias("page_no"), F.col("f.position").alias("position"),
        F.col("f.page_id").alias("first_page_id"),
    )
    ranked = running_count(
        flat, keys=[], order=["page_no", "first_page_id", "position"], bucket=F.col("page_no"), name="ordinal"
    )
    return ranked.select("href", "first_page_id", "ordinal")


def _without_dot_segments(path: Column) -> Column:
    """A path that starts with "/", with "." and ".." carried out as browsers do; ".." stops at the root."""
    parts = F.split(F.substring(path, F.lit(2), F.length(path)), "/")
    last = F.element_at(parts, -1)
    walked = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, x: F.when(x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(x == ".", done)
        .otherwise(F.concat(done, F.array(x))),
    )
    # A path that ends in a dot segment names a folder.
    folder = F.when(last.isin(".", "..") & (F.size(walked) > 0), "/").otherwise("")
    return F.concat(F.lit("/"), F.array_join(walked, "/"), folder)


def resolve_against_root(href: Column, root: str) -> Column:
    """Resolve an href against a site root, as a browser would for a page at the root."""
    base = root.rstrip("/")
    scheme = base.split(":", 1)[0]
    path = F.regexp_extract(href, r"(?s)^([^?#]*)", 1)
    rest = F.substring(href, F.length(path) + 1, F.length(href))
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit(scheme + ":"), href))
        .otherwise(F.concat(F.lit(base), _without_dot_segments(rooted), rest))
    )


def percent_decoded(text: Column) -> Column:
    """Percent-decoding that keeps '+' and leaves malformed escapes, and only those, as written."""
    literal = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(literal), text)


def pdf_link_manifest(pages: DataFrame, base_url: str = SITE_ROOT) -> DataFrame:
    """Downloadable PDF anchors: absolute URL and decoded file name, duplicates kept."""
    anchors = page_anchors(pages.select("page_id", "url", "html"))
    href = H.attribute_value(F.col("tag"), "href")
    rows = anchors.select("page_id", "position", href.alias("href"), H.has_attribute(F.col("tag"), "download").alias("dl"))
    pdfs = rows.where(F.col("dl") & F.col("href").isNotNull() & F.lower("href").contains(".pdf"))
    return pdfs.select(
        "page_id", "position",
        resolve_against_root(F.col("href"), base_url).alias("full_url"),
        percent_decoded(F.substring_index("href", "/", -1)).alias("file_name"),
    )
