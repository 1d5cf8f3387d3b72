"""Anchor extraction from stored HTML with Spark regular expressions.

Comments and script elements are removed first; an anchor is an ``<a>`` start
tag in any case, with attributes in any order and any quoting.  Attributes are
tokenised left to right, so text inside a quoted value never reads as an
attribute name.  Only ``&amp;`` is decoded in attribute values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whichever begins first hides the other: a script may hold "<!--", a comment a script.
HIDDEN_PATTERN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
ANCHOR_PATTERN = r"""(?i)<a(?:\s(?:"[^"]*"|'[^']*'|[^'">])*)?>"""
ATTRIBUTE_PATTERN = r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?"""


def visible_html(html: Column) -> Column:
    return F.regexp_replace(html, HIDDEN_PATTERN, " ")


def anchor_tags(html: Column) -> Column:
    """Array of the anchor start tags of a page, in document order."""
    return F.regexp_extract_all(visible_html(html), F.lit(ANCHOR_PATTERN), 0)


def _attributes(tag: Column) -> Column:
    inner = F.regexp_replace(tag, r"(?is)^<a|>$", "")
    return F.regexp_extract_all(inner, F.lit(ATTRIBUTE_PATTERN), 0)


def _attr_name(attr: Column) -> Column:
    return F.lower(F.regexp_extract(attr, r"^([^\s\"'>/=]+)", 1))


def _attr_value(attr: Column) -> Column:
    raw = F.regexp_extract(attr, r"""^[^\s"'>/=]+\s*=\s*(.*)$""", 1)
    unquoted = F.regexp_replace(raw, r"""^"(.*)"$|^'(.*)'$""", "$1$2")
    return F.replace(unquoted, F.lit("&amp;"), F.lit("&"))


def attribute_value(tag: Column, name: str) -> Column:
    """Value of the last attribute called ``name`` (NULL when absent)."""
    hits = F.filter(_attributes(tag), lambda a: _attr_name(a) == name.lower())
    return F.when(F.size(hits) > 0, _attr_value(F.element_at(hits, -1)))


def has_attribute(tag: Column, name: str) -> Column:
    return F.exists(_attributes(tag), lambda a: _attr_name(a) == name.lower())
