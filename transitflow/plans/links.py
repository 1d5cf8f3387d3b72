"""Link extraction over the stored ``route_pages`` table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import links as K
from transitflow.sources.tables import read_table


def route_page_links(spark: SparkSession, root: str) -> DataFrame:
    return K.route_page_links(read_table(spark, root, "route_pages"), marker=K.ROUTE_LINK_MARKER)


def pdf_link_manifest(spark: SparkSession, root: str) -> DataFrame:
    return K.pdf_link_manifest(read_table(spark, root, "route_pages"), base_url=K.SITE_ROOT)
