"""Detect duplicate products listed under different product numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsync.functions.sql import null, struct
from shelfsync.functions.text import trim_whitespace
from shelfsync.operators.components import connected_components
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.sources.staged import get_current_rows
from shelfsync.sources.streams import PRODUCTS
from shelfsync.storage.store import Store


def product_codes(products: DataFrame) -> DataFrame:
    """Return one row per barcode or manufacturer article number of each current product."""
    gtins = f"transform(split(coalesce(gtin_number_list, ''), ','), piece -> {trim_whitespace('piece')})"
    barcode = struct(maker=null("string"), number="digits")
    barcodes = (
        f"transform(filter({gtins}, piece -> piece RLIKE '[^0]'), digits -> {barcode})"
    )
    article_code = struct(
        maker=trim_whitespace("manufacturer"),
        number=trim_whitespace("manufacturer_product_number"),
    )
    article_codes = (
        f"filter(array({article_code}), code -> code.maker != '' AND code.number != '')"
    )
    return get_current_rows(PRODUCTS, products).selectExpr(
        "product_number", f"explode(concat({barcodes}, {article_codes})) AS code"
    )


def duplicate_groups(products: DataFrame, store: Store) -> DataFrame:
    """Group products that share codes into connected components.

    Returns each member with its group's minimum product number and size. Each product is linked
    only to the minimum product number for each of its codes, so the edge count for a widely
    shared code grows linearly rather than quadratically.
    """
    codes = product_codes(products)
    code_roots = summarize(
        codes, "code", root="min(product_number)", holders="count(*)"
    )
    shared_codes = join_lookup(
        codes, code_roots.filter("holders > 1"), ["code"], "inner"
    )
    edges = project(shared_codes, "root", node="product_number").filter("node != root")
    components = connected_components(
        edges, lambda step, df: store.publish(f"edges/{step}", df)
    )
    group_sizes = summarize(components, "root", group_size="count(*) + 1")
    members = union_all(
        [
            join_lookup(components, group_sizes, ["root"]),
            project(group_sizes, "*", node="root"),
        ]
    )
    return members.selectExpr(
        "node AS product_number", "root AS group_key", "group_size"
    )
