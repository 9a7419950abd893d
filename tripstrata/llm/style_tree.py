"""Main text extraction using a site style tree (Yi, Liu and Li, "Eliminating Noisy Information").

A host's pages are merged into one tree, where elements with the same path share a node. Templates
repeat their layout and text across pages, while content varies. Each node therefore gets two
entropy-based importance scores: one for its presentation styles (its sequences of children) and one
for its text. Low-importance subtrees are then pruned from every page.

The tree is a table with one row per node, aggregated from counts, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tripstrata.llm.dom import PROSE_TAGS, Page
from tripstrata.llm.pruning import Importance, PruningConfig, main_text
from tripstrata.session import materialized

# Smoothing term added to a node's page count, so two identical titles are not mistaken for a template.
_UNSEEN_PAGES = 3
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_COUNTS_SCHEMA = "node long, is_style boolean, value long, pages long, chars long"


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return ``(node, content, presentation, styles)`` for nodes shared by multiple ``(url, html)`` rows.

    For a node on ``m`` pages, ``presentation`` is the base-``m`` entropy of its ``styles``. A text on
    ``c`` of these pages has entropy ``log(c) / log(m)``, and ``content`` is 1 minus the
    character-weighted mean entropy. Digits are ignored, so dates in a footer do not count as variation.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        col("host").isNotNull()
    )
    partial_counts = pages_with_host.mapInArrow(_count_styles_and_texts, _COUNTS_SCHEMA)
    counts = partial_counts.groupBy("node", "is_style", "value").agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars")
    )
    pages_per_style = when(col("is_style"), col("pages"))
    n_pages = F.sum(pages_per_style)
    mean_log_pages = try_divide(F.sum(col("chars") * log("pages")), F.sum("chars"))
    text_entropy = mean_log_pages / log(n_pages + _UNSEEN_PAGES)
    style_entropy = 1 - try_divide(
        F.sum(pages_per_style * log(pages_per_style)) / n_pages, log(n_pages)
    )
    nodes = counts.groupBy("node").agg(
        (1 - coalesce(text_entropy, lit(0.0))).alias("content"),
        style_entropy.alias("presentation"),
        F.count(pages_per_style).alias("styles"),
        n_pages.alias("pages"),
    )
    return materialized(nodes.filter(col("pages") > 1).drop("pages"), "style-tree")


def extract_main_text(
    pages: DataFrame,
    tree: DataFrame | None = None,
    pruning: PruningConfig | None = None,
    *,
    broadcast_nodes: int = 200_000,
) -> DataFrame:
    """Add a ``text`` column to ``(url, html)`` rows with the blocks left after pruning, one per line.

    By default, ``tree`` is built from ``pages``. A tree with at most ``broadcast_nodes`` nodes is
    broadcast to avoid shuffling pages. Otherwise each page is joined to its nodes, with the same result.

    Character references are decoded and whitespace within a block is collapsed. Null HTML or HTML
    without text yields an empty string. A page without a host is treated as a single-page site.
    Duplicate rows count as separate pages, and each gets its own text.
    """
    tree = build_style_tree(pages) if tree is None else tree
    pruning = pruning or PruningConfig()

    def extract_text(
        host: str | None, html: str | None, nodes: Mapping[int, tuple]
    ) -> str:
        page = Page(html)
        importance = [Importance(*nodes.get(key, ())) for key in node_keys(page, host)]
        return main_text(page, importance, pruning)

    if tree.count() <= broadcast_nodes:
        broadcast_tree = pages.sparkSession.sparkContext.broadcast(
            {row[0]: row[1:] for row in tree.collect()}
        )

        @arrow_udf("string")
        def extract_with_broadcast(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
            rows = zip(hosts, htmls, strict=True)
            return pa.array(
                (
                    extract_text(host.as_py(), html.as_py(), broadcast_tree.value)
                    for host, html in rows
                ),
                pa.string(),
            )

        return pages.withColumn("text", extract_with_broadcast(_extract_host(), "html"))

    @arrow_udf("string")
    def extract_with_join(
        hosts: pa.Array, htmls: pa.Array, nodes: pa.Array
    ) -> pa.Array:
        lookups = (
            {x.pop("node"): tuple(x.values()) for x in node_list.as_py() or ()}
            for node_list in nodes
        )
        rows = zip(hosts, htmls, lookups, strict=True)
        return pa.array(
            (
                extract_text(host.as_py(), html.as_py(), lookup)
                for host, html, lookup in rows
            ),
            pa.string(),
        )

    page_nodes = _nodes_by_page(pages, tree)
    base_pages = pages.drop("text")
    joined = base_pages.join(page_nodes, _page_key() == page_nodes["page"], "left")
    return joined.select(
        base_pages["*"],
        extract_with_join(_extract_host(), "html", page_nodes["nodes"]).alias("text"),
    )


def node_keys(page: Page, host: str | None) -> list[int]:
    """Return each element's node key, a hash of its host and DOM path.

    Sibling paragraphs with the same label share a node. Other siblings with the same label are
    distinguished by their position in that group and by the group's size.
    """
    keys = [_hash(host or "")] * len(page.elements)
    for parent, element in enumerate(page.elements):
        if not element.children:
            continue
        children_by_label: dict[str, list[int]] = {}
        for child in element.children:
            children_by_label.setdefault(page.elements[child].label, []).append(child)
        for label, children in children_by_label.items():
            tag = page.elements[children[0]].tag
            for position, child in enumerate(children):
                segment = (
                    label
                    if tag in PROSE_TAGS and tag != "td"
                    else f"{label} {position}/{len(children)}"
                )
                keys[child] = _hash(segment, keys[parent])
    return keys


def _hash(text: str | bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def _extract_host() -> Column:
    return nullif(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit(""))


def _page_key() -> Column:
    """Return a page's join key. Hash collisions only attach extra nodes that are never looked up."""
    return xxhash64(_extract_host(), "html")


def _count_styles_and_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the pages on which each node has a given style or text."""
    for batch in batches:
        page_counts, char_counts = Counter(), Counter()
        for host, html in zip(*batch.columns, strict=True):
            page = Page(html.as_py())
            keys = node_keys(page, host.as_py())
            seen = set()
            for node, element in dict(zip(keys, page.elements, strict=True)).items():
                seen.add(
                    (
                        node,
                        True,
                        _hash(
                            "|".join(page.elements[i].label for i in element.children)
                        ),
                    )
                )
            for block in page.blocks:
                without_digits = block.text.encode().translate(None, b"0123456789")
                text_key = keys[block.element], False, _hash(without_digits)
                seen.add(text_key)
                char_counts[text_key] += len(block.text)
            page_counts.update(seen)
        rows = [(*key, count, char_counts[key]) for key, count in page_counts.items()]
        columns = list(zip(*rows, strict=True))
        yield pa.record_batch(
            columns, names=["node", "is_style", "value", "pages", "chars"]
        )


def _nodes_by_page(pages: DataFrame, tree: DataFrame) -> DataFrame:
    @arrow_udf("array<long>")
    def extract_node_keys(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        rows = zip(hosts, htmls, strict=True)
        return pa.array(
            [
                list({*node_keys(Page(html.as_py()), host.as_py())})
                for host, html in rows
            ]
        )

    node = explode_outer(extract_node_keys(_extract_host(), "html")).alias("node")
    matched_nodes = pages.select(_page_key().alias("page"), node).join(tree, "node")
    nodes = collect_set(struct(*tree.columns)).alias("nodes")
    return materialized(matched_nodes.groupBy("page").agg(nodes), "page-nodes")
