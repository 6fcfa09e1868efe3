"""Main-text extraction with a site style tree.

The method is from Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining"
(2003). The pages of a host are merged into one tree, where each node represents the elements that
share a path of tags and class names. A node is important if its layout and text vary across pages.
Nodes that are the same on every page belong to the site template.

The tree is a table of counts keyed by path, so no task has to hold a whole site in memory. Entropy
is uninformative for single-page hosts and for reader comments, which differ on every page. Nodes
that the markup identifies as boilerplate (``furniture``) therefore get zero importance regardless
of their entropy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from sheetmart.execution import broadcast_if_small
from sheetmart.llm.page_layout import Element, parse_layout
from sheetmart.llm.tasks import Columns, map_text_slices, settle, text_or_empty

_OUTLINE_SCHEMA = """site bigint, skeleton bigint, fingerprint bigint, nodes array<struct<
    node: bigint, parent: bigint, signature: string, furniture: boolean, style: bigint,
    blocks: array<struct<block: bigint, chars: int>>>>"""
_TEXT_SCHEMA = "skeleton bigint, runs array<struct<place: int, text: string>>"
_HOST = re.compile("://([^/?#]*)")


@dataclass(frozen=True)
class NoiseRule:
    """Settings for classifying a node as noise.

    On a site with no repeated text, nodes below ``min_importance`` are noise. The threshold
    decreases with the site's content importance and reaches zero at ``min_site_variety``, because
    content can't be distinguished from the template when pages are nearly identical. Presentation
    importance offsets at most ``presentation_weight`` of a node's shortfall in content importance.
    If ``use_markup`` is false, only entropy is used.
    """

    min_importance: float = 0.4
    min_site_variety: float = 0.2
    presentation_weight: float = 0.25
    use_markup: bool = True


def extract_main_text(pages: DataFrame, rule: NoiseRule = NoiseRule()) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within each block is collapsed, and blocks outside
    noisy branches are joined with newlines in document order.

    Null or empty HTML yields an empty string. A page without a host is treated as its own site.
    Every input row is returned, but pages with identical content count once in the tree. Other
    columns are ignored, and empty input returns no rows. Pages are parsed twice to avoid shuffling
    the HTML.
    """
    outlines = _extract_outlines(pages, rule)
    # Pages with the same nodes share one array of noise flags, bounded by the page's node count.
    positions = outlines.select(
        "skeleton", posexplode("nodes.node").alias("place", "node")
    )
    noise_flags = (
        positions.distinct()
        .join(settle(_build_tree(outlines, rule).select("node", "noise")), "node")
        .groupBy("skeleton")
        .agg(sort_array(collect_list(struct("place", "noise")))["noise"].alias("noise"))
    )
    content_runs = F.filter("runs", lambda run: ~col("noise")[run["place"]])
    return (
        _map_pages(pages, _Page.text_runs, _TEXT_SCHEMA, rule)
        .join(broadcast_if_small(settle(noise_flags)), "skeleton", "left")
        .select("page_id", "url", array_join(content_runs["text"], "\n").alias("text"))
    )


def build_site_style_tree(pages: DataFrame, rule: NoiseRule = NoiseRule()) -> DataFrame:
    """Build the style tree of every host, for inspecting why text was kept or removed.

    Each row has ``site``, ``node``, ``parent``, ``signature``, ``furniture``, the ``pages`` count,
    ``presentation`` and ``content`` importance, their composite ``importance``, and ``noise``.
    ``parent`` is null for root nodes, and ``content`` is null for nodes without text.
    """
    return _build_tree(_extract_outlines(pages, rule), rule)


def _extract_outlines(pages: DataFrame, rule: NoiseRule) -> DataFrame:
    return settle(
        _map_pages(pages, _Page.outline, _OUTLINE_SCHEMA, rule).drop("page_id", "url")
    )


def _build_tree(outlines: DataFrame, rule: NoiseRule) -> DataFrame:
    deduplicated_df = outlines.dropDuplicates(["skeleton", "fingerprint"])
    elements = settle(deduplicated_df.select("site", inline("nodes")))
    nodes = settle(
        _with_content_importance(_with_presentation_importance(elements), elements)
    )

    content_by_site = nodes.filter(~col("furniture")).groupBy("site")
    variety_df = settle(
        content_by_site.agg(_char_weighted_mean(col("content")).alias("variety"))
    )
    threshold_scale = (col("variety") - rule.min_site_variety) / (
        1 - rule.min_site_variety
    )
    content = coalesce("content", lit(0.0))
    composite = content + (1 - content) * rule.presentation_weight * col("presentation")
    is_noise = col("furniture") | (
        col("importance") < rule.min_importance * threshold_scale
    )
    return (
        nodes.join(variety_df, "site", "left")
        .withColumn("importance", when(col("furniture"), 0.0).otherwise(composite))
        .withColumn("noise", is_noise.eqNullSafe(True))
        .drop("chars", "variety")
    )


def _with_presentation_importance(elements: DataFrame) -> DataFrame:
    """Return one row per node with the normalized entropy of its styles."""
    node_cols = ["site", "node", "parent", "signature", "furniture"]
    n_pages = F.sum("count")
    entropy = log(n_pages) - F.sum(col("count") * log("count")) / n_pages
    presentation = coalesce(try_divide(entropy, log(n_pages)), lit(1.0))
    style_counts = elements.groupBy(*node_cols, "style").count().groupBy(*node_cols)
    return settle(
        style_counts.agg(n_pages.alias("pages"), presentation.alias("presentation"))
    )


def _with_content_importance(nodes: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the weighted mean importance and total ``chars`` of each node's distinct text blocks.

    A block on ``n`` pages has entropy ``log(n)``. Its importance is 1 if it appears on one page and
    0 if it appears on every page of the site. In between, it also decays with the perplexity ``n``
    to detect nodes that rotate through a few texts. The decay is faster for nodes on more pages.
    """
    blocks = elements.select("node", inline("blocks")).groupBy("node", "block")
    frequencies = blocks.agg(count("*").alias("spread"), F.max("chars").alias("chars"))
    frequencies = frequencies.groupBy("node", "spread").agg(
        F.sum("chars").alias("chars")
    )
    roots = nodes.filter(col("parent").isNull()).groupBy("site")
    sites = settle(
        roots.agg(log(greatest(F.sum("pages"), lit(2))).alias("most_entropy"))
    )

    entropy = log("spread")
    coverage = log("pages") / col("most_entropy")
    importance = (1 - entropy / col("most_entropy")) * exp(-coverage * entropy)
    by_node = (
        nodes.join(sites, "site")
        .join(frequencies, "node", "left")
        .groupBy(*nodes.columns)
    )
    return by_node.agg(
        _char_weighted_mean(importance).alias("content"), F.sum("chars").alias("chars")
    )


def _char_weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("chars")), F.sum("chars"))


def _map_pages(
    pages: DataFrame,
    extract_row: Callable[[_Page], tuple],
    schema: str,
    rule: NoiseRule,
) -> DataFrame:
    col_names = StructType.fromDDL(schema).names

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        raw_pages = zip(batch["address"].to_pylist(), batch["html"].to_pylist())
        rows = (
            extract_row(_Page(url, html, rule.use_markup)) for url, html in raw_pages
        )
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            **dict(zip(col_names, zip(*rows))),
        }

    input_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("url").alias("address"),
        text_or_empty("html").alias("html"),
    )
    return map_text_slices(
        input_df, parse_batch, f"page_id bigint, url string, {schema}", column="html"
    )


class _Page:
    """A parsed page with each element mapped to its node id in the site style tree."""

    def __init__(self, url: str, html: str, use_markup: bool):
        host_match = _HOST.search(url)
        self._site = _hash(host_match and host_match[1].lower() or html)
        self._layout = parse_layout(html, use_markup)
        self._nodes: dict[Element | None, int] = {}
        sibling_counts: Counter[str] = Counter()
        for element in self._layout.elements:
            path = f"{self._nodes.get(element.parent, self._site)} {element.signature}"
            sibling_counts[path] += 1
            self._nodes[element] = _hash(
                f"{path} {sibling_counts[path]} {element.furniture}"
            )
        self._skeleton = _hash(str(list(self._nodes.values())))

    def outline(self) -> tuple:
        """Return the page's contribution to the tree: each node's style and hashed text blocks."""
        nodes = [
            (
                node_id,
                self._nodes.get(element.parent),
                element.signature,
                element.furniture,
                _hash(",".join(element.children)),
                _hash_blocks(element.blocks),
            )
            for element, node_id in self._nodes.items()
        ]
        content = (
            block for element, block in self._layout.blocks if not element.furniture
        )
        return self._site, self._skeleton, _hash("\n".join(content)), nodes

    def text_runs(self) -> tuple:
        """Return the skeleton hash and the ordered runs of text, each with its element's index."""
        positions = {element: index for index, element in enumerate(self._nodes)}
        runs = groupby(self._layout.blocks, itemgetter(0))
        texts = [
            (positions[element], "\n".join(map(itemgetter(1), run)))
            for element, run in runs
        ]
        return self._skeleton, texts


def _hash_blocks(blocks: Iterable[str]) -> list[tuple[int, int]]:
    """Return each distinct block's hash and length. Hashes omit digits to ignore dates and counters."""
    stripped = (
        (block.encode().translate(None, b"0123456789"), len(block)) for block in blocks
    )
    return list(
        {xxhash.xxh3_64_intdigest(text) >> 1: chars for text, chars in stripped}.items()
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
