"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree. A node is important if its *presentation* (the
layout of its children) or its *content* (its own text blocks) varies across pages, as measured by
entropy. Low-importance subtrees are then pruned from each page.

The tree is a DataFrame with one row per node, built by two aggregations over all pages. A host's pages are
never collected into one task: each page is joined only to its own nodes' scores, and its HTML is not shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lower,
    regexp_extract,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tripmill.llm.html_dom import Element, fingerprint, parse
from tripmill.llm.page_pruning import Importance, MainText, main_text
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.texts import as_strings, slice_batches, sanitize_text
from tripmill.operators.joins import salted_join
from tripmill.operators.materialize import checkpoint_rows

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)

# Numbers are normalized in blocks up to this length, so blocks that differ only in a date or counter match.
SHORT_BLOCK_CHARS = 120
_NUMBER_PATTERN = re.compile(r"\d+")

# A block on this many pages counts as template text, even if it rotates with other blocks on a much larger site.
SATURATION_PAGES = 16


def _site_id(url: Column, address: Column) -> Column:
    """Hash the URL's host to a site id. A page without a host is treated as its own site."""
    host = lower(regexp_extract(sanitize_text(url), _HOST_PATTERN, 1))
    return shiftrightunsigned(
        when(host != "", xxhash64(host)).otherwise(xxhash64(address)), 1
    )


def _block_fingerprint(text: str) -> int:
    return fingerprint(
        _NUMBER_PATTERN.sub("0", text) if len(text) <= SHORT_BLOCK_CHARS else text
    )


def _extract_page_nodes(
    elements: Sequence[Element], site_id: int
) -> dict[int, tuple[int, dict[int, int]]]:
    """Map each node to its style and the lengths of its distinct blocks. The site node represents the whole page."""
    nodes: dict[int, tuple[int, dict[int, int]]] = {}
    for element in elements:
        if not element.hidden and (element.blocks or element.child_labels):
            _, block_lengths = nodes.setdefault(
                element.key, (fingerprint(repr(element.child_labels)), {})
            )
            block_lengths.update(
                (_block_fingerprint(text), len(text)) for _, text in element.blocks
            )
    page_fingerprint = fingerprint(
        repr([list(block_lengths) for _, block_lengths in nodes.values()])
    )
    return nodes | {site_id: (0, {page_fingerprint: 1})}


def _extract_node_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = zip(
            batch["address"].to_pylist(),
            batch["site"].to_pylist(),
            as_strings(batch["html"]),
        )
        rows = [
            (
                address,
                node_key,
                style,
                list(block_lengths),
                list(block_lengths.values()),
            )
            for address, site_id, html in pages
            for node_key, (style, block_lengths) in _extract_page_nodes(
                parse(html, site_id), site_id
            ).items()
        ]
        yield pa.record_batch(
            list(zip(*rows)), ["address", "node", "style", "blocks", "lengths"]
        )


def build_site_style_tree(page_nodes_df: DataFrame) -> DataFrame:
    """Compute the ``Importance`` of every ``node`` that occurs on more than one page.

    For a node on m pages, presentation importance is the base-m entropy of its styles. A block that occurs
    on c of those pages has entropy log_m(c), and content importance is one minus the length-weighted mean
    entropy of the node's distinct blocks. For content importance, c and m are capped at
    ``SATURATION_PAGES``.
    """
    style_expr = "array(struct(style AS feature, 0L AS length))"
    blocks_expr = (
        "zip_with(blocks, lengths, (block, length) -> struct(block AS feature, length))"
    )
    features_df = page_nodes_df.selectExpr(
        "node", f"inline(concat({style_expr}, {blocks_expr}))"
    )
    feature_counts_df = features_df.groupBy(
        "node", "feature", expr("length = 0 AS is_style")
    ).agg(count("*").alias("pages"), F.max("length").alias("length"))
    node_stats_df = feature_counts_df.groupBy("node").agg(
        expr("count_if(is_style) AS styles"),
        expr("sum(pages) FILTER (WHERE is_style) AS pages"),
        expr("sum(pages * ln(pages)) FILTER (WHERE is_style) AS style_mass"),
        expr(
            f"try_divide(sum(length * ln(least(pages, {SATURATION_PAGES}))), sum(length)) AS block_entropy"
        ),
    )
    return node_stats_df.filter("pages > 1").selectExpr(
        "node",
        "styles",
        "round(1 - style_mass / (pages * ln(pages)), 9) AS presentation",
        f"round(1 - coalesce(block_entropy, 0) / ln(least(pages, {SATURATION_PAGES})), 9) AS content",
    )


def _remove_boilerplate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        results = []
        for site_id, html, nodes in zip(
            batch["site"].to_pylist(),
            as_strings(batch["html"]),
            batch["nodes"].to_pylist(),
        ):
            node_scores = {node.pop("node"): Importance(**node) for node in nodes or ()}
            results.append(
                main_text(
                    parse(html, site_id),
                    node_scores,
                    node_scores.get(site_id, Importance()).content,
                )
            )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *zip(*results)],
            ["page_id", "url", *MainText._fields],
        )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, with ``page_id``, ``url`` and counts of removed characters.

    The text consists of the retained blocks in page order, joined by single spaces. ``template_chars`` counts
    the characters removed by the style tree, and ``furniture_chars`` the further boilerplate detected from
    the page's own markup. Null or empty HTML yields empty text. A page whose URL is null or has no host is
    treated as its own site. Duplicate pages each produce a row, and do not cause their main text to be
    classified as template text.
    """
    pages_df = pages_df.select(
        "page_id", col("url").cast("string"), sanitize_text("html").alias("html")
    )
    addressed_pages = AddressedTable.of(pages_df, col("html"), ["url", "page_id"])
    site_id = _site_id(col("row.url"), col("address")).alias("site")
    page_nodes_df = checkpoint_rows(
        addressed_pages.rows.select("address", site_id, "row.html").mapInArrow(
            _extract_node_batches,
            "address bigint, node bigint, style bigint, blocks array<bigint>, lengths array<bigint>",
        )
    )
    scored_nodes_df = salted_join(
        page_nodes_df.select("address", "node"),
        build_site_style_tree(page_nodes_df),
        ["node"],
    )
    page_scores_df = scored_nodes_df.groupBy("address").agg(
        collect_list(struct("node", *Importance._fields)).alias("nodes")
    )
    id_type = pages_df.schema["page_id"].dataType.simpleString()
    schema = f"page_id {id_type}, url string, text string, template_chars bigint, furniture_chars bigint"
    return (
        addressed_pages.attach(page_scores_df)
        .select("row.*", site_id, "nodes")
        .mapInArrow(_remove_boilerplate, schema)
    )
