"""Cluster near-duplicate texts with LSH over HyperMinHash sketches, without materializing a bucket's pairs.

1. Identical texts are deduplicated into one *node*, which is sketched once. Nodes that match on an LSH
   band share a *bucket*.
2. Each node in a shared bucket is assigned to a *cell*, a bounded subset of its largest bucket, and linked
   to its near duplicates there. This connects most of each component, however large, in linear time.
3. A bucket is resolved if all its nodes are now connected. In the remaining buckets, each node outside the
   main component is compared with all other nodes by sketch, in bounded *tiles*. For each candidate pair,
   one text probes the other's cell. Large sets of such nodes are first pruned with an exact bound, so
   texts that only share a template are not compared.

Every edge is verified against the full shingle sets, and no bucket is capped or skipped. Only the texts of
nodes that share a bucket are shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, sha2, struct, unhex, when

from tripmill.llm.hyperminhash import SimilarityConfig
from tripmill.llm.near_buckets import (
    bucket_members,
    assign_cells,
    build_comparison_groups,
    tiles_of,
    find_unresolved_members,
)
from tripmill.llm.near_links import (
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    PROBE_SCHEMA,
    link_cells,
    plan_visits,
    sketch,
)
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.texts import sanitize_text
from tripmill.operators.components import weak_components
from tripmill.operators.groups import map_small_groups
from tripmill.operators.joins import salted_join
from tripmill.operators.materialize import checkpoint_rows


def _find_similarity_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sorted_texts = texts.repartition("cell").sortWithinPartitions(
        "cell", desc("stays"), "label"
    )
    find_edges = partial(link_cells, similarity=similarity)
    return sorted_texts.select("cell", "label", "asks", "stays", "text").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _find_components(
    addressed_docs: AddressedTable, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for every node that shares a bucket."""
    members = checkpoint_rows(bucket_members(sketches))
    assigned = addressed_docs.attach(
        assign_cells(members).withColumn("address", col("node"))
    ).filter("node IS NOT NULL")
    texts = checkpoint_rows(
        assigned.select(
            "node", "home", "annex", sanitize_text("row.text").alias("text")
        )
    )

    cell_texts = texts.selectExpr(
        "explode(array_compact(array(home, annex))) AS cell",
        "node AS label",
        "true AS asks",
        "true AS stays",
        "text",
    )
    initial_components = weak_components(_find_similarity_edges(cell_texts, similarity))
    profiles = checkpoint_rows(
        texts.join(initial_components, "node", "left")
        .join(sketches, "node")
        .select(
            "node",
            coalesce("component", "node").alias("label"),
            "home",
            "n_shingles",
            "registers",
        )
    )

    labels = profiles.select("node", "label")
    texts = texts.select("node", "text").join(profiles, "node")
    tiles = tiles_of(
        find_unresolved_members(members, labels, texts, similarity), profiles
    )
    probes = map_small_groups(
        tiles, "tile", partial(plan_visits, similarity=similarity), PROBE_SCHEMA
    )
    merged = weak_components(
        _find_similarity_edges(
            build_comparison_groups(probes).join(texts, "node"), similarity
        )
    )
    relabelled = salted_join(
        labels, merged.withColumnRenamed("node", "label"), ["label"], "left"
    )
    return relabelled.select("node", coalesce("component", "label").alias("component"))


def _resolve_duplicates(
    addressed_docs: AddressedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``address``, ``doc_id``, ``n_shingles``, ``component_id`` and the ``kept`` flag for each row."""
    sort_key = struct(
        col("row.doc_id").isNull().alias("nameless"), "row.doc_id", "address"
    )
    content_hash = unhex(sha2(sanitize_text("row.text"), 256))
    rows = checkpoint_rows(
        addressed_docs.rows.select(sort_key.alias("own"), content_hash.alias("content"))
    )
    nodes = (
        rows.groupBy("content")
        .agg(F.min("own").alias("first"))
        .withColumn("node", col("first.address"))
    )

    unique_texts = addressed_docs.attach(
        nodes.selectExpr("node AS address", "node")
    ).filter("node IS NOT NULL")
    unique_texts = unique_texts.select("node", sanitize_text("row.text").alias("text"))
    sketches = checkpoint_rows(
        unique_texts.mapInArrow(partial(sketch, similarity=similarity), SKETCH_SCHEMA)
    )
    components = _find_components(addressed_docs, sketches, similarity)

    nodes = nodes.join(sketches.select("node", "n_shingles"), "node").join(
        components, "node", "left"
    )
    nodes = checkpoint_rows(
        nodes.withColumn("component", coalesce("component", "node"))
    )
    with_canonical = salted_join(
        nodes,
        nodes.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    canonical = when(col("n_shingles") > 0, col("leader")).otherwise(col("own"))
    return salted_join(rows, with_canonical, ["content"]).select(
        "own.address",
        "own.doc_id",
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        (canonical.address == col("own.address")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two texts are linked if their sets of ``shingle_words``-word shingles, with A-Z lower-cased, have a
    Jaccard similarity of at least ``percent``. ``component_id`` is the smallest id in the connected component.
    Exactly one row per component is kept: the row with that id, or one of them if rows are repeated. Null ids
    sort last. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts
    without words never match.
    """
    addressed_docs = AddressedTable.of(
        docs.select("doc_id", "text"), sanitize_text("text"), ["doc_id"]
    )
    return _resolve_duplicates(
        addressed_docs, SimilarityConfig.of(shingle_words, percent)
    ).drop("address")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``."""
    addressed_docs = AddressedTable.of(docs, sanitize_text("text"), ["doc_id"])
    dedup_results = _resolve_duplicates(
        addressed_docs, SimilarityConfig.of(shingle_words, percent)
    )
    return (
        addressed_docs.attach(dedup_results.select("address", "kept"))
        .filter("kept")
        .select("row.*")
    )
