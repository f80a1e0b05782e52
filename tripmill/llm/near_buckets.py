"""Partition LSH buckets of any size into bounded comparison groups without missing any near-duplicate pair."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tripmill.llm.hyperminhash import SimilarityConfig
from tripmill.llm.near_links import SHINGLE_OWNER_SCHEMA, shingle_holders
from tripmill.operators.joins import salted_join
from tripmill.operators.materialize import checkpoint_with_metrics, checkpoint_rows

CELL_NODES = 256
CELL_SHINGLES = 2_000_000
TILE_NODES = 1_024

# A bucket with more query nodes than this is oversized and is pruned before its nodes are compared.
CROWD_NODES = 256


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``node`` and ``bucket`` for multi-node buckets, with each bucket's ``size`` and number of ``cells``."""
    entries = sketches.select("node", explode("buckets").alias("bucket"), "n_shingles")
    n_cells = ceil(
        greatest(count("*") / CELL_NODES, F.sum("n_shingles") / CELL_SHINGLES)
    )
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), n_cells.alias("cells"))
        .filter("size > 1")
    )
    return salted_join(entries.drop("n_shingles"), bucket_stats, ["bucket"])


def assign_cells(members: DataFrame) -> DataFrame:
    """Assign each node a primary cell (``home``) in its largest bucket and a secondary cell (``annex``) in the next.

    Secondary cells connect nodes across primary cells.
    """
    cell = xxhash64("bucket", pmod(xxhash64("node", "bucket"), "cells"))
    buckets_by_size = sort_array(
        collect_list(struct("size", "bucket", cell.alias("cell"))), asc=False
    )
    largest = get("buckets", 0)
    second = get("buckets", 1)
    ranked = members.groupBy("node").agg(buckets_by_size.alias("buckets"))
    return ranked.select(
        "node",
        largest.cell.alias("home"),
        when(second.size > 2, second.cell).alias("annex"),
    )


def _prune_by_unique_shingles(
    crowds: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune candidate pairs using *unique* shingles, which occur in only one node across all oversized buckets.

    A node with too many unique shingles to reach the threshold is dropped from its buckets. A node with over
    half that many can only match a node with fewer, flagged as ``tight``. If a bucket has fewer ``tight`` nodes
    than query nodes, they become the query nodes instead, so a bucket whose documents only share a template
    needs no comparisons.
    """
    texts = texts.join(crowds.select("node"), "node", "left_semi")
    owners = texts.select("node", "text").mapInArrow(
        partial(shingle_holders, similarity=similarity), SHINGLE_OWNER_SCHEMA
    )
    bounds = owners.groupBy("shingle").agg(
        F.min("first").alias("node"), F.max("last").alias("last")
    )
    counts = texts.select("node", "n_shingles").join(
        bounds.filter("node = last").groupBy("node").count(), "node", "left"
    )
    n_unique = zeroifnull("count")

    def reaches_threshold(extra_shingles: Column | int) -> Column:
        n_shared = F.col("n_shingles") - n_unique
        return 100 * n_shared >= similarity.percent * (
            F.col("n_shingles") + extra_shingles
        )

    candidates = counts.filter(reaches_threshold(0)).select(
        "node", reaches_threshold(n_unique).alias("tight")
    )
    remaining = checkpoint_rows(crowds.drop("size", "askers").join(candidates, "node"))
    bucket_stats = remaining.groupBy("bucket").agg(
        count("*").alias("size"),
        least(count_if("asks"), count_if("tight")).alias("askers"),
        (count_if("tight") < count_if("asks")).alias("tight_ask"),
    )
    unresolved = salted_join(remaining, bucket_stats.filter("askers > 0"), ["bucket"])
    return unresolved.withColumn("asks", expr("if(tight_ask, tight, asks)")).select(
        *crowds.columns
    )


def find_unresolved_members(
    members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of multi-label buckets, flagged so every pair left to compare has a query node (``asks``).

    Query nodes are normally those whose label is not the bucket's most common. ``askers`` is their count per bucket.
    """
    labelled = checkpoint_rows(members.drop("cells").join(labels, "node"))
    most_common = F.max(struct("count", "label"))
    bucket_stats = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            most_common.label.alias("main"),
            (F.sum("count") - most_common["count"]).alias("askers"),
        )
    )
    oversized = F.col("askers") > CROWD_NODES
    bucket_stats, metrics = checkpoint_with_metrics(
        bucket_stats.filter("askers > 0"), crowds=count_if(oversized)
    )
    unresolved = salted_join(labelled, bucket_stats, ["bucket"])
    unresolved = unresolved.selectExpr(
        "bucket", "node", "size", "askers", "label != main AS asks"
    )
    if not metrics["crowds"]:
        return unresolved
    return unresolved.filter(~oversized).union(
        _prune_by_unique_shingles(unresolved.filter(oversized), texts, similarity)
    )


def tiles_of(unsettled: DataFrame, profiles: DataFrame) -> DataFrame:
    """Split each bucket into a grid of tiles, hash-partitioning query nodes into rows and all nodes into columns."""
    n_rows = ceil(F.col("askers") / TILE_NODES)
    n_cols = ceil(F.col("size") / TILE_NODES)
    node_row = pmod(xxhash64("node"), n_rows)
    node_col = pmod(xxhash64("node"), n_cols)
    query_tiles = transform(
        sequence(lit(0), n_cols - 1), lambda col: xxhash64("bucket", node_row, col)
    )
    target_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: xxhash64("bucket", row, node_col)
    )
    roles = {
        "asking": when(F.col("asks"), query_tiles).otherwise(array()),
        "staying": target_tiles,
    }
    tiled = (
        unsettled.join(profiles, "node")
        .withColumns(roles)
        .withColumn("tile", explode(array_union(*roles)))
    )
    is_query, is_target = (array_contains(role, F.col("tile")) for role in roles)
    return tiled.select(
        "tile", *profiles.columns, is_query.alias("asks"), is_target.alias("stays")
    )


def build_comparison_groups(visits: DataFrame) -> DataFrame:
    """Return a row per ``cell`` and ``node``, flagged as a query (``asks``) or a comparison target (``stays``).

    A cell with many query nodes is salted into shards, each with a subset of the queries and all of the targets.
    """
    node_cells = visits.groupBy("node").agg(
        expr(
            "transform(array_distinct(flatten(collect_list(visits))), cell -> struct(cell, true AS asks)) AS away"
        ),
        expr("struct(max(hosts) AS cell, false AS asks) AS at_home"),
    )
    assignments = checkpoint_rows(
        node_cells.selectExpr("node", "inline(array_append(away, at_home))").dropna()
    )
    shard_counts = assignments.groupBy("cell").agg(
        ceil(count_if("asks") / CELL_NODES).alias("lanes")
    )
    shard_ids = expr(
        "if(asks, array(pmod(xxhash64(node), lanes)), sequence(0L, lanes - 1))"
    )
    sharded = salted_join(assignments, shard_counts, ["cell"]).withColumn(
        "lane", explode(shard_ids)
    )
    return sharded.selectExpr(
        "xxhash64(cell, lane) AS cell", "node", "asks", "NOT asks AS stays"
    )
