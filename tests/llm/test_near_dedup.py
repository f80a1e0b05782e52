import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    replace_random_words,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONFIG, assert_rows
from tripmill.llm import near_buckets, near_dedup, queries
from tripmill.llm.hyperminhash import (
    SimilarityConfig,
    estimate_jaccard,
    compute_registers,
    shingle_sets,
)
from tripmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, threshold_pct=80):
    hash_sets = [set(map(hash, shingles(text, width))) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        a, b = hash_sets[left], hash_sets[right]
        if (
            labels[left] != labels[right]
            and a
            and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        ):
            intersection_size = len(a & b)
            if 100 * intersection_size >= threshold_pct * (
                len(a) + len(b) - intersection_size
            ):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] |= {doc_id} - {None}
    return [
        (doc_id, len(hashes), min(ids_by_label[label], default=None))
        for (doc_id, _), hashes, label in zip(rows, hash_sets, labels)
    ]


def sketches(texts, width=1):
    return compute_registers(*shingle_sets(pa.array(texts), width))


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_components(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), width=2
    )
    assert_rows(
        queries.near_copies(spark, corpus_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


@pytest.mark.parametrize("cell_nodes, crowd_nodes", [(256, 256), (2, 1_000), (2, 3)])
def test_skewed_buckets_and_transitive_duplicates_match_brute_force(
    spark, configure, monkeypatch, cell_nodes, crowd_nodes
):
    configure(
        CLUSTER_LIKE_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    )
    monkeypatch.setattr(near_buckets, "CELL_NODES", cell_nodes)
    monkeypatch.setattr(near_buckets, "TILE_NODES", 8 * cell_nodes)
    monkeypatch.setattr(near_buckets, "CROWD_NODES", crowd_nodes)
    rng = random.Random(0)
    variants = [
        replace_random_words(random_text(100), rng.randrange(2, 9), seed)
        for seed in range(250)
    ]
    templated_texts = [
        f"{random_text(70, seed=1)} {random_text(15, seed + 100)}"
        for seed in range(100)
    ]
    edit_chain = [random_text(60, seed=2)]
    for seed in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, seed))
    texts = [
        *variants,
        *variants[:20],
        *templated_texts,
        *(replace_random_words(text, 4) for text in templated_texts[:10]),
        *edit_chain,
    ]
    texts.append(random_text(69, seed=1))
    rows = list(enumerate(rng.sample(texts, len(texts))))

    assert_rows(
        find_near_duplicates(documents(spark, rows), 2).drop("kept"),
        brute_force_components(rows, 2),
    )


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    max_probe_counts = []
    original_tiles_of = near_dedup.tiles_of

    def spy_tiles_of(unresolved_df, profiles):
        max_probe_counts.append(unresolved_df.agg({"askers": "max"}).first()[0])
        return original_tiles_of(unresolved_df, profiles)

    monkeypatch.setattr(near_dedup, "tiles_of", spy_tiles_of)
    rows = [
        (i, f"{random_text(70, seed=10_000)} {random_text(15, i)}")
        for i in range(3_000)
    ]
    rows.append((3_000, replace_random_words(rows[7][1], 1)))
    duplicates_df = (
        find_near_duplicates(documents(spark, rows), 2)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )

    assert_rows(duplicates_df, [(3_000, 7)])
    assert max_probe_counts[0] <= near_buckets.CROWD_NODES


def test_similarity_threshold_is_exact(spark):
    words = random_text(1_004).split()
    texts = [
        "a b c d e f g h i",
        "A B c d e f g h",
        " ".join(words),
        " ".join(words[:803]),
        " ".join(words[200:]),
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(texts))).select(
        "doc_id", "component_id", "kept"
    )
    assert_rows(
        result_df,
        [(0, 0, True), (1, 0, False), (2, 2, True), (3, 3, True), (4, 2, False)],
    )


@pytest.mark.parametrize("size", [5, 20, 100, 1_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(size):
    config = SimilarityConfig.of(1, 80)
    word_lists = [[f"{pair}-{word}" for word in range(size)] for pair in range(300)]
    left = sketches(map(" ".join, word_lists))
    right = sketches(" ".join(words[size // 5 :]) for words in word_lists)

    assert (config.band_keys(left) == config.band_keys(right)).any(axis=1).all()
    assert config.plausible(size, left, size * 4 // 5, right).all()
    assert estimate_jaccard(left, right).mean() == pytest.approx(0.8, abs=0.01)


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = sketches(
        " ".join(f"{doc_id}-{word}" for word in range(1_500)) for doc_id in range(200)
    )
    pairs = [(registers[i], registers[:i]) for i in range(1, len(registers))]
    uncorrected = np.concatenate(
        [(sketch == other_sketches).mean(axis=1) for sketch, other_sketches in pairs]
    ).mean()

    assert (
        abs(np.concatenate([estimate_jaccard(*pair) for pair in pairs]).mean())
        < uncorrected / 5
    )


@pytest.mark.parametrize(
    "rows, dropped", [(EDGE_CASE_ROWS, {4, 6}), ([], set())], ids=["odd", "empty"]
)
def test_keeps_one_row_per_component_for_edge_cases(spark, rows, dropped):
    docs = with_conflicting_columns(documents(spark, rows))
    assert_filtered(
        drop_near_duplicates(docs),
        docs,
        [row for i, row in enumerate(rows) if i not in dropped],
    )
