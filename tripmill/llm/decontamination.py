"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are normalized to lowercase words separated by single spaces. Every word n-gram (window) of the
benchmark's questions and answers is added as a pattern to an automaton, which scans each document once.
Matches are mapped back to word and character offsets in the original text. Documents are never shuffled.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tripmill.llm.arrays import to_list_array, to_struct_array, merge_intervals
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    SPANS_TYPE,
    Words,
    as_strings,
    map_texts,
    sanitize_text,
)
from tripmill.operators.materialize import checkpoint_with_metrics, checkpoint_rows

# An automaton has at most one node per pattern character, and each node takes about 70 bytes.
MAX_AUTOMATON_CHARS = 8_000_000


def benchmark_windows(
    benchmark: DataFrame, window: int, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct (``pattern``, ``item_id``) pairs for all n-grams of ``window`` words in each field.

    A field with fewer words produces a single pattern.
    """
    lowered = [
        translate(sanitize_text(field), string.ascii_uppercase, string.ascii_lowercase)
        for field in fields
    ]
    words = explode(
        array(
            *[
                regexp_extract_all(text, lit(ALPHANUMERIC_WORD_PATTERN), 0)
                for text in lowered
            ]
        )
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    patterns = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    return items.select(explode(patterns).alias("pattern"), "item_id").distinct()


def _broadcast_automaton(windows: DataFrame) -> Broadcast:
    """Build and broadcast an automaton that maps each space-padded pattern to its word count and item IDs."""
    ids_by_pattern = defaultdict(list)
    for pattern, item_id in windows.collect():
        ids_by_pattern[pattern] += [] if item_id is None else [item_id]
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(
            f" {pattern} ", (pattern.count(" ") + 1, frozenset(item_ids))
        )
    automaton.make_automaton()
    return windows.sparkSession.sparkContext.broadcast(
        automaton if ids_by_pattern else None
    )


def _scan_texts(texts: pa.Array, automaton: ahocorasick.Automaton | None) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC_WORD_PATTERN)
    matches, ids_per_row = [], []
    for row, normalized in enumerate(
        as_strings(pc.binary_join(to_list_array(words.values, words.offsets), " "))
    ):
        padded, matched_id_sets = f" {normalized} ", set()
        prev_offset = end_word = 0
        for end_offset, (word_count, item_ids) in (
            automaton.iter(padded) if automaton else ()
        ):
            end_word += padded.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            matches.append((row << 32 | end_word - word_count, row << 32 | end_word))
            matched_id_sets.add(item_ids)
        ids_per_row.append(sorted(frozenset().union(*matched_id_sets)))
    starts, ends = merge_intervals(
        *np.array(sorted(matches), np.int64).reshape(-1, 2).T
    )
    spans = words.spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)
    return to_struct_array(
        n_words=words.counts,
        spans=spans,
        item_ids=pa.array(ids_per_row, pa.list_(pa.string())),
    )


def _find_matches(automaton: Broadcast) -> Column:
    result_type = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
    return map_texts(
        lambda texts: _scan_texts(texts, automaton.value), "row.text", result_type
    ).alias("found")


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = reduce(
            lambda s, end: s.withField(end, greatest(s[end], span[end])),
            ("end_word", "end_char"),
            last,
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(SPANS_TYPE), merge_span)


def _with_matches(
    docs: DataFrame, windows: DataFrame, automaton_chars: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches in ``found``.

    If the windows do not fit in one automaton, they are sharded across several that scan the corpus sequentially.
    """
    total_chars = F.sum(length(concat_ws(" ", "pattern", "item_id")) + 2)
    windows, metrics = checkpoint_with_metrics(windows, chars=total_chars)
    n_shards = (metrics["chars"] or 0) // automaton_chars + 1
    if n_shards == 1:
        return docs.select(struct("*").alias("row")).select(
            "row", _find_matches(_broadcast_automaton(windows))
        )

    table = AddressedTable.of(docs, sanitize_text("text"), ["doc_id"])
    shard_results = []
    for shard in range(n_shards):
        automaton = _broadcast_automaton(
            windows.filter(pmod(xxhash64("pattern", "item_id"), n_shards) == shard)
        )
        shard_results.append(
            checkpoint_rows(table.rows.select("address", _find_matches(automaton)))
        )
        automaton.destroy()
    matches = struct(
        F.max("found.n_words").alias("n_words"),
        _merge_spans(flatten(collect_list("found.spans"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("found.item_ids")))).alias(
            "item_ids"
        ),
    )
    return table.attach(
        reduce(DataFrame.union, shard_results)
        .groupBy("address")
        .agg(matches.alias("found"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``spans`` that match benchmark windows, and their ``item_ids``.

    ``benchmark`` must have ``item_id`` and the text columns in ``fields``, such as a question and its answer.
    Windows never cross field boundaries. Null and empty texts in either input have no words and never match.
    Item IDs are returned as distinct, sorted strings. An item with a null ID still matches but is not listed.
    """
    windows = benchmark_windows(benchmark, window, fields)
    return _with_matches(
        docs.select("doc_id", "text"), windows, automaton_chars
    ).select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Drop the rows for which ``find_contamination`` reports a match."""
    scanned = _with_matches(
        docs, benchmark_windows(benchmark, window, fields), automaton_chars
    )
    return scanned.filter(size("found.spans") == 0).select("row.*")
