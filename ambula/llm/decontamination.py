"""Benchmark contamination detection with SimHash, using only DataFrame operations.

Text is lowercased and tokenized into runs of letters and digits. Shingles are weighted by inverse document frequency
(IDF) across benchmark items. A *window* is a run of consecutive document shingles with the same length as an item, or
the whole document if that is shorter. A window *matches* an item if

1. their SimHash fingerprints (Charikar, STOC 2002) are within Hamming distance ``radius``, and
2. their shared shingles account for at least ``threshold`` of the total weight of each.

Multi-index hashing (Norouzi et al., CVPR 2012) finds all candidates within the radius, which are then verified by exact
similarity. Fingerprinting every window of every size would cost O(corpus size * number of window sizes). However, a
window with none of an item's rarest shingles cannot meet the second condition, so a prefilter scan keeps only the
context around those shingles. The prefilter loses no matches and avoids shuffling full documents.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    xxhash64,
)

from ambula.operators.joins import lookup_join, union_all
from ambula.scratch import materialize

# Fingerprints have 64 bits, so the last block has only 12.
_BLOCKS, _BLOCK_BITS = 5, 13

# Each column packs the vote counts for fingerprint bits i and i + 32 into the low and high halves of a bigint.
_VOTE_COLUMNS = [f"votes_{bit}" for bit in range(32)]

# Grouping keys for same-size windows of one document. ``variant`` is a text hash that disambiguates duplicate IDs.
_WINDOW_GROUP_KEYS = ["doc_id", "variant", "size"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 19,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return the best window for each matching pair of document and benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based), ``n_words``, the Hamming ``distance``
    and ``similarity``. Ties go to the earliest window. Documents and items whose text is null or shorter than one
    shingle never match, nor do documents with a null ID. Duplicate rows count once, and empty input returns no rows.

    Args:
        benchmark: benchmark items with ``item_id`` and ``text`` columns.
        radius: maximum Hamming distance. At similarity 0.8 the distance is about 13, and at most 19 in 97% of cases.
        broadcast_rows: maximum rows per broadcast. Larger benchmarks fall back to extra scans and shuffles.
    """
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        size("words") >= shingle_words
    )
    items = materialize(items.withColumn("item", xxhash64("words")).distinct())
    n_items = items.select("item").distinct().count()
    terms = materialize(_weighted_terms(items, shingle_words, n_items, threshold))
    n_terms, n_anchors = terms.agg(F.count("*"), count_if("is_anchor")).first()

    def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
        return broadcast(df) if n_rows <= broadcast_rows else df

    anchors = terms.filter("is_anchor").select("shingle", "size").distinct()
    n_scans = n_anchors // broadcast_rows + 1
    anchor_batches = (
        anchors.filter(pmod("shingle", lit(n_scans)) == scan) for scan in range(n_scans)
    )
    doc_shingles = _shingles_near_hits(
        union_all(
            _find_anchor_hits(docs, broadcast(batch), shingle_words)
            for batch in anchor_batches
        ),
        shingle_words,
    )
    doc_shingles = lookup_join(
        doc_shingles,
        broadcast_if_small(terms.select("shingle", "weight").distinct(), n_terms),
        "shingle",
    )
    doc_shingles = materialize(
        doc_shingles.withColumn(
            "weight", coalesce("weight", _idf_weight(lit(1), n_items))
        )
    )

    candidates = _match_within_radius(
        _window_fingerprints(doc_shingles),
        _build_block_index(terms, _bit_flip_masks(radius // _BLOCKS)),
        radius,
    )
    scored = _with_similarity(
        candidates,
        doc_shingles,
        broadcast_if_small(terms.select("item", "shingle", "uses"), n_terms),
    )

    n_words = col("n_shingles") + shingle_words - 1
    window = struct(
        col("start").alias("first_word"),
        n_words.alias("n_words"),
        "distance",
        "similarity",
    )
    matches = lookup_join(
        scored.filter(col("similarity") >= threshold),
        items.drop("words"),
        "item",
        how="inner",
    )
    best = F.min(struct((-col("similarity")).alias("loss"), window.alias("window")))
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.window.*")
    )


def remove_contaminated_docs(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``matches``, preserving all columns of ``docs``."""
    return docs.join(
        materialize(matches.select("doc_id").distinct()), "doc_id", "left_anti"
    ).select(*docs.columns)


def _tokenize() -> Column:
    return array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingle_hash_at(position: Column, shingle_words: int) -> Column:
    return xxhash64(
        *(get("words", position + offset) for offset in range(shingle_words))
    ).alias("shingle")


def _idf_weight(item_frequency: Column, n_items: int) -> Column:
    """Return a shingle's IDF across benchmark items, rounded up to an integer so that all sums are exact."""
    return ceil(log2(1 + n_items / item_frequency))


def _weighted_terms(
    items: DataFrame, shingle_words: int, n_items: int, threshold: float
) -> DataFrame:
    """Return each item's distinct shingles with their term frequency (``uses``) and IDF ``weight``.

    The highest-weight shingles are flagged as *anchors*, enough of them that the rest cannot reach the threshold.
    """
    sized_items = (
        items.select("item", "words")
        .distinct()
        .withColumn("size", size("words") - shingle_words + 1)
    )
    positions = sized_items.withColumn(
        "place", explode(sequence(lit(0), col("size") - 1))
    )
    terms = positions.groupBy(
        "item", "size", _shingle_hash_at(col("place"), shingle_words)
    ).agg(F.count("*").alias("uses"), F.min("place").alias("place"))
    weights = terms.groupBy("shingle").agg(
        _idf_weight(F.count("*"), n_items).alias("weight")
    )
    by_item = Window.partitionBy("item")
    weight_sum = F.sum(col("uses") * col("weight"))
    cumulative_weight = weight_sum.over(by_item.orderBy("weight", desc("place")))
    return lookup_join(terms, weights, "shingle").withColumn(
        "is_anchor", cumulative_weight / weight_sum.over(by_item) >= threshold
    )


def _find_anchor_hits(
    docs: DataFrame, anchors: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each anchor hit's context: the ``words`` of shingles ``first`` to ``last`` that share a window with it."""
    tokenized = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.hash("text").alias("variant"), _tokenize().alias("words")
    )
    positions = tokenized.withColumn(
        "length", greatest(size("words") - shingle_words + 1, lit(1))
    )
    positions = positions.withColumn(
        "place", explode(sequence(lit(0), col("length") - 1))
    )
    hits = positions.select("*", _shingle_hash_at(col("place"), shingle_words)).join(
        anchors, "shingle"
    )
    spans = hits.selectExpr(
        "*",
        "greatest(place - size + 1, 0) AS first",
        "least(place + size, length) - 1 AS last",
    )
    words = F.slice(
        "words", col("first") + 1, col("last") - col("first") + shingle_words
    )
    return spans.select(
        *_WINDOW_GROUP_KEYS, "length", "first", "last", words.alias("words")
    )


def _shingles_near_hits(hits: DataFrame, shingle_words: int) -> DataFrame:
    """Explode hit contexts into one ``shingle`` per position (``place``), deduplicating overlaps."""
    prev_end = lag("last").over(
        Window.partitionBy(*_WINDOW_GROUP_KEYS).orderBy("first", "last")
    )
    disjoint_spans = hits.withColumn("begin", greatest("first", prev_end + 1)).filter(
        "begin <= last"
    )
    positions = disjoint_spans.withColumn("place", explode(sequence("begin", "last")))
    return positions.select(
        *_WINDOW_GROUP_KEYS,
        "length",
        "place",
        _shingle_hash_at(col("place") - col("first"), shingle_words),
    )


def _simhash_aggregates(weight: str) -> list[Column]:
    """Build aggregates for the total weight (``mass``) and the weight of the shingles that set each bit."""
    bit_mask = 1 << 32 | 1
    votes = (
        f"sum((shingle >>> {bit} & {bit_mask}) * {weight}) AS {name}"
        for bit, name in enumerate(_VOTE_COLUMNS)
    )
    return [expr(f"sum({weight}) AS mass"), *map(expr, votes)]


def _simhash_from_votes() -> Column:
    """Build the SimHash fingerprint by setting each bit whose votes exceed half the total weight."""
    bit_votes = [f"({name} & {(1 << 32) - 1})" for name in _VOTE_COLUMNS] + [
        f"({name} >>> 32)" for name in _VOTE_COLUMNS
    ]
    bits = [
        f"if(2 * {votes} > mass, 1L << {bit}, 0L)"
        for bit, votes in enumerate(bit_votes)
    ]
    return expr(
        " | ".join(
            f"({' | '.join(bits[start : start + 8])})" for start in range(0, 64, 8)
        )
    )


def _window_fingerprints(doc_shingles: DataFrame) -> DataFrame:
    """Compute the ``fingerprint`` of every window fully covered by ``doc_shingles``.

    Each shingle's votes are added at the first window that contains it and subtracted after the last. Running sums
    then produce all windows from two rows per shingle, regardless of window size.
    """
    deltas = doc_shingles.selectExpr(
        "*",
        "stack(2, greatest(place - size + 1, 0), 1, place + 1, -1) AS (start, sign)",
    )
    deltas = deltas.repartition(*_WINDOW_GROUP_KEYS).groupBy(
        *_WINDOW_GROUP_KEYS, "length", "start"
    )
    deltas = deltas.agg(
        F.sum("sign").alias("n_shingles"), *_simhash_aggregates("sign * weight")
    )
    window_spec = f"PARTITION BY {', '.join(_WINDOW_GROUP_KEYS)} ORDER BY start ROWS UNBOUNDED PRECEDING"
    running_sums = (
        f"sum({name}) OVER ({window_spec}) AS {name}"
        for name in ("n_shingles", "mass", *_VOTE_COLUMNS)
    )
    windows = deltas.selectExpr(
        *_WINDOW_GROUP_KEYS, "length", "start", *running_sums
    ).filter("n_shingles = least(size, length)")
    return windows.select(
        *_WINDOW_GROUP_KEYS,
        "start",
        "n_shingles",
        "mass",
        _simhash_from_votes().alias("fingerprint"),
    )


def _split_into_blocks(fingerprint: Column) -> list[Column]:
    shifted = (
        shiftrightunsigned(fingerprint, _BLOCK_BITS * block) for block in range(_BLOCKS)
    )
    return [bits.bitwiseAND((1 << _BLOCK_BITS) - 1) for bits in shifted]


def _bit_flip_masks(max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` bits of a block."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _index_key(value: Column) -> Column:
    return (
        shiftleft(col("size").cast("bigint") * _BLOCKS + col("block"), _BLOCK_BITS)
        + value
    ).alias("key")


def _build_block_index(terms: DataFrame, flip_masks: list[int]) -> DataFrame:
    """Index items by size and each block's Hamming neighbors, so any fingerprint within the radius shares a key."""
    item_votes = terms.groupBy("item", "size").agg(
        *_simhash_aggregates("uses * weight")
    )
    fingerprints = item_votes.select(
        "item",
        "size",
        col("mass").alias("item_mass"),
        _simhash_from_votes().alias("item_print"),
    )
    blocks = materialize(fingerprints).select(
        "*",
        posexplode(array(_split_into_blocks(col("item_print")))).alias("block", "bits"),
    )
    neighbors = blocks.withColumn(
        "flip", explode(expr(f"array({', '.join(map(str, flip_masks))})"))
    )
    # Force a sort-merge join: Spark estimates the exploded index to be as small as the items and would broadcast it.
    return neighbors.select(
        _index_key(expr("bits ^ flip")), "item", "item_mass", "item_print"
    ).hint("merge")


def _match_within_radius(
    windows: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Join windows to same-size items within the Hamming radius, deduplicating pairs by their first matching block."""
    blocks = posexplode(array(_split_into_blocks(col("fingerprint")))).alias(
        "block", "bits"
    )
    joined = lookup_join(
        windows.select("*", blocks).select("*", _index_key(col("bits"))),
        index,
        "key",
        how="inner",
    )
    diff_bits = expr("fingerprint ^ item_print")
    no_earlier_match = [
        (col("block") <= block) | (bit_count(bits) > radius // _BLOCKS)
        for block, bits in enumerate(_split_into_blocks(diff_bits))
    ]
    with_distance = joined.withColumn("distance", bit_count(diff_bits))
    return with_distance.filter(
        reduce(
            lambda left, right: left & right,
            no_earlier_match,
            col("distance") <= radius,
        )
    )


def _with_similarity(
    candidates: DataFrame, doc_shingles: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute ``similarity``: the shared shingle weight, counting repeats, divided by max(window weight, item weight).

    The range join bins windows by start position, with a bin width equal to the window size, so each shingle is
    shuffled twice instead of once per window.
    """
    pair_keys = [
        *_WINDOW_GROUP_KEYS,
        "cell",
        "start",
        "n_shingles",
        "item",
        "distance",
        "greater_mass",
    ]
    windows = candidates.selectExpr(
        "*", "start DIV size AS cell", "greatest(mass, item_mass) AS greater_mass"
    )
    binned_shingles = doc_shingles.selectExpr(
        "*", "explode(array(place DIV size - 1, place DIV size)) AS cell"
    )
    window_shingles = (
        windows.select(*pair_keys)
        .join(binned_shingles, [*_WINDOW_GROUP_KEYS, "cell"])
        .filter("place - start BETWEEN 0 AND size - 1")
    )
    shared = lookup_join(window_shingles, terms, "item", "shingle", how="inner")
    by_shingle = shared.groupBy(*pair_keys, "shingle").agg(
        expr("least(count(*), max(uses)) * max(weight) AS shared")
    )
    return by_shingle.groupBy(*pair_keys).agg(
        expr("sum(shared) / greater_mass AS similarity")
    )
