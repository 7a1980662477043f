"""URL filtering with an allow/block list and association rules mined from labelled URLs, without Python UDFs.

FP-growth (Han et al., SIGMOD 2000) finds sets of URL tokens that frequently co-occur with a verdict. Itemsets with
enough support and confidence become rules, and each URL is classified by its highest-confidence matching rule (Liu et
al., KDD 1998). Rules are indexed by their rarest token, so a URL is only checked against rules it could match.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import islice

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    split,
    transform,
    translate,
    unhex,
)

from ambula.operators.joins import semi_join, anti_join, lookup_join, union_all
from ambula.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_LABEL_PREFIX = "verdict="

# Approximate number of FP-growth input rows per task.
_BATCH_SIZE = 100_000


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query tokens, prefixed by URL part. Numbers are normalized to ``0``."""

    def tokenize_part(part: str, group_index: int) -> Column:
        normalized = regexp_replace(
            lower(_extract_url_part(url, group_index)), "[0-9]+", "0"
        )
        tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_sort(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def apply_url_list(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``rule`` (host and path) and ``verdict`` of the list entry matching each ``url``, or nulls if none does.

    Each entry has a ``host``, ``path`` and ``verdict``, and matches URLs on that host or its subdomains by path prefix.
    The longest entry takes precedence, then the longer host, then ``block`` over ``allow``. Entries containing a null
    are ignored. All rows are preserved, including duplicates. Existing ``rule`` and ``verdict`` columns are replaced.
    """
    urls = (
        pages.select("url")
        .distinct()
        .select("url", extract_path(col("url")).alias("own_path"))
    )
    parsed_urls = urls.withColumn("labels", split(extract_host(col("url")), r"\."))
    entries = entries.select("host", "path", "verdict").dropna()
    max_labels = entries.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = f"transform(sequence(1, least(size(labels), {max_labels})), n -> array_join(slice(labels, -n, n), '.'))"
    candidates = lookup_join(
        parsed_urls.selectExpr("url", "own_path", f"explode({domains}) AS host"),
        entries,
        "host",
        how="inner",
    )
    best_match = expr(
        "max(struct(length(host || path), length(host), verdict, host || path AS rule)) AS best"
    )
    matches = candidates.filter("startswith(own_path, path)")
    url_verdicts = (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )
    return _join_by_url(pages, url_verdicts)


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_rows: int = 3,
    max_rule_tokens: int = 4,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine association rules, returning ``tokens``, ``verdict``, ``support``, ``confidence`` and ``rarest``.

    A rule must hold for at least a ``min_support`` fraction of the rows and at least ``min_rows`` rows. It is pruned if
    removing one token gives equal or higher confidence. All tokens are used regardless of URL length. Rows with a null
    verdict are ignored, duplicate rows are each counted, and empty input produces no rules.

    Args:
        labelled: training rows with ``url`` and ``verdict`` columns.
        max_rule_tokens: the maximum number of tokens in a rule.
        tree_depth: the maximum number of tokens on an FP-tree path, whose subsets are all enumerated. Rarer tokens of
            longer URLs are mined with joins, which skip redundant subsets. Affects only performance, not results.
    """
    tokenized = labelled.filter("verdict IS NOT NULL").select(
        tokenize_url(col("url")).alias("tokens"), "verdict"
    )
    baskets = materialize(
        tokenized.groupBy("tokens", "verdict").agg(count("*").alias("copies"))
    )
    n_rows = baskets.agg(F.sum("copies")).first()[0] or 1
    min_count = max(min_support * n_rows, min_rows)
    basket_tokens = materialize(_frequent_basket_tokens(baskets, min_count))

    deep_tokens = materialize(
        basket_tokens.filter(col("depth") > tree_depth)
        .select(col("token").alias("rarest"))
        .distinct()
    )
    fp_growth_counts = _count_itemsets_fp_growth(
        basket_tokens.filter(col("depth") <= tree_depth), min_count
    )
    suffixes = semi_join(
        basket_tokens.withColumnRenamed("token", "rarest"), deep_tokens, "rarest"
    )
    levelwise_counts = (
        ()
        if deep_tokens.isEmpty()
        else islice(
            _count_itemsets_levelwise(suffixes, basket_tokens, min_count),
            max_rule_tokens,
        )
    )
    counts = union_all(
        [anti_join(fp_growth_counts, deep_tokens, "rarest"), *levelwise_counts]
    )

    rules = counts.filter(
        (col("freq") >= min_count) & (size("tokens") <= max_rule_tokens)
    ).selectExpr(
        "tokens",
        "verdict",
        f"freq / {n_rows} AS support",
        "freq / matched AS confidence",
        "rarest",
    )
    return materialize(
        _drop_redundant_rules(
            materialize(rules.filter(col("confidence") >= min_confidence))
        )
    )


def _frequent_basket_tokens(baskets: DataFrame, min_count: float) -> DataFrame:
    """Return each frequent ``token`` per ``basket`` and verdict, with its rank as ``depth`` (1 = most frequent)."""
    keyed_baskets = baskets.withColumn("basket", unhex(md5(array_join("tokens", " "))))
    basket_tokens = keyed_baskets.select(
        "basket", "verdict", "copies", explode("tokens").alias("token")
    )
    frequent_tokens = (
        basket_tokens.groupBy("token")
        .agg(F.sum("copies").alias("uses"))
        .filter(col("uses") >= min_count)
    )
    frequency_window = Window.partitionBy("basket", "verdict").orderBy(
        desc("uses"), desc("token")
    )
    filtered_tokens = lookup_join(
        basket_tokens, materialize(frequent_tokens), "token", how="inner"
    )
    return filtered_tokens.withColumn("depth", row_number().over(frequency_window))


def _count_itemsets_fp_growth(basket_tokens: DataFrame, min_count: float) -> DataFrame:
    """Use FP-growth to count each frequent itemset's rows, in total (``matched``) and per verdict (``freq``)."""
    transactions = basket_tokens.groupBy("basket", "verdict", "copies").agg(
        collect_list("token").alias("items")
    )
    transactions = transactions.groupBy(
        expr(f"array_append(array_sort(items), '{_LABEL_PREFIX}' || verdict) AS items")
    )
    # FPGrowth has no weights, so transactions are replicated. Frequent ones are split into batches first to avoid skew.
    batches = transactions.agg(F.sum("copies").alias("copies")).selectExpr(
        "*", f"explode(sequence(1L, copies, {_BATCH_SIZE})) AS first"
    )
    batches = materialize(batches.hint("rebalance", "items", "first"))
    n_transactions = batches.filter("first = 1").agg(F.sum("copies")).first()[0] or 1
    replica_index = expr(
        f"explode(sequence(first, least(first + {_BATCH_SIZE} - 1, copies)))"
    )
    replicated = batches.repartition(
        n_transactions // _BATCH_SIZE + 1, "items", "first"
    ).select("items", replica_index)
    n_partitions = basket_tokens.sparkSession.sparkContext.defaultParallelism
    fp_growth = FPGrowth(
        minSupport=min(max(min_count - 1e-6, 0) / n_transactions, 1.0),
        numPartitions=n_partitions,
    )
    itemsets = materialize(fp_growth.fit(replicated).freqItemsets).selectExpr(
        f"array_sort(filter(items, item -> NOT startswith(item, '{_LABEL_PREFIX}'))) AS tokens",
        f"substring(get(filter(items, item -> startswith(item, '{_LABEL_PREFIX}')), 0), {len(_LABEL_PREFIX) + 1}) AS verdict",
        "freq",
    )
    antecedents = itemsets.filter("verdict IS NULL").selectExpr(
        "tokens", "freq AS matched", "explode(tokens) AS token"
    )
    antecedents = lookup_join(
        antecedents,
        basket_tokens.select("token", "uses").distinct(),
        "token",
        how="inner",
    )
    antecedents = antecedents.groupBy("tokens", "matched").agg(
        expr("min(struct(uses, token)).token AS rarest")
    )
    return itemsets.filter("verdict IS NOT NULL").join(antecedents, "tokens")


def _count_itemsets_levelwise(
    suffixes: DataFrame, basket_tokens: DataFrame, min_count: float
) -> Iterator[DataFrame]:
    """Yield counts for the itemsets whose ``rarest`` token is in ``suffixes``, one itemset size at a time.

    The counts match those of :func:`_count_itemsets_fp_growth`. Each itemset is extended with more frequent tokens
    from the baskets that contain it. Extension stops once all longer rules would be redundant: when the matching rows
    share a single verdict or basket, or the last token added excluded no rows.
    """
    occurrences = suffixes.withColumns(
        {"tokens": array("rarest"), "matched_before": lit(None).cast("bigint")}
    )
    while not (occurrences := materialize(occurrences)).isEmpty():
        itemset_window = Window.partitionBy("tokens")
        by_verdict = occurrences.groupBy(
            "tokens", "rarest", "matched_before", "verdict"
        ).agg(
            F.sum("copies").alias("freq"),
            F.min("basket").alias("lowest"),
            F.max("basket").alias("highest"),
        )
        has_multiple_baskets = F.min("lowest").over(itemset_window) != F.max(
            "highest"
        ).over(itemset_window)
        counts = by_verdict.withColumns(
            {
                "matched": F.sum("freq").over(itemset_window),
                "varied": has_multiple_baskets,
            }
        )
        counts = materialize(counts.filter(col("freq") >= min_count))
        yield counts.select("tokens", "verdict", "freq", "matched", "rarest")

        extendable = counts.filter(
            "varied AND freq < matched AND matched IS DISTINCT FROM matched_before"
        )
        frontier = lookup_join(
            occurrences,
            extendable.select("tokens", "matched").distinct(),
            "tokens",
            how="inner",
        )
        frontier = frontier.selectExpr(
            "basket",
            "verdict",
            "tokens",
            "rarest",
            "depth AS below",
            "matched AS matched_before",
        )
        extensions = frontier.join(basket_tokens, ["basket", "verdict"]).filter(
            "depth < below"
        )
        occurrences = extensions.withColumn(
            "tokens", expr("array_sort(array_append(tokens, token))")
        ).drop("token", "below")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS fewer"
    )
    general_rules = rules.selectExpr(
        "tokens AS fewer", "verdict", "confidence AS general_confidence"
    )
    redundant = subsets.join(general_rules, ["fewer", "verdict"]).filter(
        "general_confidence >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_tokens``, ``mined_verdict`` and ``confidence`` from the best rule matching each ``url``, or nulls.

    Rules are ranked by confidence, then support, then ``block`` over ``allow``, then tokens in descending order.
    A null URL has no tokens. All rows are preserved, and existing columns with the added names are replaced.
    """
    urls = pages.select("url").distinct().withColumn("own", tokenize_url(col("url")))
    candidates = lookup_join(
        urls.withColumn("rarest", explode_outer("own")), rules, "rarest", how="inner"
    )
    matches = candidates.filter("size(array_except(tokens, own)) = 0")
    best_rules = matches.groupBy("url").agg(
        expr("max(struct(confidence, support, verdict, tokens)) AS best")
    )
    return _join_by_url(
        pages,
        best_rules.selectExpr(
            "url",
            "best.tokens AS mined_tokens",
            "best.verdict AS mined_verdict",
            "best.confidence",
        ),
    )


def _join_by_url(pages: DataFrame, url_lookup: DataFrame) -> DataFrame:
    added_columns = url_lookup.columns[1:]
    base_pages = pages.drop(*added_columns)
    return lookup_join(base_pages, url_lookup, "url").select(
        *base_pages.columns, *added_columns
    )
