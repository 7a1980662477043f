"""Verdicts from the URL list and mined rules match a brute-force search. All URLs are fictitious."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ambula.llm.queries import URL_LIST
from ambula.llm.url_filter import (
    apply_url_list,
    apply_rules,
    extract_host,
    mine_rules,
    extract_path,
)
from tests.llm.corpus import table

pytestmark = pytest.mark.background


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string())


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), verdict=pa.string())


def brute_force_rules(baskets, least, max_tokens=4):
    """Return (confidence, support, verdict, tokens) for each rule by counting subsets of the sorted tokens."""
    counts = Counter(
        (subset, label)
        for tokens, verdict in baskets
        for size in range(1, max_tokens + 1)
        for subset in itertools.combinations(tokens, size)
        for label in (verdict, None)
    )
    confidences = {
        rule: count / counts[rule[0], None]
        for rule, count in counts.items()
        if rule[1] and count >= least
    }
    confidences = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.9
    }
    return {
        (confidence, counts[tokens, verdict] / len(baskets), verdict, tokens)
        for (tokens, verdict), confidence in confidences.items()
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    }


def collect_rules(rules_df):
    return sorted(
        (row.confidence, row.support, row.verdict, tuple(row.tokens))
        for row in rules_df.collect()
    )


def test_longest_matching_entry_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "http://example.com?to=/en/": ("example.com", "", None, None),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, None),
        "x://net/fr/a://example.com/": (
            "net",
            "/fr/a://example.com/",
            "net/fr/",
            "block",
        ),
        "http://É.NET/es/\n1": ("É.net", "/es/\n1", "net/es/", "block"),
        f"http://{'a.' * 20_000}net/es/": (
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = apply_url_list(
        make_pages_df(spark, [*expected, *expected]), spark.sql(URL_LIST)
    )

    rows = verdicts_df.select(
        "page_id", extract_host(col("url")), extract_path(col("url")), "rule", "verdict"
    ).collect()

    assert [row[1:] for row in sorted(rows)] == [*expected.values()] * 2


def test_rules_and_verdicts_match_brute_force(spark):
    rng = random.Random(1)

    def generate_url_and_tokens():
        name = rng.choice(["free", "daily", "best"])
        topic = rng.choice(["bets", "news", "maps"])
        tld = rng.choice(["test", "invalid"])
        return f"https://{name}.{tld}/{topic}", tuple(
            sorted([f"host:{name}", f"host:{tld}", f"path:{topic}"])
        )

    examples = [generate_url_and_tokens() for _ in range(600)]
    is_blocked = [
        ("free" in url and "bets" in url) != (rng.random() < 0.03)
        for url, _ in examples
    ]
    verdicts = ["block" if blocked else "allow" for blocked in is_blocked]
    expected = brute_force_rules(
        [(tokens, verdict) for (_, tokens), verdict in zip(examples, verdicts)],
        least=18,
    )
    labelled_df = make_labelled_urls_df(
        spark,
        [
            *((url, verdict) for (url, _), verdict in zip(examples, verdicts)),
            (examples[0][0], None),
        ],
    )

    rules_df = mine_rules(labelled_df, min_support=0.03)
    classified = apply_rules(
        make_pages_df(
            spark, [*dict(examples), "http://www.free.example/7/bets.html", None]
        ),
        rules_df,
    ).collect()

    assert collect_rules(rules_df) == sorted(expected)
    by_url = {
        row.url: (row.mined_verdict, tuple(row.mined_tokens or ()))
        for row in classified
    }
    for url, tokens in examples:
        matching_rules = [rule for rule in expected if set(rule[3]) <= set(tokens)]
        assert by_url[url] == (
            max(matching_rules)[2:] if matching_rules else (None, ())
        )
    assert by_url["http://www.free.example/7/bets.html"] == (
        "block",
        ("host:free", "path:bets"),
    )
    assert by_url[None] == (None, ())


@pytest.mark.parametrize("tree_depth", [1, 5, 12])
def test_mined_rules_are_independent_of_tree_depth(spark, tree_depth):
    rng, rows, baskets = random.Random(2), [], []
    for _ in range(250):
        words = {
            word for i, word in enumerate("abcdefg") if rng.random() < 0.8 - i / 12
        }
        words |= {"twin"} if "f" in words else {"short"} if len(words) < 3 else set()
        is_blocked = ({"b", "e"} <= words or {"a", "c", "f"} <= words) != (
            "g" not in words and rng.random() < 0.05
        )
        verdict = "block" if is_blocked else "allow"
        copies = rng.choice([1, 1, 1, 7])
        rows += [(f"http://site/{'/'.join(words)}", verdict)] * copies
        baskets += [
            (tuple(sorted(["host:site", *(f"path:{word}" for word in words)])), verdict)
        ] * copies

    rules_df = mine_rules(
        make_labelled_urls_df(spark, rows), min_rows=6, tree_depth=tree_depth
    )

    assert collect_rules(rules_df) == sorted(brute_force_rules(baskets, least=6))


def test_frequent_long_url_yields_one_rule_per_token(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=4)]
    long_url = "http://spam.test/" + "/".join(words)
    rows = (
        [(long_url, "block")] * 40
        + [("http://fine.test/", "allow")] * 40
        + [(None, "allow")] * 5
    )

    rules_df = mine_rules(make_labelled_urls_df(spark, rows))

    expected = ["host:fine", "host:spam", *(f"path:{word}" for word in words)]
    assert sorted(row.tokens for row in rules_df.collect()) == [
        [token] for token in expected
    ]
    classified_df = apply_rules(
        make_pages_df(spark, [long_url, "http://other.test/aaaa"]), rules_df
    )
    assert [
        row.mined_verdict for row in classified_df.select("mined_verdict").collect()
    ] == ["block", "block"]


def test_empty_tables(spark):
    rules_df = mine_rules(make_labelled_urls_df(spark, []))

    assert (
        rules_df.count()
        == apply_url_list(make_pages_df(spark, []), spark.sql(URL_LIST)).count()
        == 0
    )
    assert (
        apply_rules(make_pages_df(spark, ["http://any.test/"]), rules_df)
        .first()
        .mined_verdict
        is None
    )
