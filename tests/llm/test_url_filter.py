"""The hosts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gatelag.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from gatelag.llm.url_filter import evaluate_urls
from gatelag.operators.joins import BROADCAST_CONF_KEY
from gatelag.sources.tables import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, session_setting

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force(url: str | None, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_corpus_pages_use_longest_matching_rule(spark, data_dir):
    urls = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    )
    verdicts_df = url_verdicts(spark, data_dir)
    assert verdicts_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *brute_force(url, URL_RULES)) for page_id, url in urls
    ]


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_bytes"), [(1, "0"), (4, "1000000")]
)
def test_verdicts_match_brute_force_with_prefix_collisions_and_many_rules(
    spark, prefix_bytes, broadcast_bytes
):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("xy/é", k=rng.randint(0, 5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ] + [("b.b", "", "block")]
    urls = [
        (i % 50 or None, f"http://{random_host()}{random_path()}?q=/x#y")
        for i in range(1500)
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, urls + urls[:20], PAGES),
        "host",
        "page",
        "verdict",
    )
    with session_setting(spark, BROADCAST_CONF_KEY, broadcast_bytes):
        verdicts_df = evaluate_urls(
            pages_df,
            create_small_dataframe(spark, rules, RULES),
            prefix_bytes=prefix_bytes,
        )
    assert Counter(collect_sorted_rows(verdicts_df)) == Counter(
        (page_id, *brute_force(url, rules)) for page_id, url in urls + urls[:20]
    )


def test_handles_edge_case_urls_and_rules(spark):
    plain_urls = [
        None,
        "",
        "x.net/",
        "://",
        "ftp://İX.NET/",
        "a://planet/",
        "a://x.org?/fr/",
        "a://x.net/\n",
    ]
    plain_urls += [
        "a?b://net/c://d",
        f"a://{'x.' * 50_000}example.net/en/{'y/' * 50_000}",
    ]
    bypass_urls = [
        "a://x.net",
        "a://x.net:8080/",
        "a://x.net./",
        "a://user@example.com/de/1",
    ]
    rules_df = create_small_dataframe(
        spark,
        [*URL_RULES, (None, "/", "block"), ("", None, "block"), ("planet", "/", None)],
        RULES,
    )
    actual = collect_sorted_rows(
        evaluate_urls(
            create_small_dataframe(spark, enumerate(plain_urls + bypass_urls), PAGES),
            rules_df,
        )
    )
    assert [row[1:] for row in actual[: len(plain_urls)]] == [
        brute_force(url, URL_RULES) for url in plain_urls
    ]
    assert [row[3:] for row in actual[len(plain_urls) :]] == [(None, "block")] * len(
        bypass_urls
    )


def test_handles_empty_pages_or_rules(spark):
    verdicts_df = evaluate_urls(
        create_small_dataframe(spark, [(1, "a://b/")], PAGES),
        create_small_dataframe(spark, [], RULES),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df) == [(1, "b", "/", None, "block")]
    assert (
        collect_sorted_rows(
            evaluate_urls(
                create_small_dataframe(spark, [], PAGES),
                create_small_dataframe(spark, URL_RULES, RULES),
            )
        )
        == []
    )
