"""Tests for URL rules and host reputation scoring. All hosts are fictional."""

from math import lgamma
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetloom.llm.queries import URL_RULES, url_verdicts
from fleetloom.llm.url_filter import (
    PRIOR_STRENGTH_GRID,
    Rule,
    beta_lower_bound,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.corpus import table, with_colliding_columns
from tests.support.landing import rows


def make_host_outcomes(spark, **host_counts: tuple[int, int]):
    """Build labelled pages from (bad, total) counts per host. Underscores in hosts become dots."""
    pages = [
        (f"http://{host.replace('_', '.')}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    return table(spark, pages, "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/#/en/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.org/fr/\nhttp://b.net/": (
            "É.org",
            "/fr/\nhttp://b.net/",
            "org/fr/",
            "allow",
        ),
        "://example.com/de/"
        + "x"
        * 10**6: ("example.com", "/de/" + "x" * 10**6, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_colliding_columns(
        table(spark, [(url,) for url in expected] * 2, "url string")
    )
    results = filter_urls(pages_df, make_host_outcomes(spark), URL_RULES).collect()
    assert len(results) == 2 * len(expected) and {row.score for row in results} == {
        "mine"
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


def test_verdict_uses_host_and_domain_history(spark):
    hosts = ["a.farm", "b.farm", "new.farm", "unlucky.good1", "unheard"]
    pages_df = table(spark, [(f"http://{host}.test/",) for host in hosts], "url string")
    host_counts = {
        f"{sub}_good{n}_test": (n % 3, 30) for n in range(12) for sub in "ab"
    }
    host_counts |= {f"{sub}_farm_test": (29, 30) for sub in "abcd"} | {
        "unlucky_good1_test": (2, 2)
    }

    def get_blocked_hosts(**extra_counts: tuple[int, int]) -> list[tuple]:
        verdicts_df = filter_urls(
            pages_df,
            make_host_outcomes(spark, **host_counts, **extra_counts),
            [Rule("allow", "b.farm.test")],
        )
        return rows(verdicts_df.filter("verdict = 'block'"), "host")

    assert get_blocked_hosts() == [("a.farm.test",), ("new.farm.test",)]
    assert get_blocked_hosts(new_farm_test=(3, 400)) == [("a.farm.test",)]


def test_shrinkage_is_strong_only_when_host_rates_are_similar(spark):
    def estimate_small_host_rate(sibling_bad_counts: list[int]) -> float:
        host_counts = {
            f"h{n}_site_test": (bad, 20) for n, bad in enumerate(sibling_bad_counts)
        }
        hosts_df = compute_host_reputation(
            make_host_outcomes(spark, small_site_test=(4, 4), **host_counts)
        )
        return hosts_df.filter("host = 'small.site.test'").first().bad_rate

    assert (
        estimate_small_host_rate([9, 11] * 8)
        < 0.6
        < 0.85
        < estimate_small_host_rate([0, 20] * 8)
    )


def reference_posteriors(
    host_counts: dict[tuple, tuple[int, int]],
) -> dict[tuple, tuple[float, float]]:
    """Compute posterior (alpha, beta) from (bad, total) counts, keyed by reversed host labels."""

    def sum_counts(group: tuple) -> list[int]:
        member_counts = [
            counts
            for host, counts in host_counts.items()
            if host[: len(group)] == group
        ]
        return list(map(sum, zip(*member_counts)))

    def log_likelihood(strength: float, mean: float, bad: int, total: int) -> float:
        terms = [
            (strength * mean, bad),
            (strength * (1 - mean), total - bad),
            (strength, total),
        ]
        bad_term, good_term, total_term = (
            lgamma(prior + count) - lgamma(prior) for prior, count in terms
        )
        return bad_term + good_term - total_term

    bad, total = sum_counts(())
    posteriors = {(): (bad + 1, total - bad + 1)}
    for depth in (1, 2, 3):
        level_stats = {}
        for group in {host[:depth] for host in host_counts}:
            (alpha, beta), (bad, total) = posteriors[group[:-1]], sum_counts(group)
            level_stats[group] = (
                parent_strength := alpha + beta - total,
                (alpha - bad) / parent_strength,
                bad,
                total,
            )
        best_strength = max(
            PRIOR_STRENGTH_GRID,
            key=lambda s: sum(log_likelihood(s, *g[1:]) for g in level_stats.values()),
        )
        for group, (parent_strength, mean, bad, total) in level_stats.items():
            # Total variance is the variance of the parent mean plus that of its members around it.
            strength = (
                1
                / (
                    1 / (parent_strength + 1)
                    + parent_strength / (parent_strength + 1) / (best_strength + 1)
                )
                - 1
            )
            posteriors[group] = (
                strength * mean + bad,
                strength * (1 - mean) + total - bad,
            )
    return posteriors


def test_posteriors_match_reference_implementation(spark):
    rng, host_counts = Random(2), {}
    for i in range(90):
        total, bad_rate = rng.randint(1, 80), i % 15 / 20 + rng.random() / 4
        host = (f"suffix{'abc'[i % 3]}", f"domain{i % 15}", f"host{i}")
        host_counts[host] = (sum(rng.random() < bad_rate for _ in range(total)), total)
    expected = reference_posteriors(host_counts)
    outcomes_df = make_host_outcomes(
        spark, **{"_".join(host[::-1]): counts for host, counts in host_counts.items()}
    )
    hosts = compute_host_reputation(outcomes_df).collect()
    assert len(hosts) == len(host_counts)
    for row in hosts:
        assert (row.alpha, row.beta) == pytest.approx(
            expected[tuple(row.host.split(".")[::-1])]
        )


def test_domain_parsing_handles_ports_userinfo_ips_and_multi_label_suffixes(spark):
    urls = ["x://me@a.shop.co.uk:8080/", "x://a.b.site.test./", "x://192.0.2.1/", None]
    hosts_df = compute_host_reputation(
        table(spark, [(url, None) for url in urls], "url string, bad boolean")
    )
    assert rows(hosts_df, "domain", "suffix", "pages") == [
        ("", "", 0),
        ("192.0.2.1", "", 0),
        ("shop.co.uk", "co.uk", 0),
        ("site.test", "test", 0),
    ]


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [(a, b) for a in (0.1, 1.0, 3.0, 40.0, 1e6) for b in (0.5, 2.0, 25.0, 1e6)]
    bounds_df = table(spark, shapes, "a double, b double").select(
        "a", "b", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for a, b, bound in bounds_df.collect():
        samples = np.random.default_rng(0).beta(a, b, 100_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.02)


def test_assigns_verdict_to_every_page_and_handles_empty_input(spark, sample_data):
    verdicts_df = url_verdicts(spark, f"{sample_data}/sf0.01")
    assert (
        verdicts_df.filter("verdict IN ('allow', 'block') AND bad_rate > 0").count()
        == 250
    )
    assert filter_urls(
        table(spark, [], "url string"), make_host_outcomes(spark), URL_RULES
    ).isEmpty()
