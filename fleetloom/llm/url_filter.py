"""URL filtering with static rules, falling back to empirical Bayes host reputation.

The bad-page rate is modelled with a beta distribution at three levels. A public suffix is shrunk
towards the whole corpus, a registered domain towards its suffix, and a host towards its domain. The
prior strength is fitted per level by marginal likelihood. A host is blocked only when the lower
credible bound of its rate exceeds the threshold, so a few bad pages are not enough to block it,
while a new host inherits its domain's reputation.
"""

from collections.abc import Collection
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from fleetloom.llm.documents import fold_ascii_case
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize, materialize_with_totals

# Common two-label public suffixes. For all other hosts, the last label is used as the suffix.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
)

# Candidate prior strengths for the grid search, as pseudo-counts of pages.
PRIOR_STRENGTH_GRID = [2 ** (step / 2) for step in range(-8, 61)]

_STIRLING_SHIFT = 6


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """Such as 'example.com/de/'."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Collection[Rule] = (),
    url_column: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add host, path, rule, verdict ('allow' or 'block'), bad_rate and bad_rate_bound to each page.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per labelled page; null labels are ignored.
    The longest matching rule applies, with ties resolved to 'block'. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``.

    URLs that are null or lack '://' get an empty host and path, and share one reputation. Without
    outcomes, only rules can block a page. Every row is evaluated, including duplicates and URLs of
    any length. Empty input yields empty output, and existing columns with the same names are
    overwritten.
    """
    unlabelled = pages.select(col(url_column).alias("url"), lit(None).alias("bad"))
    hosts = compute_host_reputation(
        outcomes.select("url", "bad").union(unlabelled), confidence, suffixes
    )
    hosts = broadcast_if_small(hosts.select("host", "bad_rate", "bad_rate_bound"))
    parsed_df = pages.withColumns(parse_url_parts(col(url_column))).drop(
        "bad_rate", "bad_rate_bound"
    )
    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return skew_join(parsed_df, hosts, ["host"], "left").withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first '://'."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return {"host": fold_ascii_case(host), "path": path}


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return the domain, counts, posterior, mean and lower bound per host in ``outcomes`` (url, bad)."""
    counts = outcomes.groupBy(parse_url_parts(col("url"))["host"].alias("host")).agg(
        F.count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    hosts, totals = materialize_with_totals(
        counts.withColumns(_parse_domain_parts(col("host"), suffixes)),
        alpha="zeroifnull(sum(bad)) + 1",
        beta="zeroifnull(sum(pages - bad)) + 1",
    )

    def aggregate_counts(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )

    def shrink_to_parent(
        parents: DataFrame, join_key: str, groups: DataFrame
    ) -> DataFrame:
        return _apply_shrinkage(
            skew_join(groups, parents.select(join_key, "alpha", "beta"), [join_key])
        )

    corpus_posterior = {name: lit(float(total)) for name, total in totals.items()}
    suffix_posteriors = _apply_shrinkage(
        aggregate_counts("suffix").withColumns(corpus_posterior)
    )
    domain_posteriors = shrink_to_parent(
        suffix_posteriors, "suffix", aggregate_counts("domain", "suffix")
    )
    alpha, beta = col("alpha"), col("beta")
    return shrink_to_parent(domain_posteriors, "domain", hosts).withColumns(
        {
            "bad_rate": alpha / (alpha + beta),
            "bad_rate_bound": beta_lower_bound(alpha, beta, confidence),
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` beta quantile using Paulson's cube-root formula."""
    z_squared = NormalDist().inv_cdf(confidence) ** 2
    alpha = greatest(alpha, lit(0.25))
    beta = greatest(beta, lit(0.25))
    variance_a = 1 / (9 * alpha)
    variance_b = 1 / (9 * beta)
    quadratic = (1 - variance_b) ** 2 - z_squared * variance_b
    linear = (1 - variance_a) * (1 - variance_b)
    constant = greatest((1 - variance_a) ** 2 - z_squared * variance_a, lit(0.0))
    odds = (
        alpha
        / beta
        * (constant / (linear + sqrt(linear**2 - quadratic * constant))) ** 3
    )
    return odds / (1 + odds)


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Replace the parent's posterior ``alpha`` and ``beta`` with each group's own posterior.

    The prior mean is the parent's mean excluding the group's pages, to avoid double counting. The
    prior strength maximizes the marginal likelihood of the group counts. It is then discounted for
    uncertainty in the parent's mean, so a domain with two pages cannot get a new host blocked.
    """
    groups = materialize(
        groups.withColumn("others", expr("alpha + beta - pages")).withColumn(
            "prior", expr("(alpha - bad) / others")
        )
    )
    fitted_strength = _fit_prior_strength(groups)
    parent_strength = col("others")
    strength = (
        fitted_strength * parent_strength / (fitted_strength + parent_strength + 1)
    )
    return groups.withColumns(
        {
            "alpha": strength * col("prior") + col("bad"),
            "beta": strength * (1 - col("prior")) + col("pages") - col("bad"),
        }
    ).drop("prior", "others")


def _fit_prior_strength(groups: DataFrame) -> float:
    """Return the value in ``PRIOR_STRENGTH_GRID`` that maximizes the beta-binomial likelihood.

    Groups with fewer than two pages are uninformative and are excluded.
    """
    strength, prior, pages, bad = map(col, ("strength", "prior", "pages", "bad"))
    log_likelihood = (
        _log_rising_factorial(strength * prior, bad)
        + _log_rising_factorial(strength * (1 - prior), pages - bad)
        - _log_rising_factorial(strength, pages)
    )
    grid_df = groups.filter(pages > 1).withColumn(
        "strength", explode(lit(PRIOR_STRENGTH_GRID))
    )
    totals = dict(grid_df.groupBy("strength").agg(F.sum(log_likelihood)).collect())
    return max(
        reversed(PRIOR_STRENGTH_GRID), key=lambda candidate: totals.get(candidate) or 0
    )


def _log_rising_factorial(base: Column, count: Column) -> Column:
    """Approximate log(base (base + 1) ... (base + count - 1)) with a shifted Stirling series."""
    low = base + _STIRLING_SHIFT
    high = low + count
    series = (1 / high - 1 / low) / 12 - (high**-3 - low**-3) / 360
    shifted = (low - 0.5) * log1p(count / low) + count * (log(high) - 1) + series
    return shifted - sum(
        log1p(try_divide(count, base + n)) for n in range(_STIRLING_SHIFT)
    )


def _parse_domain_parts(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is its own domain."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    last_one, last_two, last_three = (
        substring_index(hostname, ".", -n) for n in (1, 2, 3)
    )
    is_ip = last_one.rlike(r"^[0-9]+\z|]\z")
    has_two_label_suffix = last_two.isin(*suffixes)
    return {
        "domain": when(is_ip, hostname)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(is_ip, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(last_one),
    }


def _match_longest_rule(rules: Collection[Rule]) -> Column:
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
