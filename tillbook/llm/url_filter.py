"""Allows or blocks pages by URL rules, falling back to host link analysis when no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts
(Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006): linking to a blocked host is
penalised, but being linked from one is not. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\b[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
# Scores are rounded so that floating-point summation order cannot change a verdict.
_SCORE_DIGITS = 9


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and blocking thresholds.

    Each host splits a ``damping`` fraction of its incoming weight evenly among its neighbours,
    until the residual weight per verdict is at most ``tolerance`` times the initial seed weight.
    Each seed starts with at most 1 regardless of the seed count, so the thresholds are independent
    of crawl size. A host is blocked if its distrust is at least ``min_distrust`` and exceeds
    ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.02
    distrust_ratio: float = 2.0

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "the walk ends only with a damping below 1 and a tolerance above 0"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign each page (``page_id``, ``url``, ``html``) a ``verdict`` of ``allow`` or ``block``.

    The longest matching ``rule`` applies, and block rules win ties. If no rule matches, the
    ``trust`` and ``distrust`` of the ``host`` decide. The result has these columns plus ``page_id``
    and ``path``. A host's seed weight for a verdict is the fraction of its pages that the rules
    assign that verdict. ``seeds`` (``host``, ``verdict``) may list any number of additional hosts.
    These have weight 1 and their listed verdict overrides their scores; a host listed with both
    verdicts gets ``block``.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and
    is allowed. Null or empty HTML has no links, and long HTML is never truncated. Each input row
    produces one output row, including duplicates and null ids, but links between hosts are
    deduplicated. Empty input produces an empty result, and extra columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINKED_HOST)
    )
    parsed_pages = staged(
        pages.select(
            F.col("page_id").cast("bigint"),
            _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
            F.array_distinct(F.transform(linked_hosts, _ascii_lower)).alias("targets"),
        ).withColumn("ruling", _match_rule(rules))
    )
    valid_pages = parsed_pages.filter(F.col("host") != "")
    links = valid_pages.select(
        F.col("host").alias("origin"), F.explode("targets").alias("target")
    )
    seed_verdicts = None if seeds is None else _aggregate_seed_verdicts(seeds)
    hosts = compute_host_scores(
        links, _compute_seed_weights(valid_pages, seed_verdicts), propagation
    )
    if seed_verdicts is None:
        hosts = hosts.withColumn("listed", F.lit(None))
    else:
        hosts = hosts.join(seed_verdicts, "host", "left")

    trust, distrust = (
        F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")
    )
    exceeds_ratio = distrust > propagation.distrust_ratio * trust
    link_verdict = F.when(
        (distrust >= propagation.min_distrust) & exceeds_ratio, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", "listed", link_verdict).alias("verdict")
    return join_lookup(parsed_pages, hosts, ["host"]).select(
        "page_id", "host", "path", "ruling.rule", verdict, trust, distrust
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    ``links`` has ``origin`` and ``target``, and ``seeds`` has ``host``, ``verdict`` and ``weight``.
    Both scores propagate in the same loop until both converge. Each iteration's result is written
    to shared storage. Self-links are ignored.
    """
    state_key = ["verdict", "host"]
    edges = links.select("origin", "target").filter("origin != target").distinct()
    forwards = (F.lit(ALLOW), "origin", "target")
    backwards = (F.lit(BLOCK), "target", "origin")
    transitions = staged(
        edges.select(F.stack(F.lit(2), *forwards, *backwards).alias(*state_key, "next"))
    )
    degrees = staged(transitions.groupBy(*state_key).count())

    def sum_by_verdict(weights: DataFrame) -> dict[str, float]:
        return dict(
            weights.filter("weight > 0").groupBy("verdict").sum("weight").collect()
        )

    step_weights = [staged(seeds.select(*state_key, "weight"))]
    residual = initial = sum_by_verdict(step_weights[0])
    while any(
        mass > propagation.tolerance * initial[verdict]
        for verdict, mass in residual.items()
    ):
        edge_weight = F.col("weight") * propagation.damping / F.col("count")
        outgoing = (
            step_weights[-1]
            .join(degrees, state_key)
            .select(*state_key, edge_weight.alias("weight"))
        )
        incoming = staged(
            join_lookup(transitions, outgoing, state_key, "inner")
            .groupBy("verdict", F.col("next").alias("host"))
            .agg(F.sum("weight").alias("weight"))
        )
        step_weights.append(incoming)
        residual = sum_by_verdict(incoming)

    def score(verdict: str) -> Column:
        total_weight = F.sum(
            F.when(F.col("verdict") == verdict, F.col("weight")).otherwise(0.0)
        )
        return F.round(total_weight * (1 - propagation.damping), _SCORE_DIGITS)

    by_host = reduce(DataFrame.union, step_weights).groupBy("host")
    return by_host.agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the best ``rule`` for a row's ``host`` and ``path`` with its ``verdict``, or null."""
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict!r}"
            )
        in_domain = F.concat(F.lit("."), "host").endswith(
            _ascii_lower(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(
            F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _aggregate_seed_verdicts(seeds: DataFrame) -> DataFrame:
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    by_host = seeds.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        _ascii_lower(F.col("host"))
    )
    return by_host.agg(verdict).toDF("host", "listed")


def _compute_seed_weights(
    pages: DataFrame, seed_verdicts: DataFrame | None
) -> DataFrame:
    def page_fraction(verdict: str) -> Column:
        return F.avg(F.col("ruling.verdict").eqNullSafe(verdict).cast("int")).alias(
            verdict
        )

    fractions = pages.groupBy("host").agg(page_fraction(ALLOW), page_fraction(BLOCK))
    weights = fractions.unpivot("host", [ALLOW, BLOCK], "verdict", "weight").filter(
        "weight > 0"
    )
    if seed_verdicts is None:
        return weights
    weights = weights.union(seed_verdicts.select("host", "listed", F.lit(1.0)))
    return weights.groupBy("host", "verdict").agg(F.max("weight").alias("weight"))
