"""Classify URLs using manual allow/block rules and a learned tree of path templates for each host.

Variable path segments become wildcards, sibling branches whose labels do not differ significantly are merged
top-down, and a template is rejected if its smoothed bad-page rate is high. Pages are pre-aggregated by host and path
shape, so even a very large host contributes only one row per shape. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.llm.corpus import sanitize_text
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed

WILDCARD = "*"

# UUIDs, hexadecimal ids of at least eight characters, and numbers.
_ID_PATTERN = r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b(?=[a-f]*[0-9])[0-9a-f]{8,}+\b|[0-9]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning path templates.

    A segment becomes a wildcard if it occurs in fewer than `min_pages` pages for the same host and depth. Branches
    with at least `min_labels` labels each are merged if their bad-page rates are within `merge_z` standard errors.
    A template's rate is smoothed towards the host rate, and the host rate towards the corpus rate, with a pseudocount
    of `prior_weight`. A template is rejected if its smoothed rate is at least `max_purity`.
    """

    min_pages: int = 5
    min_labels: int = 3
    merge_z: float = 1.96
    prior_weight: float = 5.0
    max_purity: float = 0.6


def split_urls(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `extra_cols`, then each URL's `host` (ASCII-lowercased), `path` and `shape` (path with ids wildcarded)."""
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    url_parts = pages.select(
        *extra_cols, lowercase_host.alias("host"), path.alias("path")
    )
    return url_parts.withColumn(
        "shape", F.regexp_replace("path", _ID_PATTERN, WILDCARD)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule, breaking ties by longer host, then by `block` over `allow`."""

    def matches(rule: Rule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}") & F.col(
            "path"
        ).startswith(rule.path)

    def to_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *(F.when(matches(rule), to_struct(rule)) for rule in sorted_rules), no_match
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _generalise_segments(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace each infrequent, non-empty `segment` with a wildcard. Expects one row per `route` and `depth`."""
    keyed_segments = segments.withColumn("slot", F.xxhash64("host", "depth", "segment"))
    support = keyed_segments.groupBy("slot").agg(F.sum("pages").alias("support"))
    segment = F.when(F.col("support") >= settings.min_pages, F.col("segment")).when(
        F.col("segment") == "", ""
    )
    return (
        lookup_join(keyed_segments, support, "slot")
        .withColumn("segment", segment.otherwise(WILDCARD))
        .select(segments.columns)
    )


def _with_node_hashes(segments: DataFrame) -> DataFrame:
    """Add `node` and `parent` hashes, computed as a cumulative XOR of the segment hashes along each route."""
    segment_hash = F.xxhash64("host", "depth", "segment")
    nodes = segments.withColumn(
        "node",
        F.bit_xor(segment_hash).over(Window.partitionBy("route").orderBy("depth")),
    )
    return checkpointed(
        nodes.withColumn("parent", F.col("node").bitwiseXOR(segment_hash))
    )


def _find_similar_siblings(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each `node` to merge with siblings, its `depth` and its `merged` name, `{most-labelled segment|…}`.

    Uses greedy leader clustering: in descending order of label count, each sibling joins the first leader that is not
    significantly different under a two-proportion z-test, or becomes a new leader. Only a parent's distinct count
    pairs are collected into a single row, which is about a million pairs for a billion labels.
    """

    def is_similar(left: Column, right: Column) -> Column:
        pooled_rate = (left.bad + right.bad) / (left.labelled + right.labelled)
        std_error = F.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / left.labelled + 1 / right.labelled)
        )
        return (
            F.abs(left.bad / left.labelled - right.bad / right.labelled)
            <= settings.merge_z * std_error
        )

    def update_leaders(acc: Column, candidate: Column) -> Column:
        has_leader = F.exists(acc, lambda leader: is_similar(candidate, leader))
        return F.when(has_leader, acc).otherwise(F.array_append(acc, candidate))

    counts = F.struct("labelled", "bad")
    branches = _sum_counts(segments, "depth", "parent", "node", "segment")
    branches = checkpointed(
        branches.filter(F.col("labelled") >= max(1, settings.min_labels))
    )
    initial_leaders = F.array().cast("array<struct<labelled: bigint, bad: bigint>>")
    leaders = F.aggregate(
        F.sort_array(F.collect_set(counts), asc=False), initial_leaders, update_leaders
    ).alias("trunks")
    group_key = F.xxhash64(
        "parent", F.filter("trunks", lambda leader: is_similar(counts, leader))[0]
    )
    grouped = lookup_join(
        branches, branches.groupBy("parent").agg(leaders), "parent"
    ).withColumn("group", group_key)
    merged_name = F.format_string(
        "{%s|…}", F.max(F.struct(counts, "segment")).segment
    ).alias("merged")
    group_names = (
        grouped.groupBy("group")
        .agg(merged_name, F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup_join(grouped, group_names, "group", "inner").select(
        "node", "depth", "merged"
    )


def _merge_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge similar siblings level by level, pooling their children. Levels with nothing to merge are skipped."""
    segments, depth = _with_node_hashes(segments), 0
    while True:
        candidates = checkpointed(
            _find_similar_siblings(segments.filter(F.col("depth") > depth), settings)
        )
        depth = candidates.agg(F.min("depth")).first()[0]
        if depth is None:
            return segments
        joined = lookup_join(
            segments, candidates.filter(F.col("depth") == depth).drop("depth"), "node"
        )
        segments = _with_node_hashes(
            joined.withColumn("segment", F.coalesce("merged", "segment")).drop("merged")
        )


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from `(url, is_bad)` rows, where `is_bad` is null for unlabelled pages.

    Returns one row per `host` and `shape` with the `template`, its `pages`, `labelled` and `bad` counts, its `purity`
    (smoothed bad-page rate) and a `rejected` flag.
    """
    shape_counts = (
        split_urls(pages, "is_bad")
        .groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
    )
    routes = shape_counts.withColumns(
        {"route": F.monotonically_increasing_id(), "segments": F.split("shape", "/")}
    )
    routes = checkpointed(routes)
    segments = routes.select(
        "route",
        "host",
        *_COUNT_COLUMNS,
        F.posexplode("segments").alias("depth", "segment"),
    )
    ordered_segments = F.sort_array(F.collect_list(F.struct("depth", "segment")))[
        "segment"
    ]
    templates = (
        _merge_branches(_generalise_segments(segments, settings), settings)
        .groupBy("route")
        .agg(F.array_join(ordered_segments, "/").alias("template"))
    )
    routes = checkpointed(routes.join(templates, "route")).withColumn(
        "leaf", F.struct("host", "template")
    )

    def smooth_bad_rate(prior: Column) -> Column:
        return (F.col("bad") + settings.prior_weight * prior) / (
            F.col("labelled") + settings.prior_weight
        )

    global_prior = _sum_counts(routes).select(smooth_bad_rate(F.lit(0.0))).scalar()
    host_priors = _sum_counts(routes, "host").select(
        "host", smooth_bad_rate(global_prior).alias("prior")
    )
    leaves = lookup_join(
        _sum_counts(routes, "host", "leaf"), host_priors, "host"
    ).withColumn("purity", smooth_bad_rate(F.col("prior")))
    return lookup_join(routes.select("leaf", "shape"), leaves, "leaf").select(
        "host",
        "shape",
        "leaf.template",
        *_COUNT_COLUMNS,
        "purity",
        (F.col("purity") >= settings.max_purity).alias("rejected"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `(page_id, url, is_bad)` row by its longest matching rule, falling back to its template.

    Returns `page_id`, `host`, `path`, `rule` (the rule's host and path; null if none matches), `verdict` (`allow` or
    `block`), `template` and `purity`. The host runs from the first `://` to the next `/`, `?` or `#`, and the path
    continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`. If there are no labels, the
    templates allow everything. Path length and depth are unlimited, and duplicate rows are each counted and classified.
    """
    pages = pages.filter(F.col("page_id").isNotNull())
    join_key = F.struct("host", "shape").alias("route")
    templates = learn_templates(pages, settings).select(
        join_key, "template", "purity", "rejected"
    )
    joined = lookup_join(
        split_urls(pages, "page_id").select("page_id", "host", "path", join_key),
        templates,
        "route",
    )
    return joined.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow")
        ).alias("verdict"),
        "template",
        "purity",
    )
