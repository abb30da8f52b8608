"""Judging URLs by hand-written rules and by a learned tree of path templates, in built-in functions only.

The paths of a host form a tree, which is generalised level by level:

- Numbers and identifiers within a segment become ``{n}`` and ``{id}``.
- Branches whose labelled pages cannot be told from those of their siblings merge into the wildcard ``*``. Rare
  segments, such as titles and user names, always end up there.
- Branches that do stand out merge with those siblings that stand out in the same way.

Merged branches pool their subtrees, and so their evidence at the next level. A path's template is the branch it ends
in, and a template is rejected if its smoothed share of bad pages is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.scaling.scratch import materialize, materialize_with_metrics
from wattlake.scaling.skew import SkewAwareLookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+"
_NODE_KEY = ["host", "template"]
_COUNT_COLUMNS = ["pages", "labelled", "bad"]
# Branches are compared in bins of their share of bad pages, so that a node with any number of them has few rows.
_SHARE_BINS = 20


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTree:
    """The named ``branches`` by level, and the smoothed share of bad pages of templates, hosts and all pages.

    The tree has ``depth`` levels. Those that are not in ``branches`` have only the wildcard.
    """

    branches: dict[int, SkewAwareLookup]
    depth: int
    templates: SkewAwareLookup
    hosts: SkewAwareLookup
    overall_purity: float

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), max_purity: float = 0.7
    ) -> DataFrame:
        """For every row ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

        The longest rule that fits decides, and of equally long ones the first. Without one, the verdict is ``block``
        if the ``purity`` of the URL's template, its smoothed share of bad pages, is above ``max_purity``. A template
        that was never seen has its host's purity, and an unseen host that of all pages.

        A URL that is null or has no ``://`` has an empty host and path. Repeated rows and rows without an id are
        judged like any other.
        """
        urls = materialize(_parse_urls(pages, "page_id"))
        shapes = (
            urls.groupBy("host", "segments").count().withColumn("template", F.lit(""))
        )
        done = 0
        for depth, named in self.branches.items():
            shapes = _extend_templates(shapes, done, depth, named)
            done = depth + 1
        shapes = self.templates.join_to(
            _finalize_templates(shapes, done, self.depth), "left"
        ).drop("pages")
        purity = F.coalesce("purity", "host_purity", F.lit(self.overall_purity))
        rated = SkewAwareLookup(
            self.hosts.join_to(shapes, "left").withColumn("purity", purity),
            ["host", "segments"],
            "count",
        )

        longest_first = sorted(rules, key=lambda rule: -len(rule.name))
        fitting = [
            (rule.fits(F.col("host"), F.col("path")), rule) for rule in longest_first
        ]
        learned = F.when(F.col("purity") > max_purity, "block").otherwise("allow")
        return rated.join_to(urls).select(
            "page_id",
            "host",
            "path",
            F.coalesce(
                *(F.when(fits, rule.name) for fits, rule in fitting),
                F.lit(None).cast("string"),
            ).alias("rule"),
            F.coalesce(
                *(F.when(fits, rule.verdict) for fits, rule in fitting), learned
            ).alias("verdict"),
            "template",
            "purity",
        )


def learn_templates(
    pages: DataFrame,
    *,
    min_labelled: int = 5,
    z_score: float = 3.0,
    smoothing: float = 4.0,
) -> TemplateTree:
    """Build the tree from every ``url`` and its label ``bad``, which is null for an unlabelled page.

    A branch stands out if it has ``min_labelled`` labelled pages and its share of bad ones is ``z_score`` standard
    errors from its siblings'. The tree is as deep as the longest path; what a later URL has beyond that is ``**``.
    A template's share is smoothed with ``smoothing`` pages' worth of its host's share, and that in turn with the share
    among all pages. Without any labels every purity is 0.
    """
    counts = [
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    ]
    shapes, total = materialize_with_metrics(
        _parse_urls(pages, "bad")
        .groupBy("host", "segments")
        .agg(*counts)
        .withColumn("template", F.lit("")),
        depth=F.max(F.size("segments")),
        purity=F.try_divide(F.sum("bad"), F.sum("labelled")),
    )
    branches = {}
    done = 0
    levels = total["depth"] or 0
    while done < levels:
        distinct, depth = _find_next_significant_segments(
            shapes, done, min_labelled, z_score
        )
        if depth is None:
            break
        branches[depth] = _assign_branch_names(distinct, z_score)
        shapes = _extend_templates(shapes, done, depth, branches[depth])
        done = depth + 1

    def smoothed(prior: Column) -> Column:
        return (F.col("bad") + smoothing * prior) / (F.col("labelled") + smoothing)

    overall = total["purity"] or 0.0
    per_host = _sum_counts(shapes, "host").select(
        "host", "pages", smoothed(F.lit(overall)).alias("host_purity")
    )
    hosts = SkewAwareLookup(
        per_host.withColumnRenamed("pages", "host_pages"), ["host"], "host_pages"
    )
    per_template = hosts.join_to(
        _sum_counts(_finalize_templates(shapes, done, levels), *_NODE_KEY)
    )
    templates = per_template.select(
        *_NODE_KEY, "pages", smoothed(F.col("host_purity")).alias("purity")
    )
    return TemplateTree(
        branches, levels, SkewAwareLookup(templates, _NODE_KEY, "pages"), hosts, overall
    )


def url_path(url: Column | str) -> Column:
    """What follows the host, up to any query or fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _parse_urls(pages: DataFrame, kept: str) -> DataFrame:
    host = F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, 1), F.lit(""))
    general = F.regexp_replace(
        F.regexp_replace(url_path("url"), _HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    return pages.select(
        kept,
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        url_path("url").alias("path"),
        F.array_remove(F.split(general, "/"), "").alias("segments"),
    )


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _is_significantly_different(
    other_bad: Column, other_labelled: Column, z_score: float
) -> Column:
    """Whether a row's share of bad pages differs from another share, by the two-proportion z-test."""
    bad, labelled = F.col("bad"), F.col("labelled")
    pooled = F.try_divide(bad + other_bad, labelled + other_labelled)
    gap = F.try_divide(bad, labelled) - F.try_divide(other_bad, other_labelled)
    variance = F.try_divide(
        pooled * (1 - pooled) * (labelled + other_labelled),
        labelled * 1.0 * other_labelled,
    )
    return gap * gap > z_score**2 * variance


def _find_next_significant_segments(
    shapes: DataFrame, done: int, min_labelled: int, z_score: float
) -> tuple[DataFrame, int | None]:
    """The segments that stand out at the first level from ``done`` on that has any, and that level.

    Down to there every branch is the wildcard and no node splits, so all levels can be tested in one pass.
    """
    level = [*_NODE_KEY, "depth"]
    reaching = shapes.select(
        *_NODE_KEY, *_COUNT_COLUMNS, F.posexplode("segments").alias("depth", "segment")
    )
    children = _sum_counts(reaching.filter(F.col("depth") >= done), *level, "segment")
    parents = _sum_counts(children, *level).withColumnsRenamed(
        {name: f"all_{name}" for name in _COUNT_COLUMNS}
    )
    from_siblings = _is_significantly_different(
        F.col("all_bad") - F.col("bad"),
        F.col("all_labelled") - F.col("labelled"),
        z_score,
    )
    distinct, first = materialize_with_metrics(
        SkewAwareLookup(
            parents.filter(F.col("all_labelled") >= min_labelled), level, "all_pages"
        )
        .join_to(children.filter(F.col("labelled") >= min_labelled))
        .filter(from_siblings)
        .withColumn("bin", F.floor(_SHARE_BINS * F.col("bad") / F.col("labelled"))),
        depth=F.min("depth"),
    )
    return distinct.filter(F.col("depth") == first["depth"]), first["depth"]


def _assign_branch_names(distinct: DataFrame, z_score: float) -> SkewAwareLookup:
    """The segments of one level that stand out, each with the ``branch`` that it shares with similar siblings.

    A merged branch is named after its first segment and the number of others, as in ``tag|+2``.
    """
    members = [F.min("segment").alias("first"), F.count("*").alias("members")]
    bins = distinct.groupBy(*_NODE_KEY, "bin").agg(
        *members, *(F.sum(name).alias(name) for name in ("labelled", "bad"))
    )
    rising = Window.partitionBy(*_NODE_KEY).orderBy("bin")
    cluster = Window.partitionBy(*_NODE_KEY, "cluster")
    steps_up = _is_significantly_different(
        F.lag("bad").over(rising), F.lag("labelled").over(rising), z_score
    )
    others = F.sum("members").over(cluster) - 1
    named = (
        bins.withColumn("steps_up", steps_up)
        .withColumn("cluster", F.count_if("steps_up").over(rising))
        .withColumn(
            "branch",
            F.concat_ws("|+", F.min("first").over(cluster), F.when(others > 0, others)),
        )
    )
    by_bin = SkewAwareLookup(
        named.select(*_NODE_KEY, "bin", "members", "branch"),
        [*_NODE_KEY, "bin"],
        "members",
    )
    segments = by_bin.join_to(distinct).select(
        *_NODE_KEY, "segment", "branch", F.col("pages").alias("branch_pages")
    )
    return SkewAwareLookup(segments, [*_NODE_KEY, "segment"], "branch_pages")


def _extend_templates(
    shapes: DataFrame, done: int, depth: int, named: SkewAwareLookup
) -> DataFrame:
    """Extend each ``template`` of ``done`` levels by wildcards down to a level, and by its path's branch there."""
    stepped = named.join_to(
        shapes.withColumn("segment", F.get("segments", depth)), "left"
    )
    branch = F.when(F.col("segment").isNotNull(), F.coalesce("branch", F.lit("*")))
    template = F.concat_ws("/", _pad_with_wildcards(done, depth), branch)
    return materialize(stepped.withColumn("template", template).select(*shapes.columns))


def _finalize_templates(shapes: DataFrame, done: int, levels: int) -> DataFrame:
    rest = F.when(F.size("segments") > levels, "/**").when(F.size("segments") == 0, "/")
    return shapes.withColumn(
        "template", F.concat_ws("", _pad_with_wildcards(done, levels), rest)
    )


def _pad_with_wildcards(done: int, depth: int) -> Column:
    """The ``template`` with a wildcard for each segment from ``done`` up to ``depth``."""
    skipped = F.greatest(F.least(F.size("segments"), F.lit(depth)) - done, F.lit(0))
    return F.concat("template", F.repeat(F.lit("/*"), skipped))
