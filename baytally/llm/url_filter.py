"""Filter URLs by explicit rules, falling back to a tree of path templates learned for each host.

The tree grows one path segment at a time. Numbers and ids become wildcards, rare segments are pooled, and a branch
whose labels do not differ significantly from those of its largest sibling is merged with it, including subtrees. A
template's purity (its fraction of unwanted pages) is smoothed towards its parent's, so a few labels cannot block it.

Only aggregations and joins on built-in expressions are used; a host's URLs are never collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.operators.rows import salt, salted_join, union_all
from baytally.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, pharmacy, adult and advertising pages.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f-]*+[0-9])[0-9a-f][0-9a-f-]{15,}+(?![0-9a-z])"
)


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and classifying path templates.

    ``min_urls``: segments with fewer URLs under one parent are pooled as ``{rare}``.
    ``min_z``: siblings whose unwanted rates differ by fewer standard errors are merged as ``*``.
    ``smoothing``: the weight of the parent's purity, as a label pseudo-count; hosts are smoothed towards ``prior``.
    ``max_purity``: templates with at least this smoothed purity are blocked.
    ``depth``: the optional maximum tree depth; deeper path segments collapse into a single ``**`` wildcard.
    """

    min_urls: int = 3
    min_z: float = 2.58
    smoothing: float = 2.0
    prior: float = 0.1
    max_purity: float = 0.8
    depth: int | None = None


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, without the query string or fragment; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def mentions_spam(text: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Check whether the text contains any of ``words`` delimited by non-letters, as a heuristic fallback label."""
    return F.arrays_overlap(F.split(F.lower(text), r"\P{L}+"), F.lit(list(words)))


def _split_path(path: Column, depth: int | None) -> Column:
    normalised = F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(normalised, "/"), "")
    if depth is None:
        return segments
    return F.when(
        F.size(segments) > depth, F.array_append(F.slice(segments, 1, depth), "**")
    ).otherwise(segments)


def _aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _proportions_are_similar(left: Column, right: Column, min_z: float) -> Column:
    """Check whether a two-proportion z-test finds no significant difference. Null if either branch has no labels."""
    rates = [
        F.try_divide(branch["unwanted"], branch["labelled"]) for branch in (left, right)
    ]
    pooled_rate = F.try_divide(
        left["unwanted"] + right["unwanted"], left["labelled"] + right["labelled"]
    )
    inverse_size_sum = F.try_divide(F.lit(1), left["labelled"]) + F.try_divide(
        F.lit(1), right["labelled"]
    )
    return (rates[0] - rates[1]) ** 2 <= min_z**2 * pooled_rate * (
        1 - pooled_rate
    ) * inverse_size_sum


def _segments_after(count: Column) -> Column:
    return F.slice("segments", count + 1, F.size("segments"))


def _descend(shapes: DataFrame, settings: TreeSettings, scratch: Scratch) -> DataFrame:
    """Move each shape's next segment into its ``template``, pooling rare branches and merging similar siblings."""
    segment = F.get("segments", 0)

    def child_template(name: Column) -> Column:
        return F.concat_ws("/", "template", name)

    with_branch = shapes.withColumn("branch", child_template(segment))
    support = with_branch.groupBy("branch").agg(F.sum("urls").alias("support"))
    branch = F.when(
        F.col("support") < settings.min_urls, child_template(F.lit("{rare}"))
    ).otherwise(F.col("branch"))
    pooled = (
        salted_join(with_branch, support, "branch", salt("shape"))
        .withColumn("branch", branch)
        .drop("support")
    )
    pooled = scratch.materialise(pooled)

    branches = _aggregate_counts(pooled, "template", "branch")
    branch_stats = F.struct("labelled", "unwanted", "branch")
    largest = branches.groupBy("template").agg(
        F.max(branch_stats).alias("largest"), F.count("*").alias("siblings")
    )
    should_merge = (F.col("siblings") > 1) & _proportions_are_similar(
        branch_stats, F.col("largest"), settings.min_z
    )
    merge_flags = salted_join(branches, largest, "template", salt("branch")).select(
        "branch", should_merge.alias("merges")
    )

    template = F.when(F.col("merges"), child_template(F.lit("*"))).otherwise(
        F.col("branch")
    )
    flagged = salted_join(pooled, merge_flags, "branch", salt("shape"), "left")
    return flagged.withColumns(
        {"template": template, "segments": _segments_after(F.lit(1))}
    ).drop("branch", "merges")


def _smoothed_purity(parent_purity: Column, smoothing: float) -> Column:
    return (F.col("evidence.unwanted") + smoothing * parent_purity) / (
        F.col("evidence.labelled") + smoothing
    )


def _with_smoothed_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Replace the ``purity`` each shape inherited from its parent with its template's smoothed purity."""
    evidence = _aggregate_counts(shapes, "template").select(
        "template", F.struct("labelled", "unwanted").alias("evidence")
    )
    purity = _smoothed_purity(F.col("purity"), smoothing)
    return (
        salted_join(shapes, evidence, "template", salt("shape"))
        .withColumn("purity", purity)
        .drop("evidence")
    )


def _descend_shared_prefix(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume the longest common segment prefix of each template's shapes in one step, smoothing at every level."""
    matches = F.zip_with(
        "lowest", "highest", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (F.array_position(F.array_append(matches, False), False) - 1).cast(
        "int"
    )
    template_stats = shapes.groupBy("template").agg(
        F.struct(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS)).alias(
            "evidence"
        ),
        F.min("segments").alias("lowest"),
        F.max("segments").alias("highest"),
    )
    prefix_stats = template_stats.select(
        "template", "evidence", prefix_length.alias("shared")
    )

    prefix = F.slice("segments", 1, F.col("shared"))
    pooled_prefix = F.when(
        F.col("evidence.urls") < settings.min_urls,
        F.array_repeat(F.lit("{rare}"), "shared"),
    ).otherwise(prefix)
    updates = {
        "template": F.concat_ws("/", "template", pooled_prefix),
        "purity": F.aggregate(
            prefix,
            "purity",
            lambda purity, _: _smoothed_purity(purity, settings.smoothing),
        ),
        "segments": _segments_after(F.col("shared")),
    }
    return (
        salted_join(shapes, prefix_stats, "template", salt("shape"))
        .withColumns(updates)
        .drop("evidence", "shared")
    )


def _learn_templates(
    urls: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame:
    """Learn the ``template`` and ``purity`` for each ``shape`` (a host plus its path with numbers and ids masked)."""
    shape_counts = urls.groupBy(
        "shape", F.col("host").alias("template"), "segments"
    ).agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("unwanted"),
    )
    finished = []

    def materialise_and_split(shapes: DataFrame) -> tuple[DataFrame, int]:
        has_segments = F.size("segments") > 0
        materialised, num_pending = scratch.materialise_measuring(
            shapes, F.count_if(has_segments)
        )
        finished.append(
            materialised.filter(~has_segments).select("shape", "template", "purity")
        )
        return materialised.filter(has_segments), num_pending

    initial_shapes = scratch.materialise(
        shape_counts.withColumn("purity", F.lit(settings.prior))
    )
    shapes, num_pending = materialise_and_split(
        _with_smoothed_purity(initial_shapes, settings.smoothing)
    )
    while num_pending:
        shapes, num_pending = materialise_and_split(
            _descend_shared_prefix(shapes, settings)
        )
        if num_pending:
            next_level = scratch.materialise(_descend(shapes, settings, scratch))
            shapes, num_pending = materialise_and_split(
                _with_smoothed_purity(next_level, settings.smoothing)
            )
    return union_all(finished)


def classify_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``unwanted`` labels the pages: true, false, or null if unknown. The longest matching rule sets the verdict. If no
    rule matches, it is ``block`` when the template's purity reaches ``settings.max_purity``, and ``allow`` otherwise.

    URLs that are null or lack ``://`` share an empty host and path. Unlabelled templates inherit their parent's purity.
    Duplicate rows are each counted and classified, other columns are ignored, and empty input returns no rows.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        unwanted.alias("label"),
    )
    urls = parsed.withColumn("segments", _split_path(path, settings.depth))
    urls = urls.withColumn("shape", F.concat_ws("/", host, "segments"))
    with Scratch(pages.sparkSession, "url-tree") as scratch:
        templates = Scratch(pages.sparkSession, "url-templates").materialise(
            _learn_templates(urls, settings, scratch)
        )

    rule = match_longest_rule(host, path, rules)
    learned_verdict = F.when(F.col("purity") >= settings.max_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce(rule["verdict"], learned_verdict).alias("verdict")
    scored = salted_join(urls, templates, "shape", salt("page_id", "path"))
    return scored.select(
        "page_id", host, path, rule["name"].alias("rule"), verdict, "template", "purity"
    )
