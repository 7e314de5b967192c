"""Allow or block URLs using explicit rules, falling back to path templates learned per host.

Each host's paths form a tree. Numeric and ID-like segments are first replaced with wildcards.
Then, at each level, branches that are rare or whose bad-page rate does not differ significantly
from their siblings' are merged into a single ``*`` branch. Each leaf is a template. Its bad-page
rate is smoothed towards its parent's, so a few labels generalize to many pages, but a single label
is not enough to block any.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    translate,
    try_divide,
    when,
)

from starsift.common.scratch import materialize, materialize_result
from starsift.common.skew import skew_join
from starsift.llm.rows import join_by_row_key

# Keywords that indicate gambling, pharmaceutical, adult and advertising pages.
SPAM_WORDS = (
    "casino",
    "bets",
    "betting",
    "jackpot",
    "pills",
    "viagra",
    "adult",
    "porn",
    "ads",
)

# Maximum number of labels in a DNS name.
_MAX_HOST_LABELS = 127

# End-of-path sentinel, which makes a directory's own page a sibling of the pages under it.
_PATH_END_MARKER = "?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def looks_like_spam(html: Column, spam_words: tuple[str, ...] = SPAM_WORDS) -> Column:
    """Return a weak spam label: true if the page text has a spam word or a high symbol ratio.

    The label is null for pages without text. It is noisy, but errors average out per template.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
    text = regexp_replace(html, markup_pattern, " ")
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words)
    has_spam_word = text.rlike(
        rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{spam_pattern})(?![\p{{L}}\p{{N}}])"
    )
    has_many_symbols = 20 * regexp_count(text, lit("[#*$%|!]")) > length(text)
    return when(text.rlike(r"\S"), has_many_symbols | has_spam_word)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: DataFrame,
    *,
    max_bad_share: float = 0.6,
    smoothing: float = 5.0,
    min_z: float = 3.0,
    levels: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` columns.

    ``pages`` must have a ``url`` column. ``is_bad`` is the page label, or null if unlabelled.
    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches by path prefix
    on its host and all subdomains. The longest rule takes precedence; ties go to the longer host,
    then to block.

    If no rule matches, a page is blocked when its template's smoothed bad-page rate exceeds
    ``max_bad_share``. The parent's rate is a prior with the weight of ``smoothing`` labels. A
    branch stays separate if it differs from its siblings by at least ``min_z`` standard errors.
    ``levels`` is the maximum tree depth; the last level holds the remainder of the path.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are all counted.
    Null rule paths are treated as empty, and rules with a null host or verdict are ignored.
    """
    url = col("url")
    parsed_pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    segments = _normalized_path_segments(url_path(url), levels)
    path_key = struct(url_host(url).alias("host"), segments.alias("segments"))

    def build_templates() -> DataFrame:
        labelled = pages.select(path_key.alias("key"), is_bad.alias("is_bad"))
        counts = count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
        return _build_template_tree(
            materialize(labelled.groupBy("key").agg(*counts)), smoothing, min_z
        )

    scored = join_by_row_key(
        parsed_pages, path_key, materialize_result(pages.sparkSession, build_templates)
    )
    scored = join_by_row_key(
        scored, col("host"), _match_rules_to_hosts(parsed_pages, rules)
    )
    best_rule = array_max(
        F.filter("rule", lambda rule: col("path").startswith(rule.path))
    )
    fallback_verdict = when(col("bad_share") > max_bad_share, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {
            "rule": concat(best_rule.host, best_rule.path),
            "verdict": coalesce(best_rule.verdict, fallback_verdict),
        }
    )


def _normalized_path_segments(path: Column, levels: int) -> Column:
    """Split a path into segments, replacing IDs and numbers with wildcards."""
    id_pattern = r"(?<![\p{Alnum}-])(?=[\d-]*+[a-fA-F])(?=[a-fA-F-]*+\d)[\p{XDigit}-]{16,}+(?!\w)"
    normalized = regexp_replace(regexp_replace(path, id_pattern, "{id}"), r"\d+", "{n}")
    segments = split(substr(normalized, lit(2)), "/", levels)
    return when(path == "", array()).otherwise(segments)


def _build_template_tree(
    path_counts: DataFrame, smoothing: float, min_z: float
) -> DataFrame:
    """Compute ``template`` and ``bad_share`` for each normalized path from its label counts."""
    depth, labelled_count, bad_count = path_counts.agg(
        F.max(size("key.segments")), F.sum("labelled"), F.sum("bad")
    ).first()
    global_rate = lit(bad_count / labelled_count if labelled_count else 0.0)
    smoothed = (col("bad") + smoothing * col("bad_share")) / (
        col("labelled") + smoothing
    )

    paths = path_counts.withColumn("template", col("key.host"))
    hosts = _sum_label_counts(paths, "template").withColumn("bad_share", global_rate)
    hosts = materialize(hosts.select("template", smoothed.alias("bad_share")))
    paths = skew_join(paths, hosts, ["template"])

    for level in range(depth or 0):
        paths = paths.withColumn(
            "segment", coalesce(get("key.segments", level), lit(_PATH_END_MARKER))
        )
        branches = _sum_label_counts(paths, "template", "bad_share", "segment")
        branches = materialize(_name_branches(branches, min_z))
        # A branch with all of its parent's labels inherits its rate, to avoid double counting.
        rate = (
            when(col("is_alone"), col("bad_share")).otherwise(smoothed).alias("share")
        )
        merged = _sum_label_counts(
            branches, "template", "bad_share", "all_labelled", "name"
        )
        merged = merged.withColumn("is_alone", col("labelled") == col("all_labelled"))
        branch_rates = skew_join(
            branches.select("template", "segment", "name"),
            merged.select("template", "name", rate),
            ["template", "name"],
        )
        child_columns = {
            "template": concat_ws(
                "/", "template", nullif("name", lit(_PATH_END_MARKER))
            ),
            "bad_share": col("share"),
        }
        paths = skew_join(
            paths, materialize(branch_rates), ["template", "segment"]
        ).withColumns(child_columns)
        paths = materialize(paths.drop("segment", "name", "share"))
    return paths.select("key", "template", "bad_share")


def _sum_label_counts(df: DataFrame, *group: str) -> DataFrame:
    return df.groupBy(*group).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _name_branches(branches: DataFrame, min_z: float) -> DataFrame:
    """Set ``name`` to the segment, or ``*`` if a z-test cannot separate it from its siblings."""
    parent_totals = branches.groupBy("template").agg(
        count("*").alias("branches"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
    )
    n_branch = col("labelled")
    n_total = col("all_labelled")
    pooled_rate = try_divide("all_bad", n_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * try_divide(n_total - n_branch, n_total)
    )
    z = try_divide(F.abs(col("bad") - pooled_rate * n_branch) - 0.5, sqrt(variance))
    keep_separate = (
        (col("branches") == 1) | (col("segment") == _PATH_END_MARKER) | (z >= min_z)
    )
    with_totals = skew_join(branches, parent_totals, ["template"])
    return with_totals.withColumn(
        "name", when(keep_separate, col("segment")).otherwise("*")
    )


def _match_rules_to_hosts(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host (``key``) and its parent domains into a ``rule`` array."""
    path = coalesce("path", lit("")).alias("path")
    rule = struct(
        length(concat("host", path)).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        "host",
        path,
    )
    by_domain = rules.dropna(subset=["host", "verdict"]).groupBy(
        col("host").alias("domain")
    )
    by_domain = by_domain.agg(collect_set(rule).alias("rules"))

    num_labels = least(size(split("key", r"\.")), lit(_MAX_HOST_LABELS))
    hosts = parsed_pages.select(col("host").alias("key")).distinct()
    hosts = hosts.withColumn("labels", explode(sequence(lit(1), num_labels)))
    domains = hosts.withColumn("domain", expr("substring_index(key, '.', -labels)"))
    matched = skew_join(domains, materialize(by_domain), ["domain"])
    return materialize(
        matched.groupBy("key").agg(flatten(collect_list("rules")).alias("rule"))
    )
