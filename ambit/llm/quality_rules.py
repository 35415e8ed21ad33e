"""Rule-based document quality checks, and host blocking based on document failure rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, derive_columns, double, indexes
from ambit.llm.text import WHITE_SPACE, words
from ambit.operators.joins import balanced_join
from ambit.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Failure conditions, as SQL predicates over `STATISTICS` and `n_lines`.
RULES = {
    "short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 10 AND 100 * n_dup_lines > 70 * n_lines",
    "symbols": "100 * n_symbols > 10 * word_chars",
}

# Bounds on the prior's pseudo-count of documents. The lower bound keeps a single failure from blocking a host.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.6,
) -> DataFrame:
    """Return text statistics, `failed_rules`, the host's verdict and `kept` for each row of `docs` (doc_id, text).

    `host` is a SQL expression on `docs`, such as `url_host("url")`. A host is blocked if its smoothed
    `host_failure_rate` is strictly greater than `max_failure_rate`. A document is kept if it passes
    every rule and its host is not blocked.

    Null and empty texts have no words and fail the `short` rule. Documents with a null host skip the
    host check. Duplicate rows are counted separately and preserved in the output.
    """
    failure_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    doc_stats = compute_text_statistics(
        docs.selectExpr("doc_id", f"{host} AS host", "text")
    )
    rule_results = materialize(
        derive_columns(
            doc_stats,
            failed_rules=f"array_compact(array(string(NULL), {failure_exprs}))",
        )
    )
    with_host_rates = balanced_join(
        rule_results, host_failure_rates(rule_results), ["host"], "left"
    )
    return derive_columns(
        with_host_rates.select(*rule_results.columns, "host_failure_rate"),
        host_blocked=f"coalesce(host_failure_rate > {double(max_failure_rate)}, false)",
        kept="size(failed_rules) = 0 AND NOT host_blocked",
    )


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the `text` column with text statistics.

    `word_chars` counts the code points in words, and `n_symbols` the characters in `#*$%&|<>`. `n_lines`
    counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """
    stats = derive_columns(
        df.fillna({"text": ""}),
        words=words("text"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE r'[^{WHITE_SPACE}]')",
        n_words="size(words)",
        word_chars="length(array_join(words, ''))",
        n_symbols="length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
        n_lines="size(lines)",
        n_dup_lines="n_lines - size(array_distinct(lines))",
        # Sorting integers is cheap: pack each trigram's hash (high bits) and position to find candidate duplicates.
        marks=f"""sort_array(transform({indexes("n_words - 2")},
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 31) | i))""",
        suspects=f"transform({_array_duplicates('marks', 'shiftright({}, 31)')}, mark -> int(mark & 2147483647))",
        windows="sort_array(transform(suspects, i -> struct(array_join(slice(words, i + 1, 3), ' ') AS three, i)))",
        starts=f"sort_array({_array_duplicates('windows', '{}.three')}.i)",
        n_repeat_words="aggregate(transform(starts, (i, k) -> least(3, get(starts, k + 1) - i)), 0, (n, m) -> n + m)",
    )
    stat_exprs = (f"bigint({name}) AS {name}" for name in (*STATISTICS, "n_lines"))
    return stats.selectExpr(*df.drop("text").columns, *stat_exprs)


def _array_duplicates(sorted_array: str, key_template: str) -> str:
    """Build SQL for the elements of a sorted array with duplicate keys. `{}` in `key_template` is the element."""
    item_key, prev_key, next_key = map(
        key_template.format,
        ("item", f"get({sorted_array}, k - 1)", f"get({sorted_array}, k + 1)"),
    )
    return f"filter({sorted_array}, (item, k) -> {item_key} = {prev_key} OR {item_key} = {next_key})"


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Estimate each host's failure rate from `failed_rules`, shrinking smaller hosts more towards the global rate."""
    docs_with_host = rule_results.filter("host IS NOT NULL")
    host_counts = materialize(
        aggregate(
            docs_with_host,
            ["host"],
            n="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    return host_counts.selectExpr(
        "host",
        f"(n_failed + {double(alpha)}) / (n + {double(alpha + beta)}) AS host_failure_rate",
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) on failure rates from counts (n, n_failed) by the method of moments.

    Only overdispersion, the between-host variance beyond sampling noise, widens the prior.
    """
    n_hosts, n, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.selectExpr(
        "count(*)",
        "sum(n)",
        "sum(n_failed)",
        "sum(double(n) * n)",
        "sum(double(n_failed) * n_failed / n)",
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = n_failed / n if n else 0.0
    strength = min_strength
    if 1 < n_hosts < n and 0 < mean < 1:
        excess_dispersion = (weighted_sum_sq_rates - n * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        correlation = excess_dispersion / (n - sum_sq_sizes / n - (n_hosts - 1))
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
    return mean * strength, (1 - mean) * strength
