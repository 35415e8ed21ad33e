"""URL filtering with allowlists and blocklists of any size.

Each rule is indexed by the literal token in its pattern that occurs in the fewest URLs. A URL's tokens
are joined to this inverted index to find candidate rules, and only those rules' regexes are evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ambit.functions.sql import aggregate, derive_columns
from ambit.llm.text import lower_ascii, url_host, url_path
from ambit.operators.joins import balanced_join
from ambit.sources.scratch import materialize
from ambit.sources.tables import union_all

RULE_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, the best matching `rule` and its `verdict` for each row of `pages` (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains, if its path is a prefix of the URL's
    path. `*` matches any characters within the host or within the path. The longest rule takes precedence;
    ties are broken in favour of `block`, then by rule sort order. An unmatched URL gets a null rule and
    the `default` verdict.

    A null URL, or one without `://`, has an empty host and path. A rule with no host matches every host,
    one with no path matches every path, and one with a null verdict is ignored. Duplicate pages are preserved.
    """
    parsed_urls = pages.selectExpr(
        "page_id", f"{url_host('url')} AS host", f"{url_path('url')} AS path"
    )
    url_tokens = derive_columns(
        parsed_urls, token=f"explode({_tokenize_url('host', 'path')})"
    )
    candidates = balanced_join(
        url_tokens, build_rule_index(rules, url_tokens), ["token"]
    )
    priority_expr = "struct(-length(rule) AS shortness, verdict != 'block' AS lenient, rule, verdict) AS fit"
    matches = candidates.filter("regexp_instr(host || path, pattern) > 0").selectExpr(
        *parsed_urls.columns, priority_expr
    )

    # Aggregating the union of pages and matches takes one shuffle and avoids a join back to the pages.
    best_matches = aggregate(
        union_all([parsed_urls, matches]),
        parsed_urls.columns,
        best="min(fit)",
        n_rows="count_if(fit IS NULL)",
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return derive_columns(best_matches, copy="explode(sequence(1L, n_rows))").select(
        *parsed_urls.columns, "best.rule", verdict
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex `pattern` and its rarest literal `token` as the index key."""
    normalized_rules = rules.filter("verdict IS NOT NULL").selectExpr(
        f"coalesce({lower_ascii('host')}, '') AS host",
        "coalesce(path, '') AS path",
        "verdict",
    )
    host_pattern = rf"if(host = '', '[^/]*', r'(?:[^/]*\.)?' || {_wildcard_to_regex('host', '[^/]*')})"
    # Paths match by prefix, so a trailing token may be incomplete and is excluded like one next to a wildcard.
    literal_tokens = f"""filter({_tokenize_url("host", "path || '*'", also="*")}, token -> NOT contains(token, '*'))"""
    rule_tokens = normalized_rules.distinct().selectExpr(
        "host || path AS rule",
        "verdict",
        f"concat('(?s)^', {host_pattern}, '(?![^/])', {_wildcard_to_regex('path', '.*')}) AS pattern",
        f"explode({literal_tokens}) AS token",
    )
    rule_tokens = materialize(rule_tokens)
    matched_tokens = balanced_join(
        url_tokens, rule_tokens.select("token"), ["token"], "left_semi"
    )
    url_counts = materialize(aggregate(matched_tokens, ["token"], n_urls="count(*)"))
    with_url_counts = balanced_join(rule_tokens, url_counts, ["token"], "left")
    rarest_token_expr = (
        "min_by(token, struct(coalesce(n_urls, 0), -length(token), token))"
    )
    return materialize(
        aggregate(
            with_url_counts, ["rule", "verdict", "pattern"], token=rarest_token_expr
        )
    )


def _tokenize_url(host: str, path: str, also: str = "") -> str:
    """Build SQL that splits a URL into distinct tokens of ASCII letters, digits and the characters in `also`.

    The empty token is always included, as the index key for rules with no other literal token.
    """
    return f"array_distinct(split(concat('/', {host}, '/', {path}), '[^A-Za-z0-9{also}]+'))"


def _wildcard_to_regex(pattern: str, wildcard_regex: str) -> str:
    return rf"replace(regexp_replace({pattern}, r'[\p{{Punct}}&&[^*]]', r'\\$0'), '*', '{wildcard_regex}')"
