import re
from collections import Counter

import numpy as np
import pytest

from ambit.llm import queries
from ambit.llm.quality_rules import fit_beta_prior, apply_quality_rules
from ambit.sources.tables import create_small_df
from tests.llm.support import row_multiset, make_documents, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark, corpus_dir, corpus):
    rows = queries.quality_rule_verdicts(spark, corpus_dir).collect()
    assert {row[0]: row[1:7] for row in rows} == {
        d["doc_id"]: reference_statistics(d["text"] or "") for d in corpus("documents")
    }
    assert not any(row.kept and row.base_failed for row in rows)
    high_quality_ids = {
        label["doc_id"] for label in corpus("labels") if label["quality"] == 1
    }
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )


def test_blocks_host_only_after_many_failures(spark):
    counts_by_host = {
        "farm": (45, 5),
        "small": (2, 1),
        None: (9, 1),
        **{f"fair{n}": (2, 20) for n in range(12)},
    }
    rows = [
        (
            None if host == "small" else n,
            generate_text(n, 60) if n >= n_failed else [None, "", "buy " * 80][n % 3],
            host,
        )
        for host, (n_failed, n_passed) in counts_by_host.items()
        for n in range(n_failed + n_passed)
    ]
    result_df = apply_quality_rules(make_documents(spark, [*rows, rows[-1]]))
    retained_counts = {
        host: n for (host,), n in row_multiset(result_df.filter("kept"), "host").items()
    }
    assert retained_counts == {
        "small": 1,
        None: 1,
        **{f"fair{n}": 20 + (n == 11) for n in range(12)},
    }
    assert row_multiset(result_df.filter("host_blocked"), "host") == {("farm",): 50}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 9, len(sizes)))
    hosts = create_small_df(
        spark, zip(sizes.tolist(), failures.tolist()), "n bigint, n_failed bigint"
    )
    assert fit_beta_prior(hosts) == pytest.approx((3, 9), rel=0.1)


def test_handles_threshold_boundaries_and_empty_input(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    docs = make_documents(
        spark,
        enumerate(
            [
                generate_text(0, 49),
                generate_text(0, 50),
                half_repeated,
                f"{half_repeated} {generate_text(1, 4)}",
            ]
        ),
    )
    failed_rules = dict(
        apply_quality_rules(docs).select("doc_id", "failed_rules").collect()
    )
    assert failed_rules == {0: ["short"], 1: [], 2: [], 3: ["repeated_words"]}
    assert not apply_quality_rules(make_documents(spark, [])).collect()
