import pytest

from ambit.llm import decontamination, queries
from ambit.llm.decontamination import drop_contaminated, find_contamination
from ambit.sources.tables import create_small_df
from tests.llm.support import (
    row_multiset,
    make_documents,
    run_reference_sql,
    with_clashing_columns,
)


def items(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def test_contamination_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_reference_sql(queries.benchmark_contamination, corpus_dir)
    assert sum(row[-1] for row in expected) > 8
    assert (
        row_multiset(queries.benchmark_contamination(spark, corpus_dir), *columns)
        == expected
    )


@pytest.mark.parametrize("filter_slots", [1, 1 << 10])
def test_finds_spans_in_boundary_and_edge_cases(spark, monkeypatch, filter_slots):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", filter_slots)
    filler = " ".join(f"f{n}" for n in range(200))
    benchmark = items(
        spark,
        [
            (1, "a b c d e f"),
            (1, "a b c d e f"),
            (2, "F, g"),
            (None, "q"),
            (3, None),
            (4, filler),
        ],
    )
    expected = {
        "x A-b c d e f g x c d e f": (13, 11, [(1, 7), (9, 12)], [1, 2]),
        "b c d e": (4, 4, [(0, 3)], [1]),
        "a b c": (3, 0, [], []),
        "d e f": (3, 0, [], []),
        "g a b c x b c d": (8, 0, [], []),
        "q q": (2, 2, [(0, 1)], []),
        None: (0, 0, [], []),
    }
    docs = make_documents(
        spark, [(None, text) for text in [*expected, "b c d e"]]
    ).coalesce(1)
    actual = find_contamination(docs, benchmark, window_words=4).collect()
    assert sorted(row[1:] for row in actual) == sorted(
        [*expected.values(), expected["b c d e"]]
    )


def test_drops_only_contaminated_rows(spark):
    docs = make_documents(
        spark,
        [
            (1, "a secret answer"),
            (1, "clean"),
            (None, "Secret? Answer!"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs, items(spark, [(1, "secret answer")]))
    assert clean_df.columns == docs.columns and row_multiset(
        clean_df, "doc_id", "text"
    ) == {(1, "clean"): 1, (2, None): 2}


def test_window_is_keyed_by_rarest_shingle_in_corpus(spark):
    texts = create_small_df(
        spark, zip(["a b x a b", "c d x c d x c d", "b c"]), "text string"
    )
    windows = decontamination._build_windows(items(spark, [(1, "a b c d")]), 4)
    [keyed_window] = decontamination._with_rarest_shingle(windows, texts, 2).collect()
    assert keyed_window.offset == 1


def test_shared_window_is_verified_once_and_reports_all_items(spark, limits):
    benchmark = items(spark, [(n, f"pick the best answer q{n}") for n in range(300)])
    docs = make_documents(spark, [(1, "Pick the best answer. " * 200)])
    assert (
        decontamination._scan(docs, decontamination._build_windows(benchmark, 4), 3)[
            1
        ].count()
        == 200
    )
    with limits(broadcastBytes=0, rowsPerTask=50):
        [actual] = find_contamination(docs, benchmark, window_words=4).collect()
    assert actual == (1, 800, 800, [(0, 799)], list(range(300)))


def test_scan_emits_no_extra_context_for_frequent_short_item(spark):
    windows = decontamination._build_windows(
        items(spark, [(1, "yes"), (2, "a b c d e f g h i j")]), 10
    )
    scanned_df, occurrences = decontamination._scan(
        make_documents(spark, [(1, "oh yes " * 100)]), windows, 3
    )
    assert row_multiset(
        scanned_df.selectExpr("inline(postings)").selectExpr("size(context)")
    ) == {(1,): 100}
    assert occurrences.count() == 100


def test_handles_empty_corpus_or_benchmark(spark):
    assert not find_contamination(
        make_documents(spark, []), items(spark, [(1, "a")])
    ).collect()
    assert find_contamination(
        make_documents(spark, [(1, "a")]), items(spark, [])
    ).collect() == [(1, 1, 0, [], [])]
