from collections import Counter

import corpus_pipeline
from ambit.llm import queries
from ambit.llm.__main__ import main
from ambit.llm.tables import TABLE_COLUMNS
from ambit.sources.store import Store
from tests.llm.support import make_documents, generate_text, run_reference_sql
from tests.llm.test_simhash import reference_simhash, brute_force_component_roots


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, corpus, tmp_path):
    index = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_outputs = [
        Store(spark, str(tmp_path)).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == TABLE_COLUMNS["documents"] for df in stage_outputs)
    filtered_ids, deduped_ids, clean_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_outputs
    )

    texts = {doc["doc_id"]: doc["text"] for doc in corpus("documents")}
    labels = [
        label
        for label in corpus("labels")
        if label["quality"] is not None and label["doc_id"] in texts
    ]
    assert sum(
        (label["doc_id"] in filtered_ids) == label["quality"] for label in labels
    ) > 0.95 * len(labels)
    roots = brute_force_component_roots(
        [reference_simhash(texts[doc_id]) for doc_id in filtered_ids], 4
    )
    assert (
        deduped_ids
        == [filtered_ids[root] for root in sorted(set(roots))]
        != filtered_ids
    )
    contaminated_ids = {
        row[0]
        for row in run_reference_sql(queries.benchmark_contamination, corpus_dir)[1]
        if row[-1]
    }
    assert (
        clean_ids
        == [doc_id for doc_id in deduped_ids if doc_id not in contaminated_ids]
        != deduped_ids
    )
    assert set(mixed_ids) < set(clean_ids) and max(Counter(mixed_ids).values()) > 1
    assert [row.doc_id for row in sorted(index, key=lambda row: row.start)] == mixed_ids
    assert list(tmp_path.glob("token_files/*/*.parquet"))


def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir):
    text = generate_text(5, 300)
    docs = make_documents(
        spark,
        [
            (None, text),
            (None, text),
            (-1, None),
            (-2, ""),
            (-2, generate_text(6, 30_000)),
        ],
    )
    assert [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [3, 3, 5, 5, 5]
    assert not any(
        stage(spark, make_documents(spark, []), corpus_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    )


def test_cli_writes_result_and_retains_token_files(spark, corpus_dir, corpus, tmp_path):
    main(
        [
            "token_file_index",
            corpus_dir,
            str(tmp_path / "index"),
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "index")).count() == len(
        corpus("documents")
    )
    assert list(tmp_path.glob("token_files/*/*.parquet"))
