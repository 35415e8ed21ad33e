"""Run one corpus query: `python -m ambit.llm QUERY DATA RESULT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ambit.llm import queries
from ambit.session import build_session

_QUERY_FUNCTIONS = (
    queries.url_verdicts,
    queries.page_main_texts,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.source_mix,
    queries.token_file_index,
)
QUERIES = {query.__name__: query for query in _QUERY_FUNCTIONS}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ambit.llm", description="Prepare training data for language models."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("result", help="a new Parquet folder for the result")
    parser.add_argument(
        "--out-dir", help="where token_file_index keeps the token files"
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local threads instead of a cluster",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    query = QUERIES[args.query]
    options = {"out_dir": args.out_dir} if query is queries.token_file_index else {}
    query(spark, args.data_dir, **options).write.parquet(args.result)


if __name__ == "__main__":
    main()
