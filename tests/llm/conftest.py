import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ITEMS, EDGE_CASE_TEXTS, EDGE_CASE_URLS


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory):
    """The corpus tables of the smallest sample, with awkward rows added."""
    edge_case_rows = {
        "documents": [
            {"doc_id": 9000 + n, "text": text, "source": "odd"}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 9000 + n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "benchmark": [
            {"item_id": 95 + n, "text": text} for n, text in enumerate(EDGE_CASE_ITEMS)
        ],
        "labels": [{"doc_id": 9000}, {"doc_id": 123456, "quality": 1}],
    }
    out_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a function that reads a corpus table by name as a list of dicts."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
