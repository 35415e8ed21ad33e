"""Synthetic data and helpers for the corpus operator tests."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb

from ambit.llm import queries
from ambit.llm.tables import TABLE_COLUMNS
from ambit.sources.tables import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()

# Column names the operators use internally.
CLASHING_COLUMNS = "key row host words score copy times n_tokens epoch shard start fingerprint quality learned label".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic sentences totalling `n_words` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, n_words, 9)
    )


# Synthetic inputs, some deliberately malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "One",
    "one  TWO",
    " one two three ",
    "one two three four",
    "a a a a a a a",
    "x y z\nx y z\n \n \nx y z \n",
    "ÄÖÜ İstanbul ΣΑΣ ǅ K straße 😀😀 漢字 é",
    "no break  wide\u3000 space\u0085next \x1c \x00 nul  x",
    "#*$%&|<> it's we'll I'M don't'   'tis 12,345.6x <|endoftext|> after",
    "w" * 40 + " " + "w" * 41 + " " + "W" * 40,
    "Tiny, QUIZ! item",
    "z" * 5000,
    generate_text(1, 40_000),
]
EDGE_CASE_ITEMS = [
    None,
    "",
    "?!",
    "tiny quiz item",
    "tiny quiz item",
    "a a",
    "two",
    "漢字",
    generate_text(1, 40_000)[9000:9400],
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "http://NET/",
    "http://net",
    "http://planet/x",
    "HTTPS://WWW.Example.NET/en/a?b=/de/#c",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net.evil.org/en/",
    "http://example.com:80/de/",
    "http://example.com?x/de/",
    "http://a.org/x/example.com/de/",
    "http://exampleXcom/de/",
    "http://É.org/fr/\nz",
    "http://a\nb.net/ftp://c.org/fr/",
    "http://.net//",
    "file:///fr/",
]


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def with_clashing_columns(df):
    extra_columns = [
        f"'mine' AS {name}" for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map('a', 1) AS `odd.name`")


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples, plus clashing columns."""
    padded_rows = [
        (doc_id, text, None, (*source, None)[0], None) for doc_id, text, *source in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_clashing_columns(create_small_df(spark, padded_rows, schema))


def row_multiset(df, *columns) -> Counter:
    """Collect a DataFrame into a multiset of row tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def run_reference_sql(query, corpus_dir):
    """Run the DuckDB reference SQL stored next to a query and return its column names and row multiset."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    result = connection.sql(
        Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
    )
    return result.columns, Counter(result.fetchall())
