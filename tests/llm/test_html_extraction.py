import html
import re
from itertools import batched, combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ambit.llm import queries
from ambit.llm.html_extraction import extract_main_text, host_repeats
from ambit.llm.kernels.main_text import select_article_blocks, build_draft, phrases
from ambit.llm.kernels.markup import PageParser
from ambit.llm.kernels.suffix_array import suffix_array
from ambit.sources.tables import create_small_df
from tests.llm.support import row_multiset, generate_text, with_clashing_columns


def make_pages(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def extract_blocks_by_markup(source):
    return select_article_blocks(build_draft(PageParser().parse(source)), [], 5)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_matches_brute_force(symbols):
    symbols = [*symbols, -1]
    order, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@given(st.text("a .!|·。", max_size=30))
def test_phrase_splitting_is_lossless(block):
    assert "".join(phrases(block)) == block


def test_phrases_split_at_sentence_boundaries_but_not_inside_numbers_or_urls():
    expected = ["See a.test/x?y. ", "It is 3.5! ", "好。", "Home | ", "End"]
    assert phrases("".join(expected)) == expected


@pytest.mark.parametrize("shard_tokens", [30, 100_000])
def test_host_repeats_cover_exactly_the_long_substrings_shared_across_pages(
    spark, shard_tokens
):
    rng = np.random.default_rng(0)
    alphabet = ["a.", "bb.", "cccc.", "ddddddddd."]
    min_chars = 9
    streams = [
        rng.choice(alphabet, n % 14, p=[0.4, 0.3, 0.2, 0.1]).tolist() for n in range(40)
    ]
    texts = {f" {' '.join(stream)} " for stream in streams}
    expected = {}
    for page_id, stream in enumerate(streams):
        for start, end in combinations(range(len(stream) + 1), 2):
            n = sum(f" {' '.join(stream[start:end])} " in text for text in texts)
            if n > 1 and len("".join(stream[start:end])) >= min_chars:
                expected |= {
                    (page_id, k): max(n, expected.get((page_id, k), 0))
                    for k in range(start, end)
                }

    rows = [
        (page_id, "http://a.test/", " ".join(stream))
        for page_id, stream in enumerate(streams)
    ]
    # A very long page on another host keeps these pages in one shard unless `shard_tokens` forces a split.
    keyed_df = make_pages(
        spark, [*rows, (99, "http://long.test/", "<p>word" * 20_000)]
    ).selectExpr("struct(page_id, 0L AS digest) AS key", "url", "html")
    actual = {}
    for (page_id, _), _, runs in host_repeats(
        keyed_df, min_chars, shard_tokens
    ).collect():
        for start, end, n in batched(runs, 3):
            actual |= {
                (page_id, k): max(n, actual.get((page_id, k), 0))
                for k in range(start, end)
            }
    assert actual == expected


def test_removes_boilerplate_inside_otherwise_unique_paragraphs(spark):
    boilerplate = "Subscribe to our letter for more of this. Thanks!"
    quote = "Only two of these pages quote this sentence."
    rows, expected = [], {}
    for n in range(8):
        a, b, c = (generate_text(10 * n + k, 20) for k in range(3))
        middle = f"{quote} {b}" if n < 2 else b
        footer = f"Seen {n} times | All rights are reserved by the publisher | Imprint"
        rows.append(
            (
                n,
                f"http://news.test/{n}",
                f"<p>{a} {boilerplate} {middle}<p>{c} {boilerplate}<p>{footer}",
            )
        )
        expected[n] = f"{a} {middle}\n\n{c}"
    assert (
        dict(
            extract_main_text(make_pages(spark, rows))
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_extracts_articles_from_sample_pages(spark, corpus_dir, corpus):
    expected = []
    for page in corpus("pages"):
        article = re.search(
            "<article>(.*)</article>", page["html"] or "<article></article>", re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n\n".join(filter(None, blocks)),
                len(text),
            )
        )
    assert sorted(queries.page_main_texts(spark, corpus_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("plain  text < 3 &amp;lt; &#233;&#x41;", ["plain text < 3 &lt; éA"]),
        (
            "<P title='a>b'>un<B>bro</b>ken<br>line<br> <br>a<p>b<li>c</i>",
            ["unbroken line", "a", "b", "c"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT><!-- <p>y --><style>z</style>kept<!-- open",
            ["kept"],
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header>a<footer>f</footer></article>b",
            ["T", "a"],
        ),
        ("<article><h1>T</h1>a</article><article>teaser</article>", ["T", "a"]),
        (
            "<main>a<form>f</form><div id=userComments><article>c</article></div><aside>s</aside></main>",
            ["a"],
        ),
        (
            "<article><p class='ad'>x<p class='lead shadow'>a <span class=ad>x</span> b<p hidden>h</article>",
            ["a b"],
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1>the text<div class=sidebar>s</div></div></form>",
            ["T", "the text"],
        ),
        (
            "<div><a href=/>Home</a></div><div><h1>T</h1><p>the text</div><div>who</div>",
            ["T", "the text"],
        ),
        (
            "<article><h1>T</h1>the text<article>a comment</article></article>",
            ["T", "the text"],
        ),
        (
            "<div>who</div><div class=post-body><h2>T</h2>the text</div><div>when</div>",
            ["T", "the text"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;", ["\ufffdA\ufffd"]),
        ("<nav>only a menu", []),
        ("<p>kept" * 50_000 + "<div class=comment>c" * 50_000, ["kept"] * 50_000),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a " * 20_000, ["deep"]),
    ],
    ids=range(15),
)
def test_extracts_blocks_by_markup(source, blocks):
    assert extract_blocks_by_markup(source) == blocks


@pytest.mark.parametrize("divided", [False, True])
def test_removes_host_boilerplate_without_semantic_markup(spark, limits, divided):
    menu = "<p>Home<p>World<p>Sport<p>Culture<p>Weather<p>Travel"
    notice = generate_text(100, 80)
    quote = generate_text(101, 12)
    rows, expected = [], {}
    for n in range(12):
        # Pages 0 to 2 are duplicates, and pages 3 and 4 differ only in their titles.
        title = f"Story {n if n > 2 else 0}"
        body = [generate_text({1: 0, 2: 0, 4: 3}.get(n, n) + k, 20) for k in (0, 50)]
        if n in (5, 6):
            body.insert(1, quote)
        inner_html = f"<p>{title}<p>{body[0]}<p>{notice}<p>{'<p>'.join(body[1:])}"
        source = (
            f"{menu}<article>{inner_html}</article>"
            if n % 2 and n > 6
            else f"{menu}{inner_html}<p>{generate_text(200 + n // 6, 9)}"
        )
        rows.append((n, f"http://{'NEWS' if n % 2 else 'news'}.test/{n}", source))
        expected[n] = "\n\n".join([title, *body])
    for n, url in [(20, "http://other.test/"), (21, None), (22, "nowhere")]:
        rows.append((n, url, f"<p>{notice}<p>{n}"))
        expected[n] = f"{notice}\n\n{n}"
    # A very long page on another host makes the pages above a small share of the workload, so they stay in one shard.
    rows.append((30, "http://long.test/", "<p>word" * 5000))
    expected[30] = "\n\n".join(["word"] * 5000)
    with limits(broadcastBytes=0 if divided else 10**8):
        result_df = extract_main_text(
            make_pages(spark, rows), shard_tokens=20 if divided else 100_000
        )
    assert dict(result_df.select("page_id", "text").collect()) == expected


@pytest.mark.parametrize(
    "names", ["menu post sidebar comments footer", "x1 x2 x3 x4 x5"]
)
def test_recovers_corpus_texts_from_div_based_pages(spark, corpus, names):
    rows, expected = [], {}
    for n, doc in enumerate(corpus("documents")[:200]):
        lines = [
            " ".join(line.split()) for line in doc["text"].split("\n") if line.strip()
        ]
        blocks, host = [lines[0][:60].strip(), *lines], n % 8
        sections = (
            "".join(
                f"<div><a href=/>{word}</a></div>"
                for word in generate_text(host, 6).split()
            ),
            f"<h1>{html.escape(blocks[0])}</h1>"
            + "".join(f"<div>{html.escape(line)}</div>" for line in lines),
            f"<div>{generate_text(100 + host, 40)}</div><div>{generate_text(200 + n % 50, 12)}</div>",
            "".join(
                f"<div>{generate_text(1000 + 3 * n + k, 8)}</div>" for k in range(n % 3)
            ),
            generate_text(300 + host, 30),
        )
        source = "".join(
            f"<div class={name}>{section}</div>"
            for name, section in zip(names.split(), sections)
        )
        rows.append((n, f"http://site{host}.test/{n}", f"<div>{source}</div>"))
        expected[n] = "\n\n".join(blocks)
    actual = extract_main_text(make_pages(spark, rows)).collect()
    assert np.mean([row.text == expected[row.page_id] for row in actual]) >= 0.97


def test_handles_edge_case_rows_and_empty_input(spark):
    text, url = generate_text(1, 30), "http://a.test/"
    rows = [(None, url, f"<p>{text}")] * 6 + [
        (None, url, "<p>other"),
        (1, url, None),
        (1, url, ""),
    ]
    result_df = extract_main_text(make_pages(spark, rows))
    assert row_multiset(result_df, "page_id", "text") == {
        (None, text): 6,
        (None, "other"): 1,
        (1, ""): 2,
    }
    assert not extract_main_text(make_pages(spark, [])).collect()
