import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from ambit.llm import queries
from ambit.llm.tables import resolve_tokenizer_path
from ambit.llm.token_counts import count_tokens, build_unigram_vocabulary
from tests.llm.support import row_multiset, make_documents


def make_unigram_tokenizer(scores, byte_fallback):
    min_score = min(scores.values())
    pieces = [
        ("<unk>", min_score),
        *scores.items(),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return tokenizer


def test_counts_match_reference_unigram_tokenizer(spark, corpus_dir, corpus):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    tokenizer = make_unigram_tokenizer(
        {model.id_to_piece(i): model.get_score(i) for i in range(259, len(model))}, True
    )
    texts = {doc["doc_id"]: doc["text"] or "" for doc in corpus("documents")}
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts.items()
    ]
    assert sorted(queries.document_token_counts(spark, corpus_dir).collect()) == sorted(
        expected
    )


@settings(max_examples=400, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    texts=st.lists(st.text("ab é漢", max_size=14), min_size=1, max_size=6),
    byte_fallback=st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, texts, byte_fallback
):
    tokenizer = make_unigram_tokenizer(scores, byte_fallback)
    counter = build_unigram_vocabulary(scores, byte_fallback)()
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_breaks_ties_by_longest_final_piece_and_handles_edge_case_rows(spark):
    vocabulary = build_unigram_vocabulary({"▁": -1, "a": -1, "b": -1, "ab": -2})
    docs = make_documents(spark, [(None, "ab"), (None, "ab"), (1, None), (1, "")])
    assert row_multiset(count_tokens(docs, vocabulary)) == {
        (None, 2, 2): 2,
        (1, 0, 0): 2,
    }
    assert not count_tokens(make_documents(spark, []), vocabulary).collect()
