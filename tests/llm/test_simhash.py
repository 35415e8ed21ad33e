import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ambit.kernels.graph import component_roots
from ambit.llm import queries
from ambit.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    near_duplicate_groups,
)
from ambit.sources.tables import create_small_df
from tests.llm.support import (
    row_multiset,
    make_documents,
    split_lowercase_words,
    generate_text,
)


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_component_roots(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return component_roots(
        len(values),
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance),
    )


def test_components_match_brute_force(spark, corpus_dir, corpus):
    ids, fingerprints = zip(
        *sorted(
            (doc["doc_id"], reference_simhash(doc["text"]))
            for doc in corpus("documents")
        )
    )
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[root])
        for n, root in enumerate(brute_force_component_roots(fingerprints, 4))
    ]
    assert sorted(queries.simhash_components(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(
    ("max_distance", "job_size"), [(0, 1000), (4, 100_000), (4, 150), (9, 100_000)]
)
def test_trie_join_preserves_components_with_skewed_fingerprints(
    spark, max_distance, job_size
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63}

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    for n in range(900):
        fingerprints |= {
            (base := rng.getrandbits(64)),
            flip_bits(base, max_distance + (n % 3 == 0)),
        }
    fingerprints |= {
        flip_bits(0xDEADBEEF12345678, rng.randint(2, 9), range(16, 56))
        for _ in range(900)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    links = find_fingerprint_links(
        create_small_df(spark, zip(signed), "fingerprint bigint"),
        max_distance,
        job_size,
    ).collect()
    index_by_fingerprint = {value: n for n, value in enumerate(signed)}
    a, b = (
        np.array([index_by_fingerprint[link[endpoint]] for link in links], int)
        for endpoint in "ab"
    )
    assert (
        component_roots(len(signed), a, b)
        == brute_force_component_roots(sorted(fingerprints), max_distance)
    ).all()


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text.encode().upper().decode()),
        (9, other_text),
        (9, other_text),
    ]
    docs = make_documents(
        spark,
        [
            *rows,
            (9, generate_text(3, 50)),
            (None, generate_text(4, 50)),
            (20, None),
            (21, ""),
            (22, " "),
        ],
    )
    assert row_multiset(near_duplicate_groups(docs), "component_id") == {
        (3,): 3,
        (9,): 3,
        (None,): 1,
        (20,): 3,
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "key") == {
        (3, "mine"): 1,
        (9, "mine"): 2,
        (None, "mine"): 1,
        (20, "mine"): 1,
    }


def test_handles_empty_input(spark):
    assert not drop_near_duplicates(make_documents(spark, [])).collect()
