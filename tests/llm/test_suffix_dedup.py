import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bankflow.llm.queries import repeated_passages
from bankflow.llm.suffix_dedup import remove_repeated_substrings
from bankflow.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, sample_extract_path, read_extract_rows


def brute_force_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_dup in zip(text, duplicate_mask) if not is_dup
        )


def assert_matches_brute_force(docs_df, rows, window, **options):
    result_rows = remove_repeated_substrings(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4)))
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [
        rows[index] for index in multikey_quicksort(np.array(rows).reshape(-1, 4))
    ] == sorted(rows)


@pytest.mark.parametrize("bucket_size", [30_000, 25])
def test_handles_repeats_near_length_threshold(spark, bucket_size):
    rng = Random(3)
    passage = prose(rng, 300).encode("ascii", "ignore").decode()
    base_text = prose(rng, 400)
    slices = [(rng.randrange(900), rng.randint(380, 460)) for _ in range(50)]
    texts = [
        f"{prose(rng, rng.randrange(30))}{passage[start : start + size]}{prose(rng, 9)}"
        for start, size in slices
    ]
    texts += [replace_random_words(rng, base_text, 6) for _ in range(20)]
    for size in (399, 400, 401):
        shared = "".join(rng.choices("0123456789", k=size))
        texts += [f"a{shared}b", f"c{shared}d", shared[:200], shared[200:]]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(spark, rows), rows, 400, bucket_size=bucket_size
    )


@pytest.mark.parametrize(("window", "bucket_size"), [(24, 30_000), (50, 200)])
def test_handles_overlapping_repeats(spark, large, window, bucket_size):
    rng = Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", [window / 6, 1], k=rng.randrange(400))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, window, bucket_size=bucket_size
    )


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    duplicate = prose(rng, 100)
    long_text = prose(rng, 40_000)
    shared = "".join(rng.choices("αβγδ", k=250))
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 400),
        (4, "b" * 401),
        (5, "ha " * 20_000),
        (6, duplicate),
        (6, duplicate),
    ]
    rows += [
        (None, long_text + long_text[5000:5500]),
        (None, f"ä{shared}é"),
        (7, f"Ť{shared}è"),
    ]
    assert_matches_brute_force(with_clashing_columns(documents(spark, rows)), rows, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_repeated_passages_matches_brute_force(spark):
    extract_path = sample_extract_path("sf0.001")
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_dedup(
            read_extract_rows(extract_path, "documents", "doc_id", "text"), 400
        )
    ]
    assert_rows_equal(repeated_passages(spark, extract_path), expected)
