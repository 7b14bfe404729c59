from itertools import combinations, pairwise
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bankflow.llm.license_templates import TEMPLATES, LicenseTemplate
from bankflow.llm.licenses import with_licenses
from bankflow.llm.patience import align, longest_increasing_subsequence
from bankflow.llm.queries import license_notices
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, sample_extract_path, read_extract_rows


def notices(spark, texts, **options):
    rows_by_id = collect_by_id(
        with_licenses(documents(spark, enumerate(texts)), **options)
    )
    return [
        [
            (notice.license, notice.coverage, text[notice.start : notice.end])
            for notice in rows_by_id[doc_id].licenses
        ]
        for doc_id, text in enumerate(texts)
    ]


def increases(pairs):
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert (
        increases(subsequence)
        and {*subsequence} <= {*pairs}
        and not any(map(increases, combinations(pairs, len(subsequence) + 1)))
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert increases(pairs) and all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert len(align(text, text)) == len(text)


def test_aligns_words_unique_only_within_gap():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


def test_distinguishes_similar_license_templates(spark):
    rng = Random(19)
    actual = notices(
        spark,
        [
            f"{prose(rng, 30)}\n{template.text}\n{prose(rng, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [[notice[:2] for notice in doc_notices] for doc_notices in actual] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_detects_edited_and_repeated_notices_without_false_positives(spark):
    apache = "LICENCED to you under the\n * Apache Licence, Version 2.0"
    mit = "Released under the MIT License"
    texts = [
        f"😀 {apache} (see below)",
        "Published under the MIT License",
        f"{prose(Random(20), 200_000)} {mit}. {mit}. All rights reserved",
        "Released under the BSD License",
        "License MIT the under released",
        "All of our rights as guests, and a table, were reserved",
    ]
    assert notices(spark, texts) == [
        [("Apache-2.0", 1.0, apache)],
        [("MIT", 0.8, "under the MIT License")],
        [
            ("MIT", 1.0, mit),
            ("MIT", 1.0, mit),
            ("All-Rights-Reserved", 1.0, "All rights reserved"),
        ],
        [],
        [],
        [],
    ]


def test_supports_custom_templates_and_threshold(spark):
    actual = notices(
        spark,
        ["one x three four"],
        templates=[LicenseTemplate("own", "one two three four")],
        min_coverage=0.7,
    )
    assert actual == [[("own", 0.75, "one x three four")]]


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (1, "")]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("licenses", lit(0))
    assert_rows_equal(
        with_licenses(docs), [(*row, *CLASHING_COLUMNS, []) for row in rows]
    )
    assert with_licenses(documents(spark, [])).isEmpty()


def test_query_finds_only_notices_present_in_documents(spark):
    folder = sample_extract_path("sf0.01")
    markers = {
        "MIT": "mit license",
        "GPL-3.0": "gnu general",
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
    }
    markers["All-Rights-Reserved"] = "all rights reserved"
    actual = collect_by_id(license_notices(spark, folder))
    for doc_id, text in read_extract_rows(folder, "documents", "doc_id", "text"):
        expected = {name for name, marker in markers.items() if marker in text.lower()}
        assert {notice.license for notice in actual[doc_id].licenses} == expected
        assert actual[doc_id].license in (expected or {None})
