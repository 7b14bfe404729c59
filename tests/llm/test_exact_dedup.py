import pytest
from pyspark.sql.functions import length, lit

from bankflow.definitions import get_sql_definition
from bankflow.llm.columns import lower_ascii
from bankflow.llm.exact_dedup import (
    DedupRule,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from bankflow.llm.queries import exact_duplicate_groups
from tests.llm.corpus import CLASHING_COLUMNS, documents, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    largest_partition_share,
    physical_plan,
    sample_extract_path,
)

LONG_TEXT = "long " * 300_000
ROWS = list(
    enumerate(
        ["ab", "ab ", "Ab", "É", "é", None, "", LONG_TEXT, LONG_TEXT, LONG_TEXT + "!"],
        1,
    )
)
EXPECTED_GROUPS = [
    (doc_id, group[0], len(group))
    for group in ([1, 3], [2], [4], [5], [6, 7], [8, 9], [10])
    for doc_id in group
]
RULES = {
    "sound": DedupRule(lower_ascii),
    "colliding": DedupRule(lower_ascii, content_hash=lambda text: length(text) % 3),
}


@pytest.mark.parametrize("hashing", RULES)
def test_groups_are_unaffected_by_hash_collisions(spark, hashing):
    docs = documents(spark, ROWS)
    assert_rows_equal(
        find_exact_duplicates(docs, RULES[hashing]),
        [(*group, group[0] == group[1]) for group in EXPECTED_GROUPS],
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, RULES[hashing]),
        [row for row in ROWS if row[0] not in (3, 7, 9)],
    )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "b")])
    )
    rule = DedupRule(keep_largest_id=True)
    expected = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (None, 2, 4, False),
        (None, None, 1, True),
    ]
    actual = find_exact_duplicates(docs.withColumn("kept", lit(0)), rule)
    assert_rows_equal(
        actual, [(row[0], *CLASHING_COLUMNS, *row[1:]) for row in expected]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, rule),
        [(2, "a", *CLASHING_COLUMNS), (None, "b", *CLASHING_COLUMNS)],
    )


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_large_duplicate_group_avoids_partition_skew(spark, large):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'same', string(id)) AS text"
    )
    assert largest_partition_share(find_exact_duplicates(docs)) < 0.3
    assert "Partial" in physical_plan(drop_exact_duplicates(docs))


def test_query_matches_sql_definition(spark):
    folder = sample_extract_path("sf0.01")
    assert_matches_sql(
        exact_duplicate_groups(spark, folder),
        get_sql_definition(exact_duplicate_groups),
        folder,
    )
