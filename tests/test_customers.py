"""Tests for in-place cleansing, upserts and entity resolution. All customer data is synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from bankflow.customers.cleansing import cleanse_customers, cleanse_in_place
from bankflow.customers.duplicates import CustomerResolver
from bankflow.customers.queries import customer_person_ids, resolve_duplicate_customers
from bankflow.customers.updates import customer_master, upsert
from bankflow.entities import CUSTOMERS
from bankflow.operators.joins import merge_upsert
from bankflow.sources.scratch import materialize_as_temp_view
from tests.odd_extract import generate_edge_case_rows
from tests.support import assert_rows_equal, create_df, read_extract_rows

TODAY = date(2024, 9, 1)
BIRTH_DATE = date(1980, 5, 17)


def make_customer(
    customer_id,
    first_name,
    last_name,
    date_of_birth,
    address,
    load_day=1,
    **extra_fields,
):
    details = {
        "first_name": first_name,
        "last_name": last_name,
        "date_of_birth": date_of_birth,
        "address": address,
    }
    return {
        "customer_id": customer_id,
        **details,
        "loaded_at": datetime(2024, 1, load_day),
        **extra_fields,
    }


def test_cleanse_in_place_skips_write_when_table_is_clean(spark, warehouse):
    staging = warehouse.staging(CUSTOMERS)
    staging.append(
        create_df(spark, generate_edge_case_rows(CUSTOMERS, 50), staging.schema)
    )
    versions = [staging.location.name]
    for _ in range(2):
        cleanse_in_place(staging, TODAY)
        versions.append(staging.location.name)
    assert versions[0] != versions[1] == versions[2] and staging.read().count() == 50


def test_cleanse_in_place_matches_merge_from_temp_view_for_unique_ids(spark, warehouse):
    staging = warehouse.staging(CUSTOMERS)
    rows = [
        {**row, "customer_id": f"c{i}"}
        for i, row in enumerate(generate_edge_case_rows(CUSTOMERS, 50))
    ]
    staging.append(create_df(spark, rows, staging.schema))
    materialize_as_temp_view(
        cleanse_customers(staging.read(), TODAY), "cleansed_customers"
    )
    merged_df = merge_upsert(
        staging.read(), spark.table("cleansed_customers"), "customer_id"
    )
    cleanse_in_place(staging, TODAY)
    assert_rows_equal(
        merged_df.filter("action = 'updated'").drop("action"), staging.read()
    )


def test_upsert_with_duplicate_source_keys_fails_and_leaves_target_unchanged(
    spark, warehouse
):
    master = customer_master(warehouse)
    upsert(
        master,
        create_df(spark, [{"customer_id": "c1", "city": "Orlac"}], CUSTOMERS.schema),
    )
    with pytest.raises(SparkRuntimeException, match="several source rows"):
        upsert(master, create_df(spark, [{"customer_id": "c1"}] * 2, CUSTOMERS.schema))
    assert_rows_equal(master.read().select("customer_id", "city"), [("c1", "Orlac")])


def test_resolver_merges_duplicates_but_not_relatives(spark):
    duplicate_groups = [
        [
            make_customer("a1", "José", "de la Gate", BIRTH_DATE, "1 Elm Lane"),
            make_customer("a2", "JOSE L.", "Gate", BIRTH_DATE, "1, elm lane"),
        ],
        [
            make_customer("b1", None, "Orbeck", BIRTH_DATE, "2 Elm Lane"),
            make_customer("b2", "Kel", "Orbeck", BIRTH_DATE, "2 Elm Lane"),
        ],
        [
            make_customer("c1", "Nev", "Moor", date(1900, 1, 1), "3 Elm Lane"),
            make_customer("c2", "Nev", "Moor", BIRTH_DATE, "3 Elm Lane"),
        ],
        [
            make_customer(
                "d1", "Lia", "Stad", BIRTH_DATE, "4 Elm Lane", email="Lia@example.org"
            ),
            make_customer(
                "d2",
                "Lia",
                "Worth",
                BIRTH_DATE,
                "5 Oak Road",
                email="lia@example.org",
                phone_number="(555) 01",
            ),
            make_customer(
                "d3", "Lia", "Worth", BIRTH_DATE, None, phone_number="555-01"
            ),
        ],
    ]
    distinct_customers = [
        make_customer("twin 1", "Ana", "Lund", BIRTH_DATE, "6 Elm Lane"),
        make_customer("twin 2", "Bela", "Lund", BIRTH_DATE, "6 Elm Lane"),
        make_customer("either twin", None, "Lund", BIRTH_DATE, "6 Elm Lane"),
        make_customer("parent", "Jor", "Dahl", BIRTH_DATE, "7 Elm Lane"),
        make_customer("child", "Jor", "Dahl", date(2010, 1, 1), "7 Elm Lane"),
        make_customer("namesake", "Jor", "Dahl", BIRTH_DATE, "8 Oak Road"),
        make_customer("blank 1", None, None, None, ""),
        make_customer("blank 2", None, None, None, ""),
    ]
    groups = [*duplicate_groups, *([row] for row in distinct_customers)]
    rows = [row for group in groups for row in group] + [
        make_customer(None, "Ana", "Lund", BIRTH_DATE, "6 Elm Lane")
    ]
    expected = [
        (row["customer_id"], group[0]["customer_id"], len(group))
        for group in groups
        for row in group
    ]
    assert_rows_equal(
        CustomerResolver(
            create_df(spark, rows * 2, CUSTOMERS.feed_schema), TODAY
        ).ids(),
        expected,
    )


def test_same_match_rule_applies_to_phone_shared_by_20_21_or_10000_customers(spark):
    """Each phone number is shared by one person with a rare name and two IDs, and unrelated people with common names."""
    common = ["Ana", "Bo", "Cy", "Dag"]
    rare = {20: "Quill", 21: "Xanthe", 10_000: "Ysolde"}
    rows, expected = [], []
    for group_size, name in rare.items():
        names = [(name, f"{name}son")] * 2 + [
            (common[n % 4], f"{common[n // 8 % 4]}son") for n in range(group_size - 2)
        ]
        rows += [
            make_customer(
                f"{group_size}-{n}",
                *names[n],
                None,
                None,
                phone_number=f"555{group_size}",
            )
            for n in range(group_size)
        ]
        expected += [(f"{group_size}-{n}", f"{group_size}-0", 2) for n in (0, 1)]
    assert_rows_equal(
        CustomerResolver(create_df(spark, rows, CUSTOMERS.feed_schema), TODAY)
        .ids()
        .filter("id_count > 1"),
        expected,
    )


def test_placeholder_birth_date_supports_match_and_barely_penalizes_mismatch(spark):
    placeholder = date(1970, 1, 1)
    rows = [
        make_customer(
            f"x{n}", None, None, placeholder + timedelta(days=n * (n % 9 > 0)), None
        )
        for n in range(900)
    ]
    rows += [
        make_customer("a1", "Lia", "Stad", placeholder, "1 Elm Lane"),
        make_customer("a2", "Lia", "Worth", placeholder, "1 Elm Lane"),
    ]
    rows += [
        make_customer("b1", "Nev", "Moor", BIRTH_DATE, "2 Elm Lane"),
        make_customer("b2", "Nev", "Moor", placeholder, "2 Elm Lane", 2),
    ]
    merged_df = (
        CustomerResolver(create_df(spark, rows, CUSTOMERS.feed_schema), TODAY)
        .records()
        .filter("id_count > 1")
    )
    assert_rows_equal(
        merged_df.select("person_id", "date_of_birth"),
        [("a1", placeholder), ("b1", BIRTH_DATE)],
    )


def test_merged_record_uses_latest_valid_values(spark):
    rows = [
        make_customer(
            "c1",
            "Kel",
            "Moor",
            BIRTH_DATE,
            "1 Elm Lane",
            email="k@example.org",
            customer_since=date(2016, 1, 1),
        ),
        make_customer(
            "c2",
            "K.",
            "Moor",
            BIRTH_DATE,
            "9 Oak Road",
            2,
            email="K@example.org",
            customer_since=date(2020, 1, 1),
        ),
    ]
    (record,) = (
        CustomerResolver(create_df(spark, rows, CUSTOMERS.feed_schema), TODAY)
        .records()
        .collect()
    )
    assert (record.person_id, record.id_count, record.first_name) == ("c1", 2, "Kel")
    assert (record.address, record.email, record.customer_since) == (
        "9 Oak Road",
        "K@example.org",
        date(2016, 1, 1),
    )


def test_each_customer_id_in_edge_case_extract_maps_to_exactly_one_record(
    spark, odd_extract
):
    source_ids = (
        read_extract_rows(odd_extract, table, "customer_id")
        for table in ("raw_customers", "customer_updates")
    )
    ids_df = customer_person_ids(spark, odd_extract)
    assert_rows_equal(
        ids_df.select("customer_id"), set().union(*source_ids) - {(None,)}
    )
    records_df = resolve_duplicate_customers(spark, odd_extract)
    assert_rows_equal(
        records_df.select("person_id", "id_count"), ids_df.groupBy("person_id").count()
    )
