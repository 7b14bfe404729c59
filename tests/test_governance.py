"""Tests for column masking, row-level security and governed views over staging. All personal data is synthetic."""

import pytest

from bankflow.entities import CUSTOMERS, ENTITIES, ROLE_MAPPING_SCHEMA
from bankflow.governance.policies import (
    POLICIES,
    AccessPolicy,
    apply_policy,
    mask_for_roles,
)
from bankflow.governance.queries import mask_transactions
from bankflow.governance.views import publish_governed_view, read_as_role
from bankflow.sources.extract import Extract
from tests.support import assert_rows_equal, create_df

CUSTOMER_ROWS = [
    {"customer_id": "c1", "email": "ana@example.org"},
    {"customer_id": "c2", "email": None},
    {"customer_id": "c3", "email": "bo@example.org"},
    {"customer_id": None, "email": "kel@example.org"},
]
GRANTS = [
    ("sales_team", "c1"),
    ("sales_team", "c1"),
    ("SALES_TEAM", "c2"),
    ("sales_team ", "c3"),
    ("sales_team", None),
    ("marketing_team", "c3"),
    (None, "c3"),
]


def apply_customer_policies(spark, roles):
    customers_df = create_df(spark, CUSTOMER_ROWS, CUSTOMERS.schema)
    role_mapping_df = create_df(spark, GRANTS, ROLE_MAPPING_SCHEMA)
    return apply_policy(customers_df, POLICIES[CUSTOMERS], role_mapping_df, roles)


def test_each_role_sees_granted_customers_once_with_masks_applied(spark):
    result_df = apply_customer_policies(
        spark, ["Sales_Team", "marketing_team", "marketing"]
    )
    masked_rows = [("Sales_Team", "c1", "MASKED"), ("Sales_Team", "c2", "MASKED")]
    assert_rows_equal(
        result_df.select("role_name", "customer_id", "email"),
        [*masked_rows, ("marketing_team", "c3", "bo@example.org")],
    )


def test_filters_do_not_leak_masked_values(spark):
    assert (
        apply_customer_policies(spark, ["sales_team"])
        .filter("email = 'ana@example.org' OR email IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("roles", [[], [""], [None], "sales_team"])
def test_masking_requires_at_least_one_role(spark, roles):
    with pytest.raises(ValueError, match="at least one role"):
        mask_for_roles(
            create_df(spark, CUSTOMER_ROWS, CUSTOMERS.schema),
            POLICIES[CUSTOMERS],
            roles,
        )


def test_masked_roles_for_amounts_are_configurable(spark, odd_extract):
    result_df = mask_transactions(
        spark, odd_extract, roles=["audit", "marketing"], masked_roles=["AUDIT"]
    )
    assert_rows_equal(
        result_df.filter("amount IS NOT NULL").select("role_name").distinct(),
        [("marketing",)],
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_views_match_read_as_role_and_reflect_new_rows_and_grants(
    spark, warehouse, odd_extract, entity
):
    extract = Extract(spark, odd_extract)
    roles = (*POLICIES[entity].masked_roles[:1], "Marketing_Team")
    views = {role: publish_governed_view(warehouse, entity, role) for role in roles}
    assert spark.table(views["Marketing_Team"]).isEmpty()
    warehouse.staging(entity).append(extract.raw(entity))
    warehouse.role_mapping().replace(extract.role_mapping())
    for role, view in views.items():
        assert (
            spark.table(view).dtypes == extract.declared(entity).dtypes
            and not spark.table(view).isEmpty()
        )
        assert_rows_equal(spark.table(view), read_as_role(warehouse, entity, role))


def test_custom_policies_are_applied_and_unknown_columns_rejected(spark, warehouse):
    warehouse.staging(CUSTOMERS).insert_values(
        [{"customer_id": "c1", "address": "1 Elm Lane"}]
    )
    policies = {CUSTOMERS: AccessPolicy(("address",), ("audit",), "it's hidden")}
    view_df = spark.table(
        publish_governed_view(warehouse, CUSTOMERS, "audit", policies)
    )
    for result_df in (view_df, read_as_role(warehouse, CUSTOMERS, "audit", policies)):
        assert_rows_equal(
            result_df.select("customer_id", "address"), [("c1", "it's hidden")]
        )
    with pytest.raises(ValueError, match="unknown columns of customers: adress"):
        publish_governed_view(
            warehouse,
            CUSTOMERS,
            "audit",
            {CUSTOMERS: AccessPolicy(("adress",), ("audit",))},
        )
