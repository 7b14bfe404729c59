"""Per-entity access policies and the functions that apply them to DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, lower, when

from bankflow.entities import (
    ACCOUNTS,
    CREDITS,
    CUSTOMERS,
    TRANSACTIONS,
    WATCHLISTS,
    Entity,
)
from bankflow.operators.skew import lookup_join


@dataclass(frozen=True)
class AccessPolicy:
    """A policy that masks ``masked_columns`` with ``replacement`` for ``masked_roles``; other roles see raw values.

    With ``mapped_customers_only``, a role sees only the rows of the customers that the role mapping grants to it.
    Role names are case-insensitive.
    """

    masked_columns: tuple[str, ...] = ()
    masked_roles: tuple[str, ...] = ()
    replacement: str | None = None
    mapped_customers_only: bool = False

    def masks(self, role: str) -> bool:
        return role.lower() in map(str.lower, self.masked_roles)


Policies = Mapping[Entity, AccessPolicy]

# The bank's policy for each entity.
POLICIES: Policies = {
    TRANSACTIONS: AccessPolicy(("amount",), ("customer_service", "marketing")),
    CUSTOMERS: AccessPolicy(
        ("first_name", "last_name", "email", "phone_number"),
        ("sales_team",),
        "MASKED",
        mapped_customers_only=True,
    ),
    ACCOUNTS: AccessPolicy(("current_balance",), ("customer_service", "marketing")),
    CREDITS: AccessPolicy(("credit_score", "total_credit_limit"), ("risk_management",)),
    WATCHLISTS: AccessPolicy(),
}


def _explode_roles(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    if isinstance(roles, str) or not roles or not all(roles):
        raise ValueError("give a list of at least one role, none of them empty")
    return df.select(explode(lit(list(dict.fromkeys(roles)))).alias("role_name"), "*")


def get_customer_grants(mapping_df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return one row per customer granted to any of ``roles``, listing the matching roles in the caller's casing."""
    return (
        _explode_roles(
            mapping_df.select(lower("role_name").alias("granted_to"), "customer_id"),
            roles,
        )
        .filter(col("granted_to") == lower("role_name"))
        .groupBy("customer_id")
        .agg(collect_set("role_name").alias("roles"))
    )


def apply_row_filter(df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Return each row once per role granted its customer, with ``role_name`` first. Uses one join for all roles."""
    return lookup_join(df, grants_df, "customer_id").select(
        explode("roles").alias("role_name"), *df.columns
    )


def apply_masks(df: DataFrame, policy: AccessPolicy, roles: Sequence[str]) -> DataFrame:
    """Mask each row for its ``role_name``, which must be in ``roles``. Nulls are masked too; types are preserved."""
    is_masked = col("role_name").isin([role for role in roles if policy.masks(role)])
    return df.withColumns(
        {
            name: when(is_masked, policy.replacement).otherwise(col(name))
            for name in policy.masked_columns
        }
    )


def mask_for_roles(
    df: DataFrame, policy: AccessPolicy, roles: Sequence[str]
) -> DataFrame:
    """Return every row once per role, with column masks but no row filter, in a single scan."""
    return apply_masks(_explode_roles(df, roles), policy, roles)


def apply_policy(
    df: DataFrame, policy: AccessPolicy, mapping_df: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Apply the full policy for each role: the row filter, then the column masks.

    Downstream filters apply after both, so they cannot be used to infer a hidden value.
    """
    if not policy.mapped_customers_only:
        return mask_for_roles(df, policy, roles)
    return apply_masks(
        apply_row_filter(df, get_customer_grants(mapping_df, roles)), policy, roles
    )
