"""Predefined governance queries over an extract. The default roles cover both restricted and permitted access."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import ACCOUNTS, CREDITS, CUSTOMERS, TRANSACTIONS
from bankflow.governance import reports
from bankflow.governance.policies import (
    POLICIES,
    apply_policy,
    get_customer_grants,
    mask_for_roles,
    apply_row_filter,
)
from bankflow.sources.extract import Extract
from bankflow.sources.warehouse import Warehouse

# Seed grants for a new security zone.
INITIAL_GRANTS = (
    ("sales_team", "CUST001"),
    ("sales_team", "CUST002"),
    ("marketing_team", "CUST003"),
)


def mask_credits(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("risk_management", "RISK_MANAGEMENT", "sales_team"),
) -> DataFrame:
    """Return credit reports per role, with scores and limits masked for risk management."""
    return mask_for_roles(
        Extract(spark, folder).declared(CREDITS), POLICIES[CREDITS], roles
    )


def mask_accounts(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("customer_service", "MARKETING", "marketing_team"),
) -> DataFrame:
    """Return accounts per role, with balances masked for customer service and marketing."""
    return mask_for_roles(
        Extract(spark, folder).declared(ACCOUNTS), POLICIES[ACCOUNTS], roles
    )


def mask_customers(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("sales_team", "Sales_Team", "customer_service"),
) -> DataFrame:
    """Return customers per role, without row filtering. Names and contact details are masked for the sales team."""
    return mask_for_roles(
        Extract(spark, folder).declared(CUSTOMERS), POLICIES[CUSTOMERS], roles
    )


def mask_transactions(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("Customer_Service", "risk_management"),
    masked_roles: Sequence[str] = POLICIES[TRANSACTIONS].masked_roles,
) -> DataFrame:
    """Return transactions per role, with amounts masked for ``masked_roles``."""
    policy = replace(POLICIES[TRANSACTIONS], masked_roles=tuple(masked_roles))
    return mask_for_roles(Extract(spark, folder).declared(TRANSACTIONS), policy, roles)


def visible_customers(
    spark: SparkSession, folder: str, role: str = "sales_team"
) -> DataFrame:
    """Return the customers that the role mapping grants to ``role``, unmasked."""
    extract = Extract(spark, folder)
    return apply_row_filter(
        extract.declared(CUSTOMERS), get_customer_grants(extract.role_mapping(), [role])
    ).drop("role_name")


def governed_customers(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("sales_team", "marketing_team", "marketing"),
) -> DataFrame:
    """Return customers per role, with the row filter and column masks applied."""
    extract = Extract(spark, folder)
    return apply_policy(
        extract.declared(CUSTOMERS), POLICIES[CUSTOMERS], extract.role_mapping(), roles
    )


def governed_customer_accounts(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("sales_team", "customer_service"),
) -> DataFrame:
    """Join each role's customers to their accounts, applying the policies of both tables."""
    extract = Extract(spark, folder)
    return reports.join_customer_accounts(
        extract.raw(CUSTOMERS), extract.raw(ACCOUNTS), extract.role_mapping(), roles
    )


def governed_risk_summary(
    spark: SparkSession,
    folder: str,
    roles: Sequence[str] = ("sales_team", "customer_service"),
) -> DataFrame:
    """Summarize risk for each role's customers, without leaking masked amounts through their risk levels."""
    extract = Extract(spark, folder)
    return reports.summarize_risk(
        extract.raw(TRANSACTIONS), extract.raw(CUSTOMERS), extract.role_mapping(), roles
    )


def extend_role_mapping(
    spark: SparkSession,
    folder: str,
    new_grants: Sequence[tuple[str, str]] = INITIAL_GRANTS,
) -> DataFrame:
    """Load the role mapping into a scratch security zone, append (role, customer) grants and return the result."""
    mapping_table = Warehouse.scratch(spark).role_mapping()
    mapping_table.replace(Extract(spark, folder).role_mapping())
    mapping_table.insert_values(
        [
            {"role_name": role, "customer_id": customer_id}
            for role, customer_id in new_grants
        ]
    )
    return mapping_table.read()


def role_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each role's visible customers, exclusive customers and orphaned grants."""
    extract = Extract(spark, folder)
    return reports.summarize_role_coverage(
        extract.role_mapping(), extract.raw(CUSTOMERS)
    )


def reidentification_risk(
    spark: SparkSession,
    folder: str,
    quasi_identifiers: Sequence[str] = ("city", "gender", "date_of_birth"),
    k: int = 5,
) -> DataFrame:
    """Count the customers that a masked role could re-identify, by default from city, gender and birth date."""
    return reports.summarize_k_anonymity(
        Extract(spark, folder).raw(CUSTOMERS), quasi_identifiers, k
    )
