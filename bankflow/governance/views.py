"""Apply access policies to a warehouse's staging tables, as DataFrames for jobs and as views for SQL users."""

from pyspark.sql import DataFrame

from bankflow.entities import Entity
from bankflow.functions.literals import sql_text
from bankflow.governance.policies import POLICIES, Policies, apply_policy
from bankflow.sources.warehouse import Warehouse, Zone, validate_identifier


def read_as_role(
    warehouse: Warehouse, entity: Entity, role: str, policies: Policies = POLICIES
) -> DataFrame:
    """Read an entity's staging table with its policy applied for ``role``."""
    staged_df = warehouse.scan(Zone.STAGING, entity)
    mapping_df = warehouse.role_mapping().read()
    return apply_policy(staged_df, policies[entity], mapping_df, [role]).drop(
        "role_name"
    )


def publish_governed_view(
    warehouse: Warehouse, entity: Entity, role: str, policies: Policies = POLICIES
) -> str:
    """Publish the view ``<entity>_for_<role>`` in the security zone. It reflects later promotions and grants."""
    policy = policies[entity]
    role = validate_identifier(role).lower()
    if unknown_columns := set(policy.masked_columns) - set(entity.columns):
        raise ValueError(
            f"cannot mask unknown columns of {entity.name}: {', '.join(sorted(unknown_columns))}"
        )
    masked_columns = policy.masked_columns if policy.masks(role) else ()
    select_list = ", ".join(
        (
            f"CAST({sql_text(policy.replacement)} AS {column.dataType.simpleString()}) AS {column.name}"
            if column.name in masked_columns
            else column.name
        )
        for column in entity.schema
    )
    query = f"SELECT {select_list} FROM {warehouse.staging(entity).name}"
    if policy.mapped_customers_only:
        # Grouping by both columns deduplicates grants and still lets AQE split a skewed join at runtime.
        query += f""" WHERE customer_id IN (
            SELECT customer_id FROM {warehouse.role_mapping().name}
            WHERE lower(role_name) = '{role}' GROUP BY role_name, customer_id)"""
    return warehouse.publish_view(Zone.SECURITY, _view_name(entity, role), query)


def get_governed_view_name(warehouse: Warehouse, entity: Entity, role: str) -> str:
    """Return the fully qualified name of a role's view of an entity."""
    return f"{warehouse.database(Zone.SECURITY)}.{_view_name(entity, role)}"


def _view_name(entity: Entity, role: str) -> str:
    return f"{entity.name}_for_{role.lower()}"
