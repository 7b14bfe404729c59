"""Build the graph of customers linked by a shared email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
)

from bankflow.functions.keys import email_key, phone_key
from bankflow.operators.graph import connected_components
from bankflow.operators.skew import lookup_join
from bankflow.sources.scratch import materialize


def find_shared_contacts(contacts_df: DataFrame) -> DataFrame:
    """Return rows whose ``contact`` is used by multiple customer ids, with the distinct id count as ``sharers``."""
    shared_df = (
        contacts_df.groupBy("contact")
        .agg(count_distinct("customer_id").alias("sharers"))
        .filter("sharers > 1")
    )
    return lookup_join(
        contacts_df, materialize(shared_df, "shared-contacts"), "contact"
    )


def shared_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` and ``contact`` shared with another id.

    ``sharers`` is the number of ids with that contact and ``first_sharer`` is the minimum id. Linking every id to the
    minimum connects them without generating all pairs, even for a hot key such as a switchboard number.
    """
    email = concat(lit("email:"), email_key(col("email")))
    phone = concat(lit("phone:"), phone_key(col("phone_number")))
    contacts_df = customers.select(
        "customer_id", explode(array(email, phone)).alias("contact")
    ).dropna()
    shared_df = materialize(
        find_shared_contacts(contacts_df).distinct(), "sharing-customers"
    )
    return lookup_join(
        shared_df,
        shared_df.groupBy("contact").agg(F.min("customer_id").alias("first_sharer")),
        "contact",
    )


def group_by_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return each id with the minimum id and size of its connected component in the shared-contact graph."""
    edges = shared_contacts(customers).selectExpr(
        "customer_id AS a", "first_sharer AS b"
    )
    return assign_customer_groups(customers, edges)


def find_group_members(edges: DataFrame) -> DataFrame:
    """Return the ``group_id`` and ``group_size`` of each ``customer_id`` linked to at least one other id."""
    members_df = connected_components(edges).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    sizes_df = members_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    return lookup_join(members_df, sizes_df, "group_id").unionByName(
        sizes_df.withColumn("customer_id", col("group_id"))
    )


def assign_customer_groups(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each distinct id a ``group_id`` and ``group_size`` from the edges. Unlinked ids form singleton groups."""
    return (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(find_group_members(edges), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
