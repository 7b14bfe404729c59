"""Watchlist name matching for customers, their contacts and the merchants they pay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substr, to_date, when

from bankflow.customers.links import shared_contacts
from bankflow.functions.keys import name_key
from bankflow.operators.graph import nearest_sources
from bankflow.operators.joins import with_pushdown_barrier, semi_join
from bankflow.operators.near_names import join_within_one_edit
from bankflow.operators.skew import lookup_join
from bankflow.sources.scratch import materialize

CATEGORIES_BY_RISK_DESC = ("High", "Medium", "Low")

# Customers and contacts are nodes in the same graph. The prefix prevents a customer id from colliding with a contact.
_CUSTOMER_NODE_PREFIX = "customer:"


def _customer_names(customers: DataFrame) -> DataFrame:
    named_customers = customers.filter(
        "customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL"
    )
    normalized_name = name_key(concat("first_name", "last_name"))
    return with_pushdown_barrier(
        named_customers.select("customer_id", normalized_name.alias("name")), "name"
    )


def screen_customers(customers: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Match customers to watchlist entries by name within an edit distance of 1, with the minimum ``distance`` per pair."""
    entries = watchlists.filter("entity_id IS NOT NULL").select(
        "entity_id", name_key(col("entity_name")).alias("name")
    )
    return (
        join_within_one_edit(_customer_names(customers), entries)
        .groupBy("customer_id", "entity_id")
        .agg(F.min("distance").alias("distance"))
    )


def screen_merchants(transactions: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return transactions whose merchant was watchlisted as of that day, with the first listing date and highest risk by then.

    Each distinct merchant name is screened once, and the watchlist entries for a name are aggregated to the earliest
    date per risk category. Multiple matches therefore cause no fan-out, and transactions join only to matched names.
    """
    listed_date = col("listed_date")
    transaction_day = to_date("transaction_date")
    listing_dates = watchlists.groupBy(name_key(col("entity_name")).alias("name")).agg(
        F.min(listed_date).alias("first_listed"),
        *(
            F.min(when(col("risk_category") == category, listed_date)).alias(category)
            for category in CATEGORIES_BY_RISK_DESC
        ),
    )
    merchant_names = (
        transactions.select("merchant_name")
        .distinct()
        .withColumn("name", name_key(col("merchant_name")))
    )
    matched_merchants = lookup_join(
        with_pushdown_barrier(merchant_names, "name"), listing_dates, "name"
    ).drop("name")
    payments = transactions.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "merchant_name"
    )
    worst_category = coalesce(
        *(
            when(col(category) <= transaction_day, category)
            for category in CATEGORIES_BY_RISK_DESC
        )
    )
    return (
        lookup_join(
            payments,
            materialize(matched_merchants, "listed-merchants"),
            "merchant_name",
        )
        .filter(col("first_listed") <= transaction_day)
        .select(
            *payments.columns, "first_listed", worst_category.alias("worst_category")
        )
    )


def compute_link_distances(customers: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return customers linked to a watchlisted customer by shared contacts, with the nearest one and the distance in ``hops``.

    A contact shared by two customers is an edge of length 2 between them. A contact shared by more is a node with an
    edge of length 1 to each, which gives the same distances without an edge for every pair.
    """
    watchlist_names = watchlists.select(name_key(col("entity_name")).alias("name"))
    matched_customers = semi_join(_customer_names(customers), watchlist_names, "name")
    node, first_sharer_node = (
        concat(lit(_CUSTOMER_NODE_PREFIX), name)
        for name in ("customer_id", "first_sharer")
    )
    is_pair = col("sharers") == 2
    edges = shared_contacts(customers).select(
        node.alias("a"),
        when(is_pair, first_sharer_node).otherwise(col("contact")).alias("b"),
        when(is_pair, 2).otherwise(1).alias("length"),
    )
    id_start = lit(len(_CUSTOMER_NODE_PREFIX) + 1)
    return (
        nearest_sources(edges, matched_customers.select(node.alias("node")))
        .filter(col("node").startswith(_CUSTOMER_NODE_PREFIX))
        .select(
            substr("node", id_start).alias("customer_id"),
            (col("distance") / 2).cast("int").alias("hops"),
            substr("source", id_start).alias("nearest_listed_id"),
        )
    )
