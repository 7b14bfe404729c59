"""Predefined screening queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import CUSTOMERS, TRANSACTIONS, WATCHLISTS
from bankflow.screening import watchlist
from bankflow.sources.extract import Extract


def watchlist_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose name matches a watchlist entry within an edit distance of 1."""
    read_raw = Extract(spark, folder).raw
    return watchlist.screen_customers(read_raw(CUSTOMERS), read_raw(WATCHLISTS))


def watchlist_merchant_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions with merchants that were on the watchlist at the time."""
    read_raw = Extract(spark, folder).raw
    return watchlist.screen_merchants(read_raw(TRANSACTIONS), read_raw(WATCHLISTS))


def watchlist_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's distance to the nearest watchlisted customer through shared contact details."""
    read_raw = Extract(spark, folder).raw
    return watchlist.compute_link_distances(read_raw(CUSTOMERS), read_raw(WATCHLISTS))
