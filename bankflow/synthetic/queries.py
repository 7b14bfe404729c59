"""Predefined synthetic tables that match an extract's size and countries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import CUSTOMERS, WATCHLISTS
from bankflow.operators.versions import get_latest_records
from bankflow.quality.profiles import check_landing_integrity
from bankflow.sources.extract import REPORTING_DAY, Extract
from bankflow.sources.landing import Landing
