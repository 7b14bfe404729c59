"""Predefined exports of an extract. Each writes its files to a new scratch landing folder and reads them back."""

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import CUSTOMERS, TRANSACTIONS
from bankflow.sources.extract import Extract
from bankflow.sources.landing import Landing
