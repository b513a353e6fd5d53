"""Ad-hoc and saved Spark SQL queries. See `punctual.sql` for the available views and functions."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from punctual.functions.clock import DEFAULT_ZONE
from punctual.sources.dataset import Data, open_dataset

SAVED_QUERIES_DIR = Path(__file__).parent / "saved"
