"""The daily job, run for every day in a folder of input tables, starting from an empty warehouse."""

from pyspark.sql import DataFrame, SparkSession
from cardwatch.plans.recovery import run_recovery_drill, compute_row_counts
from cardwatch.rules.report import compare_reports
from cardwatch.storage.warehouse import Warehouse
