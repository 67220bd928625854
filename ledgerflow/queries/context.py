"""Reporting periods and input helpers shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from ledgerflow.periods import Period
from ledgerflow.plans.extracts import Delivery
from ledgerflow.schemas import Table
from ledgerflow.sources.deliveries import read_extracts
from ledgerflow.sources.layers import DetailLayer, LoanSources, SourceFolder
from ledgerflow.sources.scratch import scratch_folder
from ledgerflow.sources.warehouse import Warehouse

YEAR_END = date(2017, 12, 31)
JANUARY = Period.month_of(date(2018, 1, 1))
FEBRUARY = Period.month_of(date(2018, 2, 1))
MARCH = Period.month_of(date(2018, 3, 1))
QUARTER = Period(JANUARY.first, MARCH.last)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from a source folder."""
    return SourceFolder(spark, folder).read(table)


def read_detail(spark: SparkSession, folder: str) -> DetailLayer:
    """Read the detail layer from a source folder."""
    return DetailLayer.read(SourceFolder(spark, folder))


def read_loans(spark: SparkSession, folder: str) -> LoanSources:
    """Read the loan tables from a source folder."""
    return LoanSources.read(SourceFolder(spark, folder))


def read_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read the pending extracts from a source folder."""
    return Delivery(read_extracts(spark, folder))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the Spark application."""
    return Warehouse(spark, str(scratch_folder(spark, "warehouse")))


def create_literal_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Build a small DataFrame from literals, as ``createDataFrame`` would start Python workers."""
    schema = StructType.fromDDL(ddl)
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(literals).toDF(*schema.names).to(schema)
