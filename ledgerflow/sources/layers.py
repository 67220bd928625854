"""Source tables for the marts, read from a warehouse or a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.periods import Period
from ledgerflow.schemas import Table
from ledgerflow.sources.locations import Location


class TableSource(Protocol):
    """Interface for reading tables."""

    def read(self, definition: Table, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to a period if it is partitioned by day."""


@dataclass(frozen=True)
class SourceFolder:
    """A read-only folder that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def has(self, definition: Table) -> bool:
        """Return whether the table exists in this folder."""
        return Location.of(self.spark, self._path_of(definition)).exists()

    def read(self, definition: Table, period: Period | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtering a daily table to a period."""
        df = self.spark.read.schema(definition.ddl).parquet(self._path_of(definition))
        return df.filter(period.holds(definition.partition_by)) if period else df

    def _path_of(self, definition: Table) -> str:
        return f"{self.path}/{definition.name}.parquet"


@dataclass(frozen=True)
class DetailLayer:
    """The six source tables for the daily marts and the trial balance."""

    balances: DataFrame
    postings: DataFrame
    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    ledger: DataFrame

    @classmethod
    def read(cls, source: TableSource, period: Period | None = None) -> DetailLayer:
        """Read the current detail tables from a source.

        If ``period`` is given, fact tables are pruned to that period and the preceding day, so a
        nightly job does not list years of files.
        """
        fact_period = Period(period.eve, period.last) if period else None
        return cls(
            balances=source.read(schemas.BALANCES, fact_period),
            postings=source.read(schemas.POSTINGS, fact_period),
            accounts=source.read(schemas.ACCOUNTS),
            currencies=source.read(schemas.CURRENCIES),
            rates=source.read(schemas.RATES),
            ledger=source.read(schemas.LEDGER),
        )


@dataclass(frozen=True)
class LoanSources:
    """The three versioned source tables for the loan-holiday mart."""

    deals: DataFrame
    holidays: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> LoanSources:
        """Read the current loan tables from a source."""
        return cls(
            deals=source.read(schemas.DEALS),
            holidays=source.read(schemas.HOLIDAYS),
            products=source.read(schemas.PRODUCTS),
        )
