"""Explicit-schema readers for the five inputs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.config import DEFAULT_MONTH_END
from leasebook.schemas import GRACE_HISTORY, INPUTS


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet at ``path`` with its fixed schema."""
    return spark.read.schema(INPUTS[name]).parquet(path)


@dataclass
class Sources:
    """The five inputs of a run.

    ``root`` is a folder holding one Parquet dataset per table, named
    ``<table>.parquet``; ``paths`` overrides the location of single tables.
    Frames are lazy, so a job only scans what it uses; each table's frame is
    built once per ``Sources`` and reused, which saves repeated file listing
    and analysis when a job reads a table several times.
    """

    spark: SparkSession
    root: str
    paths: dict = field(default_factory=dict)
    grace_month: _dt.date = DEFAULT_MONTH_END
    _frames: dict = field(default_factory=dict, init=False, repr=False)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_input(self.spark, self.path(name), name)
        return self._frames[name]

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def forgiven(self) -> DataFrame:
        return self.table("forgiven")

    @property
    def grace(self) -> DataFrame:
        return self.table("grace")

    def grace_history(self, month_end: _dt.date) -> DataFrame:
        """The defaulters check of one month from the table of all months."""
        return self.spark.read.schema(GRACE_HISTORY).parquet(self.path("grace_history")).where(F.col("month_end") == F.lit(month_end)).drop("month_end")

    def grace_of(self, month_end: _dt.date) -> DataFrame:
        """The check that a month's report uses: ``grace`` holds that of
        ``grace_month``, ``grace_history`` those of the other months."""
        return self.grace if month_end == self.grace_month else self.grace_history(month_end)
