"""Helpers shared by the corpus operators: stored tables, words and row numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.sources.storage import fresh_dir

#: ASCII letters lower-cased, every other ASCII character that is not a digit turned into a space.
_WORD_TABLE = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or 48 <= i <= 57 or i > 127 else 32
                    for i in range(256))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the cluster's shared location and
    read it back.  Cuts the lineage, and a lost executor costs no recompute."""
    path = fresh_dir(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_TABLE).split()


def spread(key: Column, parts: int) -> Column:
    """A number below ``parts`` that depends on ``key`` only."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def numbered(rows: DataFrame, group: str, section: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0, by ``section`` and then ``order``.

    A group never meets in one task: rows are numbered inside their section
    and moved up by the sizes of the sections before it, which come from a
    table with one row per group and section.  Both columns must not be null.
    """
    before = Window.partitionBy(group).orderBy(section).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, section).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(group, section).orderBy(*order)) - 1
    return (rows.withColumn("_within", within).join(offsets, [group, section])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def spans(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]``, ``first[i] + 1``, ..., ``many[i]`` of them, for every i in a row."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
