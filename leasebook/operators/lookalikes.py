"""Customers who may be recorded twice under different spellings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import REPOSSESSED
from leasebook.functions import label_is

K = "contract_number"
CLIENT = "client_number"
PLACE = "customer_district"
EDITS = 2
#: From this length on, names are compared by their thirds instead of by what is left after deletions.
LONG = 40
c = F.col


def customer_names(contracts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every customer with the districts and names on their contracts."""
    spaced = F.regexp_replace(F.concat_ws(" ", "first_name", "last_name"), r"(?U)\s+", " ")
    named = (contracts.dropna(subset=["first_name", "last_name", PLACE])
             .select(K, PLACE, F.trim(F.lower(spaced)).alias("name")).distinct())
    return named.join(snapshots.dropna(subset=[CLIENT]).select(K, CLIENT).distinct(), K).select(CLIENT, PLACE, "name").distinct()


def _less_one(text: Column, start: Column, made: Callable[[Column], Column] = lambda left: left) -> Column:
    """What is left of the text without each of its letters from number ``start`` on, passed through ``made``.  Number
    0 leaves the text whole."""
    return F.transform(F.sequence(start, F.greatest(start, F.length(text))),
                       lambda i: made(F.when(i == 0, text).otherwise(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))))


def _less_two(text: Column) -> Column:
    """Hashes of the text and of what is left of it without any one or two letters."""
    return F.array_distinct(F.flatten(F.transform(_less_one(text, F.lit(0)), lambda left, i: _less_one(left, i, F.xxhash64))))


def _third(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """A third of a text as long as ``length``, read ``shift`` letters further on, with its number and that length."""
    start, end = (F.floor(length * n / 3).cast("int") for n in (number, number + 1))
    return F.when(start + shift >= 0, F.xxhash64(length, number, text.substr(start + shift + 1, end - start)))


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (name, other) of one district that are at most two edits apart, with the number of edits; both ways round.

    Two such names leave the same text after at most two deletions each, so they meet on it.  In long names, of which
    that would leave too many texts, one third at least is unchanged and moved by two letters at most.  These keys are
    many times the names that their size is guessed from, so they are never broadcast.
    """
    size = F.length("name")
    short = names.where(size <= LONG + EDITS).select(PLACE, "name", F.explode(_less_two(c("name"))).alias("key"))
    long = names.where(size >= LONG - EDITS)
    own = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: _third(c("name"), size, i, F.lit(0)))
    moved = F.transform(F.sequence(F.lit(0), F.lit(74)), lambda i: _third(
        c("name"), size + (i % 5) - 2, F.floor(i / 25).cast("int"), (F.floor(i / 5) % 5).cast("int") - 2))
    other = c("name").alias("other")
    meet = (short.join(short.select(PLACE, other, "key").hint("merge"), [PLACE, "key"])
            .unionByName(long.select(PLACE, "name", F.explode(moved).alias("key"))
                         .join(long.select(PLACE, other, F.explode(own).alias("key")).hint("merge"), [PLACE, "key"])))
    return (meet.where("name <> other").select(PLACE, "name", "other").distinct()
            .withColumn("edits", F.levenshtein("name", "other", EDITS)).where("edits >= 0"))


def customer_lookalikes(contracts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each customer whose name is at most two edits from another's in the same district, the closest one, and
    whether that one ever lost a device to repossession.

    A customer's closest lookalike is one of the two best customers for one of their names, so only two are kept for
    each name, however many share it.
    """
    customers = customer_names(contracts, snapshots)
    first_two = lambda *order: F.row_number().over(Window.partitionBy(PLACE, "name").orderBy(*order)) <= 2
    holders = customers.withColumn("_first", first_two(CLIENT)).where("_first").select(PLACE, "name", c(CLIENT).alias("lookalike"))
    near = near_names(customers.select(PLACE, "name").distinct())
    close = (near.join(holders.withColumnRenamed("name", "other"), [PLACE, "other"]).select(PLACE, "name", "lookalike", "edits")
             .unionByName(holders.withColumn("edits", F.lit(0))))
    best = (close.groupBy(PLACE, "name", "lookalike").agg(F.min("edits").alias("edits"))
            .withColumn("_first", first_two("edits", "lookalike")).where("_first").drop("_first"))
    found = (customers.join(best, [PLACE, "name"]).where(c("lookalike") != c(CLIENT))
             .groupBy(CLIENT).agg(F.min(F.struct("edits", "lookalike")).alias("_best")).select(CLIENT, "_best.*"))
    lost = snapshots.where(label_is("status", REPOSSESSED)).select(c(CLIENT).alias("lookalike"), F.lit(True).alias("_lost")).distinct()
    return found.join(lost, "lookalike", "left").select(CLIENT, "lookalike", "edits", F.coalesce("_lost", F.lit(False)).alias("repossessed"))
