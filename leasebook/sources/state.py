"""Clean views over the raw inputs: account state and distinct transactions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "contract_number"


def latest_state(snapshots: DataFrame, on: _dt.date | None = None, columns: list[str] | None = None) -> DataFrame:
    """A contract's state on a report date: its snapshot row with the latest
    ``loaded_at``, so restatements replace earlier loads and exact repeats
    collapse.  ``columns`` limits the result (and so the scan) to the named
    columns besides the keys.

    With ``on`` the scan is pruned to that date and the result is grouped, and
    so hash-partitioned, by contract alone, which later joins on the contract
    reuse.  Without it every report date is kept.  Ties on ``loaded_at`` are
    broken by the remaining columns so the choice is deterministic.
    """
    df = snapshots if on is None else snapshots.where(F.col("report_date") == F.lit(on))
    keys = [KEY] if on is not None else [KEY, "report_date"]
    rest = [c for c in df.columns if c not in keys and c != "loaded_at" and (columns is None or c in columns)]
    picked = F.max(F.struct(F.col("loaded_at"), *[F.col(c) for c in rest])).alias("_s")
    out = df.groupBy(*keys).agg(picked).select(*keys, "_s.*")
    wanted = [c for c in snapshots.columns if c in out.columns]
    return out.select(*wanted)


def states_on(snapshots: DataFrame, dates: dict, columns: dict | None = None) -> DataFrame:
    """Latest-loaded states of each contract on several dates in one pass.

    ``dates`` maps a name to a report date; the result has one row per
    contract seen on any of them and one struct column per name (NULL when
    the contract has no row that day), holding ``loaded_at`` and the columns
    listed for that name in ``columns`` (all columns by default).  One scan,
    pruned to those dates and columns, and one shuffle by contract replace a
    scan, a shuffle and a join per date.
    """
    columns = columns or {}
    everything = [c for c in snapshots.columns if c not in (KEY, "report_date", "loaded_at")]
    wanted = {n: [c for c in everything if c in columns.get(n, everything)] for n in dates}
    keep = sorted({c for cols in wanted.values() for c in cols}, key=snapshots.columns.index)
    df = snapshots.where(F.col("report_date").isin(*[F.lit(d) for d in dates.values()])) \
        .select(KEY, "report_date", "loaded_at", *keep)
    aggs = [F.max(F.when(F.col("report_date") == F.lit(d),
                         F.struct(F.col("loaded_at"), *[F.col(c) for c in wanted[n]]))).alias(n)
            for n, d in dates.items()]
    return df.groupBy(KEY).agg(*aggs)


def distinct_transactions(payments: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction.

    Re-delivered transactions are identical rows, so a ``distinct`` over the
    needed columns (which must include ``transaction_id``) removes the copies.
    It runs as a partial and final hash aggregate; hashing on the transaction
    spreads a contract with very many payments over all tasks.
    """
    cols = list(columns) or payments.columns
    if "transaction_id" not in cols:
        cols = ["transaction_id", *cols]
    return payments.select(*cols).distinct()
