"""Written forms of the report: staged tables, the published history, exports.

Tables live under the session's ``spark.checkpoint.dir``.  Monthly tables are
partitioned by ``report_reference_date`` and written with dynamic partition
overwrite, so a rerun or a restart replaces only its own month.  Stage tables
are named by month.  Exports go to a new folder each time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.config import Calendar
from leasebook.operators import status
from leasebook.operators.grace import grace_capture
from leasebook.plans.report import AGEING_COLUMNS, ageing_report, incentive_base, merge_grace
from leasebook.plans.summaries import ageing_dashboard
from leasebook.sources import Sources

K = "contract_number"
c = F.col
PARTITION = "report_reference_date"


def write_stages(src: Sources, cal: Calendar, grace: DataFrame, variant: str, folder: str) -> DataFrame:
    """The report as four written tables named by month, each read back by the
    next: base, grace-merged, repayment log and final ageing.  Every row carries
    the account status of its contract's state at M.  A rerun replaces the
    month's tables, also when it gives no rows."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}_{cal.month_end:%Y_%m}"
        df.write.mode("overwrite").parquet(path)
        return src.spark.read.schema(df.schema).parquet(path)

    base = stage(incentive_base(src.snapshots, src.contracts, src.payments, src.forgiven, cal, keep_status=True), "base")
    with_grace = stage(merge_grace(base, grace, variant), "with_grace")
    log = stage(status.with_final_columns(with_grace, cal), "repayment_log")
    return stage(log.withColumn("own_status", status.ownership()).select(*AGEING_COLUMNS), "ageing")


def ageing_report_staged(src: Sources, cal: Calendar, folder: str) -> DataFrame:
    """The report through written stages, with the staged rule for periods paid
    after grace."""
    return write_stages(src, cal, src.grace_of(cal.month_end), "staged", folder)


_AGEING_SCHEMA: list[T.StructType] = []


def ageing_schema(spark: SparkSession) -> T.StructType:
    """Schema of the 48 report columns, taken once per process from the plan
    over empty inputs, without running it."""
    if not _AGEING_SCHEMA:
        _AGEING_SCHEMA.append(ageing_report(*_empty_inputs(spark), Calendar()).schema)
    return _AGEING_SCHEMA[0]


def _empty_inputs(spark: SparkSession):
    from leasebook.schemas import INPUTS
    e = {n: spark.createDataFrame([], s) for n, s in INPUTS.items()}
    return e["snapshots"], e["contracts"], e["payments"], e["forgiven"], e["grace"]


def publish_month(df: DataFrame, table_path: str, column: str, day: _dt.date) -> None:
    """Write one month into its partition of a table.  It replaces that month
    only, and a month without rows leaves an empty partition."""
    df.drop(column).write.mode("overwrite").parquet(f"{table_path}/{column}={day}")


def read_month(spark: SparkSession, table_path: str, schema: T.StructType, grace_end: _dt.date) -> DataFrame:
    """One month of a published table, columns in report order."""
    return (spark.read.schema(schema).parquet(table_path)
            .where(c(PARTITION) == F.lit(grace_end)).select(*schema.fieldNames()))


def ageing_publish(src: Sources, cal: Calendar, table_path: str) -> DataFrame:
    """Publish the month's report and return the published month."""
    schema = ageing_schema(src.spark)
    report = ageing_report(src.snapshots, src.contracts, src.payments, src.forgiven, src.grace_of(cal.month_end), cal)
    publish_month(report, table_path, PARTITION, cal.grace_end)
    return read_month(src.spark, table_path, schema, cal.grace_end)


#: Quotes are doubled, as spreadsheets expect, and no white space is cut off.
_CSV = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\0empty\0"
ROWS_PER_EXPORT_FILE = 1_000_000


def write_export(df: DataFrame, export_dir: str) -> None:
    """Write comma-separated text with a header.  Text with a line break, a
    quote or white space around it comes back as it was, and NULL differs from
    empty text.  Files stay small enough that each is read by one task."""
    df.write.mode("errorifexists").options(**_CSV).option("maxRecordsPerFile", ROWS_PER_EXPORT_FILE).csv(export_dir)


def read_export(spark: SparkSession, schema: T.StructType, export_dir: str) -> DataFrame:
    """An export as it was written.  The reader takes empty text for NULL, so
    quoted empty text comes in under a name of its own."""
    rows = spark.read.schema(schema).options(**_CSV).option("multiLine", True).option("emptyValue", _EMPTY).csv(export_dir)
    texts = [field.name for field in schema if isinstance(field.dataType, T.StringType)]
    return rows.withColumns({name: F.when(c(name) == _EMPTY, "").otherwise(c(name)) for name in texts})


def ageing_export(src: Sources, cal: Calendar, export_dir: str) -> DataFrame:
    """Export the month's report for spreadsheets, written by the executors, and
    return the exported rows read back with the report's schema."""
    schema = ageing_schema(src.spark)
    write_export(ageing_report(src.snapshots, src.contracts, src.payments, src.forgiven, src.grace_of(cal.month_end), cal),
                 export_dir)
    return read_export(src.spark, schema, export_dir)


def reportable_months(snapshots: DataFrame) -> list[_dt.date]:
    """Month ends that have snapshots for themselves and for the month before.
    Only the distinct report dates reach the driver: one value per month."""
    ends = snapshots.select("report_date").distinct().where(c("report_date") == F.last_day("report_date"))
    have = {r[0] for r in ends.collect()}
    return sorted(d for d in have if (d.replace(day=1) - _dt.timedelta(days=1)) in have)


def ageing_backfill(src: Sources, table_path: str, facts: DataFrame, months: list[_dt.date] | None = None) -> DataFrame:
    """Run the report for every reportable month into one history table.

    Each month uses its own defaulters check from the table of all months; a
    month without one is reported as if no contract had a grace row.  ``facts``
    is the stored table of monthly payment facts, so no month reads the payment
    history.  Each month is its own job writing its own partition, so a
    restarted backfill can rerun any month without touching the others.  A run
    over all months also empties those that are no longer reportable.
    """
    spark = src.spark
    schema = ageing_schema(spark)
    nothing = spark.createDataFrame([], schema)
    nothing.write.mode("append").partitionBy(PARTITION).parquet(table_path)
    history = spark.read.schema(schema).parquet(table_path)
    calendars = [Calendar(m) for m in (reportable_months(src.snapshots) if months is None else months)]
    if months is None:
        kept = [cal.grace_end for cal in calendars]
        for (day,) in history.select(PARTITION).distinct().collect():  # one value per month
            if day not in kept:
                publish_month(nothing, table_path, PARTITION, day)
    for cal in calendars:
        report = ageing_report(src.snapshots, src.contracts, src.payments, src.forgiven, src.grace_history(cal.month_end), cal,
                               month_facts=facts)
        publish_month(report, table_path, PARTITION, cal.grace_end)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def write_dashboard(history: DataFrame, table_path: str) -> DataFrame:
    """Write the dashboard of all months in ``history`` in place of the one before."""
    dashboard = ageing_dashboard(history)
    dashboard.write.mode("overwrite").partitionBy(PARTITION).parquet(table_path)
    return history.sparkSession.read.schema(dashboard.schema).parquet(table_path).select(*dashboard.columns)


def write_grace_table(src: Sources, cal: Calendar, table_path: str) -> DataFrame:
    """Build the month's grace table, write it into a table partitioned by the
    window's last day, and return that month's rows."""
    g = grace_capture(src.payments, src.snapshots, cal)
    publish_month(g, table_path, "grace_end", cal.grace_end)
    schema = T.StructType([*g.schema.fields, T.StructField("grace_end", T.DateType())])
    return (src.spark.read.schema(schema).parquet(table_path).where(c("grace_end") == F.lit(cal.grace_end))
            .select(K, "paidperiod", "payment_date"))
