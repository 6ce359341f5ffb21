"""The stored table of monthly payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.functions import is_qualifying
from leasebook.operators.payments import contract_month_facts
from leasebook.schemas import MONEY
from leasebook.sources.loaders import append_new, read_months

PAYMENT_COLUMNS = ["transaction_id", "contract_number", "created_date", "report_date", "payment_date", "amount",
                   "payment_classification"]
FACTS = T.StructType([
    T.StructField("contract_number", T.StringType()), T.StructField("created_date", T.DateType()),
    T.StructField("report_date", T.DateType()), T.StructField("payments", T.LongType()),
    T.StructField("cash", MONEY), T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType())])


def payment_facts_load(payments: DataFrame, root: str) -> DataFrame:
    """Add a load of payments to the stored facts and return all of them.

    ``root`` keeps the counted transactions and the facts, both partitioned by
    report date.  New transactions are appended and the facts of the load's
    months are made anew from the counted ones.  So a transaction delivered
    again counts once, a late one joins its month, and a load that stopped
    halfway is finished by running it again.
    """
    spark = payments.sparkSession
    load = payments.where(is_qualifying()).select(*PAYMENT_COLUMNS)
    append_new(load, f"{root}/transactions")
    counted = read_months(spark, f"{root}/transactions", load.schema, load)
    facts = contract_month_facts(counted).withColumn("cash", F.col("cash").cast(MONEY))
    (facts.hint("rebalance", "report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(f"{root}/facts"))
    return stored_facts(spark, root)


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FACTS).parquet(f"{root}/facts").select(*FACTS.fieldNames())
