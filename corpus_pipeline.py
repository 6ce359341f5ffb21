"""From raw documents to token files: the corpus operators in a row.

``STAGES`` lists (name, function); each function takes (spark, docs, sf_dir) and
returns what the next stage gets as ``docs``, a table as read from Parquet.  All but the last return the
columns of ``docs``.  Stages decide row by row, also where doc_id is null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.llm.benchmark_leaks import benchmark_leaks
from leasebook.llm.common import saved
from leasebook.llm.fingerprints import near_duplicates
from leasebook.llm.languages import UNKNOWN, detect_languages, learn_languages
from leasebook.llm.mixing import mixture
from leasebook.llm.queries import table, tokenizer
from leasebook.llm.token_files import token_files
from leasebook.sources.storage import fresh_dir


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name.

    Where every row has a doc_id of its own, that is the key.  Otherwise the
    rows are numbered and stored, so that a row keeps its number.
    """
    row, taken = "row", {name.lower() for name in docs.columns}
    while row in taken:
        row += "_"
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id is null or rows > 1")
    if shared.head(1):
        return saved(docs.withColumn(row, F.monotonically_increasing_id()), "documents"), row
    return docs.withColumn(row, F.col("doc_id")), row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """Texts with the row's key as doc_id, for operators that answer by doc_id."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are the doc_id of ``rejected``.  Stored
    first, a short list is broadcast and the texts stay where they are."""
    keys = saved(rejected.select(F.col("doc_id").alias(row)).distinct(), "rejected")
    return docs.join(keys, row, "left_anti").drop(row)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and those without a letter) and
    fill in ``lang`` where it is missing, as learned from the other documents."""
    languages = learn_languages(docs)
    if not languages:  # without labels no text has a known language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered names cannot clash with those of the prediction.
    names = {name: "text" if name == "text" else f"kept_{i}" for i, name in enumerate(docs.columns)}
    found = detect_languages(docs.toDF(*names.values()), languages, keep=tuple(names.values())).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")).select(
        *(F.col(kept).alias(name) for name, kept in names.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    docs, row = _keyed(docs)
    groups = near_duplicates(_by_row(docs, row), shingle=3, bits=2).select(F.col("doc_id").alias(row), "component_id")
    members = saved(groups.join(docs.select(row, "doc_id"), row), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return _without(docs, row, members.join(kept, row, "left_anti").select(F.col(row).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs, row = _keyed(docs)
    return _without(docs, row, benchmark_leaks(_by_row(docs, row), table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    docs, row = _keyed(docs)
    copies = mixture(docs, keep=(row,)).where("copies > 0")
    repeated = copies.select(row, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    # The list grows with the documents, so it is never broadcast.
    return docs.join(saved(repeated.select(row), "copies").hint("merge"), row).drop(row)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files and describe each document from them."""
    return token_files(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus", "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
