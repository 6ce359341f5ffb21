"""The corpus operators as jobs over a folder with documents, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.llm.benchmark_leaks import benchmark_leaks
from leasebook.llm.embedding_links import embedding_links
from leasebook.llm.fingerprints import near_duplicates
from leasebook.llm.languages import detect_languages, learn_languages
from leasebook.llm.licenses import license_scan
from leasebook.llm.mixing import mixture
from leasebook.llm.personal_data import personal_data
from leasebook.llm.ranked_search import ranked_search
from leasebook.llm.shards import byte_shards
from leasebook.llm.token_counts import token_counts
from leasebook.llm.token_files import token_files
from leasebook.llm.warc import page_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each from the files."""
    return token_files(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in each document."""
    return personal_data(table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document comes in a mix with weighted sources."""
    return mixture(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return detect_languages(docs, languages).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes."""
    return byte_shards(table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal embeddings of one label and the groups they form."""
    return embedding_links(table(spark, folder, "embeddings"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints at most two bits apart."""
    return near_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each document and whether they exceed a context of 2,048."""
    return token_counts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and describe each from the archives."""
    return page_archives(table(spark, folder, "pages"))
