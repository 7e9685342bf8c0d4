"""Named corpus jobs: each reads the tables under ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.benchmarks import find_benchmark_items
from tunestar.llm.divergence import source_divergence
from tunestar.llm.exact import exact_duplicates
from tunestar.llm.mainpage import extract_main_text
from tunestar.llm.manifest import dataset_manifest
from tunestar.llm.mixing import plan_mix
from tunestar.llm.near import near_duplicates
from tunestar.llm.passages import remove_repeated_passages
from tunestar.llm.tokenfiles import read_token_files, write_token_files
from tunestar.llm.toxicity import fit_chain, score_categories
from tunestar.llm.urls import filter_urls
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CATEGORIES = ("quality", "toxic")
TOXIC_LIMIT = 0.3


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the classifier chain finds toxic, with the probability of each category."""
    docs = read_table(spark, data_dir, "documents")
    models = fit_chain(docs, read_table(spark, data_dir, "labels"), CATEGORIES)
    return score_categories(docs, models, CATEGORIES).where(F.col("p_toxic") >= TOXIC_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that are left once passages of earlier documents are gone."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return plan_mix(read_table(spark, data_dir, "documents")).drop("tag")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document whose word shingles overlap those of others."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree over all documents, and which ones it shows to be altered when every second one loses its line ends."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    held = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return dataset_manifest(read_table(spark, data_dir, "documents"), held).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        F.col("held_root").alias("folded_root"), (F.col("held_root") == F.col("root")).alias("verified"))


def divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
