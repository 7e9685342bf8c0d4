"""Turn the ``documents`` table into token files for training, stage by stage.

Toxic documents go, one of each group of near duplicates stays, documents that hold
benchmark items go, the sources are mixed to their target weights, and what is left is
encoded.  Each stage's result is written as Parquet in the cluster's shared folder, so a
lost executor or a new start of a later stage does not repeat the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunestar.llm.benchmarks import drop_contaminated
from tunestar.llm.mixing import mix_sources
from tunestar.llm.near import keep_one_of_each
from tunestar.llm.queries import CATEGORIES
from tunestar.llm.store import stored
from tunestar.llm.tokenfiles import read_token_files, write_token_files
from tunestar.llm.toxicity import drop_category, fit_chain
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier chain, trained on the labelled ones, does not find toxic."""
    return drop_category(docs, fit_chain(docs, read_table(spark, sf_dir, "labels"), CATEGORIES))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles overlap; the smallest id stays."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with some words replaced."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source has its share of all words; some come twice, others go."""
    return mix_sources(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, written to files and read back from them."""
    path = fresh_dir(spark, "corpus_tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each on what the one before it wrote; return what the token files hold."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
