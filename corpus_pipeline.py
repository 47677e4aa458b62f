"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet under ``spark.checkpoint.dir`` and
read back as the next stage's input, so losing an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.pii import PiiDetector
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.texts import to_utf8
from tallyhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Drops null and empty texts but does not deduplicate."""
    return docs.filter(assess_quality("text")["kept"])


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group (at least 80% five-word shingle overlap).

    Texts with no words are never treated as duplicates, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. No rows are dropped."""
    return (
        PiiDetector.standard(spark)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to the original text).

    Null text produces no tokens. Existing columns with the same names are overwritten.
    """
    tokenizer = Tokenizer.from_file()
    encoded_df = docs.withColumn("token_ids", tokenizer.encode("text"))
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trips": tokenizer.decode("token_ids") == to_utf8("text"),
        }
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.dataset).write.parquet(
        arguments.output
    )
