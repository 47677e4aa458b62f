"""Predefined queries that run the corpus operators on a dataset directory. Each takes ``(spark, data_dir)``.

Results cover every document. Large outputs, such as token ids and deduplicated text, are returned as digests, so that
two runs or two copies of a corpus can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.decontamination import is_contaminated, match_benchmark
from tallyhouse.llm.language_id import UNDETERMINED, LanguageIdentifier
from tallyhouse.llm.language_model import TrigramModel, encode_corpus
from tallyhouse.llm.minhash import JaccardSimilarity
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.pii import PiiDetector
from tallyhouse.llm.quality import BASE_RULES, assess_quality
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.sharding import ShardTree, assign_shards, default_shard_path
from tallyhouse.llm.texts import to_utf8

_N_SHARDS = 24
_ROW_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE tokens and decode it back."""
    tokenizer = Tokenizer.from_file()
    encoded_df = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.length(to_utf8("text")).cast("long").alias("n_bytes"),
        (F.length(to_utf8("text")) - F.length("deduplicated.kept"))
        .cast("long")
        .alias("n_removed"),
        F.size("deduplicated.removed").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and list the rules it fails."""
    quality_df = _read_texts(spark, data_dir).select(
        "doc_id", assess_quality("text").alias("verdict")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id",
        *(f"verdict.counts.{name}" for name in count_fields),
        F.arrays_overlap(
            "verdict.broken", F.lit([rule.name for rule in BASE_RULES])
        ).alias("base_failed"),
        "verdict.kept",
        F.array_join("verdict.broken", ",").alias("broken_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 13-gram overlap with the benchmark."""
    overlap_df = match_benchmark(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        F.size("overlap.hit_words").cast("long").alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), JaccardSimilarity(shingle_words=3, percent=85)
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards by id, and also report its assignment after adding a shard."""
    tree = ShardTree.even(_N_SHARDS)
    row_bytes = F.length(to_utf8("text")).cast("long") + _ROW_OVERHEAD_BYTES
    docs = _read_texts(spark, data_dir).select(
        "doc_id", row_bytes.alias("size"), F.crc32(to_utf8("text")).alias("text_crc32")
    )
    rebalanced_shard = tree.with_shard(default_shard_path(_N_SHARDS)).place(
        F.col("doc_id")
    )["shard"]
    return assign_shards(docs, tree).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, and count those flagged ``is_certain`` by kind."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    pii_df = PiiDetector.standard(spark).find(_read_texts(spark, data_dir))
    count_cols = map(count_certain_spans, ("email", "ip", "card", "phone"))
    base_digest = F.sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *count_cols, base_digest, format_spans("spans").alias("spans")
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    corpus = encode_corpus(_read_texts(spark, data_dir), is_training=~_in_fold(2, 7))
    scores_df = TrigramModel.fit(corpus).score(corpus)
    return scores_df.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.vocabulary.counts.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, using a model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return docs.withColumn("found", identifier.identify("text")).select(
        "doc_id",
        "held_out",
        F.col("found.nearest").alias("lang_pred"),
        "found.score",
        "found.cross_entropy",
        (F.col("found.lang") == UNDETERMINED).alias("rejected"),
    )
