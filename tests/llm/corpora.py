"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally for intermediate results.
CLASHING_NAMES = (
    *(
        "doc",
        "row",
        "key",
        "content",
        "found",
        "new",
        "node",
        "label",
        "candidates",
        "count",
        "block",
        "place",
    ),
    *(
        "number",
        "first",
        "origin",
        "share",
        "calibrates",
        "is_training",
        "_key_0",
        "_range",
        "a.b",
    ),
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh sh".split(),
    "de": "sch en ung ich ein ge ver keit ach ü ä ß pf tz au".split(),
    "fr": "eau oi ment é è ou que ai eux ç elle ier tre aux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\v\f",
    "one",
    "Two WORDS",
    "a\x00b \xa0 \u2028 İ ß 😀 中文",
    "it's  we'll\r\n\r\n 1 23 ",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        is_stopword = rng.random() < 0.2
        return (
            rng.choice(["the", "of", "und", "de"])
            if is_stopword
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )

    return "".join(
        generate_word() + ("\n" if rng.random() < 0.05 else " ") for _ in range(n_words)
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose column name collisions."""
    ids = range(len(texts)) if ids is None else ids
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(3, "doc_id").select(
        "*", *(F.lit("own").alias(name) for name in CLASHING_NAMES)
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]


def assert_other_columns_are_kept(result_df: DataFrame) -> None:
    assert {row[name] for row in result_df.collect() for name in CLASHING_NAMES} == {
        "own"
    }


def write_corpus(
    output_dir: Path, documents: list[tuple], benchmark: list[tuple] = ()
) -> str:
    """Write ``(doc_id, text, lang)`` and ``(item_id, text)`` rows as Parquet and return the dataset directory."""
    schemas = {
        "documents": {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        },
        "benchmark": {"item_id": "int64", "text": "string"},
    }
    for (name, schema), rows in zip(schemas.items(), (documents, benchmark)):
        records = [dict(zip(schema, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
