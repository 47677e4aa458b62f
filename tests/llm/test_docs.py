from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from tallyhouse.llm.warc import WarcRecord, read_archives
from tests.llm.corpora import generate_text, table
from tests.support import to_multiset, write_files


def test_corpus_doc_examples_run(spark, tmp_path):
    markdown = (Path(__file__).parents[2] / "docs/corpus.md").read_text(
        encoding="utf-8"
    )
    code = re.sub(
        r'"(?=out/|crawl")',
        f'"{tmp_path}/',
        "\n".join(re.findall(r"```python\n(.*?)```", markdown, re.DOTALL)),
    )
    response = WarcRecord.create(
        {"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\n<p>text"
    )
    write_files(tmp_path, {"crawl/a.warc": bytes(response)})
    docs_df = table(
        spark,
        [generate_text(1, 80), generate_text(1, 80), generate_text(2, 80), "short"],
    ).withColumn("lang", F.lit("en"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(2, 20))], "item_id long, text string"
    )
    exec(code, {"spark": spark, "docs": docs_df, "benchmark": benchmark_df})
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/shards").select("doc_id", "slot")
    ) == to_multiset([(0, 0)])
    assert (
        WarcRecord.parse(
            read_archives(spark, f"{tmp_path}/out/wet").first().record
        ).block
        == b"text"
    )
