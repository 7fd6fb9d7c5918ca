"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, root) over what the stage before it kept; ``root`` is
the folder of the input tables. All but the last return the columns of the documents table, and
any other column that it has, whatever its name.

Documents without text or without letters have no language and go in the first stage. Equal rows
are treated alike until the near-duplicate stage keeps one of them. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.common import read_documents
from feedforge.llm.decontamination import remove_contaminated
from feedforge.llm.language import fit_languages, identify_languages
from feedforge.llm.line_templates import cut_recurring_lines
from feedforge.llm.packing import pack
from feedforge.llm.simhash_dedup import keep_one_of_each
from feedforge.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    found = identify_languages(docs.select("doc_id", F.struct("*").alias("row"), "text"), fit_languages(docs))
    return found.filter(~F.col("rejected")).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that recur across documents."""
    row = F.col("row")
    text_length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
    return cut_recurring_lines(docs).select(row.withField("n_chars", text_length).alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs, folder = read_documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
