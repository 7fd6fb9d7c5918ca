"""Each stage of the corpus pipeline, and all of them in a row, on small made-up documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD, SCHEMA, prose, table

# Names that the stages might use themselves, and one that Spark reads as a path unless it is quoted.
EXTRA = ["row", "key", "lines", "cut_lines", "text_hash", "fp", "component_id", "_doc", "a.b"]
NOTICE = "This invented notice stands at the end of every page of the press"
ITEM = prose(900, 40)


def with_extra(docs):
    """``docs`` with further columns that all hold the document's id."""
    return docs.select("*", *[F.col("doc_id").alias(name) for name in EXTRA])


def kept(docs, result):
    """Ids of the rows that a stage keeps, once their other columns are found unharmed."""
    assert result.columns == docs.columns and result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(r[name] == r["doc_id"] for r in rows for name in EXTRA)
    return Counter(r["doc_id"] for r in rows)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder of input tables: plain texts, an exact and a near copy, a leaked test item, a notice, odd texts."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = [(i, f"{prose(i, 90, lang)}\n{NOTICE}", lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    planted = [(100, plain[3][1], "de"), (101, f"{prose(7, 20)} {ITEM} {prose(8, 20)}", "en"), (102, None, None), (103, " \n", "en")]
    rows = [(i, text, lang, "s", text and len(text)) for i, text, lang in [*plain, *planted, plain[5]]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_documents_without_a_language_go(spark, root):
    docs = with_extra(spark.read.parquet(f"{root}/documents.parquet"))
    assert kept(docs, corpus_pipeline.known_languages(spark, docs, root)) == Counter([*range(40), 5, 100, 101])


def test_the_notice_goes_and_all_rows_stay(spark, root):
    docs = with_extra(spark.read.parquet(f"{root}/documents.parquet"))
    result = corpus_pipeline.without_boilerplate(spark, docs, root)
    assert kept(docs, result) == Counter([*range(40), 5, 100, 101, 102, 103])
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in result.collect():
        assert r["n_chars"] == (r["text"] and len(r["text"]))
        own = before[r["doc_id"]]
        assert r["text"] == (own if r["doc_id"] == 0 or own is None else own.removesuffix(f"\n{NOTICE}"))


def test_one_document_of_each_group_of_copies_stays(spark, root):
    docs = with_extra(spark.read.parquet(f"{root}/documents.parquet"))
    # Texts without words are copies of each other.
    assert kept(docs, corpus_pipeline.without_near_duplicates(spark, docs, root)) == Counter([*range(40), 101, 102])


def test_documents_with_a_test_item_go(spark, root):
    docs = with_extra(spark.read.parquet(f"{root}/documents.parquet"))
    assert kept(docs, corpus_pipeline.without_benchmarks(spark, docs, root)) == Counter([*range(40), 5, 100, 102, 103])


def test_every_document_is_packed(spark, root):
    docs = with_extra(table(spark, [prose(1), *ODD]))
    pieces = corpus_pipeline.packed(spark, docs, root).collect()
    packed = Counter()
    for r in pieces:
        packed[r["doc_id"]] += r["length"]
    assert packed == {r["doc_id"]: r["doc_tokens"] for r in pieces} and set(packed) == set(range(len(ODD) + 1))


def test_whole_run(spark, root):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == set(range(40))


def test_empty_table(spark, root, scratch_dir):
    table(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
