"""Removal of boilerplate lines that recur across documents, found as log templates.

A fixed-depth parse tree sorts lines by their number of tokens and their leading tokens; a
token with a digit is a variable field from the start. In a leaf that enough lines reach, the
tokens that many lines have at the same place are a template's constant part and the others become
variable fields as well; a leaf has as many templates as it has kinds of lines. Templates
found in at least ``min_texts`` different texts are boilerplate: the document with the
smallest doc_id keeps its lines, all others lose them.

Prose repeats its common words in the same places by chance, and the more so the larger the corpus. A
template with variable words therefore has to keep ``CONSTANT_PART`` of a line, and to
account for ``LEAF_PART`` of the lines of its leaf, however many these are.

Exact copies of a text count once, so copying a document does not make its prose boilerplate.
Lines of fewer than ``min_tokens`` constant tokens have no varying fields but numbers, and must stand in
``SHORT_FACTOR`` times as many texts, as short prose recurs by chance. Lines without a constant
token always stay. A null text stays null, and
rows of equal doc_id and text are treated alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import SpanHasher, blocks, byte_class, powers, spans
from feedforge.llm.common import read_documents
from feedforge.session import ensure_checkpoint_dir

ship_by_value(__name__)

SHORT_FACTOR = 3
CONSTANT_PART = 0.75
LEAF_PART = 0.1
CODE = 4  # bytes that tell a token from the others at its place
LINES = "array<struct<line: int, leaf: bigint, whole: bigint, short: boolean, codes: binary>>"


def parsed_lines(text: Column, depth: int, min_tokens: int) -> Column:
    """The lines of each text with a constant token; ``short`` ones have fewer than ``min_tokens``.

    ``leaf`` hashes the token count and the first ``depth`` tokens, ``whole`` all tokens; ``codes`` has
    ``CODE`` bytes for each token, zero for a variable field.
    """

    def run(texts):
        import pyarrow as pa

        out, kept_at, leaves, wholes, few, codes = np.zeros(len(texts) + 1, np.int64), [], [], [], [], []
        for block in blocks(texts):
            data = block.data
            starts, ends = spans(byte_class(outside="\t\n\r ")[data])
            breaks = np.flatnonzero(data == 10)
            line = np.searchsorted(breaks, starts)  # a line's number in the block, from 1
            firsts = np.searchsorted(line, np.arange(1, len(breaks)))
            counts = np.diff(np.append(firsts, len(starts)))
            digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
            fixed = digits[ends] == digits[starts]
            hashed = np.where(fixed, SpanHasher(data)(starts, ends) | np.uint64(1), np.uint64(0))
            steady = np.concatenate([[0], np.cumsum(fixed)])
            constant = steady[firsts + counts] - steady[firsts]
            keep = np.flatnonzero(constant)
            few.append(constant[keep] < min_tokens)
            leaf = counts[keep].astype(np.uint64)
            for k in range(depth):
                at = firsts[keep] + k
                token = np.where(k < counts[keep], hashed[np.minimum(at, len(hashed) - 1)] if len(hashed) else 0, np.uint64(0))
                leaf = (leaf * np.uint64(0x9E3779B97F4A7C15)) ^ token.astype(np.uint64)
            own = block.text_of(breaks[keep] + 1)
            out[1 + block.first : 1 + block.first + len(block.starts)] = np.bincount(own, minlength=len(block.starts))
            kept_at.append(keep - np.searchsorted(breaks, block.starts[own] - 1))
            leaves.append(leaf.view(np.int64))
            place = np.arange(len(hashed)) - np.repeat(firsts, counts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers(len(hashed) + 1)[place])])
            wholes.append((sums[firsts + counts] - sums[firsts])[keep].view(np.int64))
            raw = ((hashed >> np.uint64(32)).astype("<u4") | fixed.astype("<u4")).tobytes()
            codes += [raw[CODE * a : CODE * b] for a, b in zip(firsts[keep].tolist(), (firsts + counts)[keep].tolist(), strict=True)]
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        rows = pa.StructArray.from_arrays(
            [*map(pa.array, (join(kept_at, np.int32), join(leaves, np.int64), join(wholes, np.int64), join(few, bool))), pa.array(codes, pa.binary())],
            names=["line", "leaf", "whole", "short", "codes"],
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum(out).astype(np.int32)), rows)

    return F.arrow_udf(run, LINES).asNondeterministic()(text)


def code_at(codes: Column, position: Column) -> Column:
    return F.substring(codes, (position * CODE + 1).cast("int"), F.lit(CODE))


def line_templates(variants: DataFrame, min_texts: int, min_tokens: int) -> DataFrame:
    """(leaf, whole, template, total): the templates that a line may follow, from narrow to wide.

    ``variants`` has one row (leaf, whole, codes, n) for each distinct line of a leaf. A template keeps a
    line's tokens that at least so many lines of the leaf have at their place, for every such number.
    ``total`` counts the lines of the leaf.
    """
    busy = variants.groupBy("leaf").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    busy = busy.filter((F.col("total") >= min_texts) & (F.col("kinds") > 1)).select("leaf", "total").checkpoint()
    # Stored before the tokens are counted: else the counts would keep the join's partitioning by leaf,
    # and a leaf that most lines reach would be counted by one task.
    joined = variants.join(busy, "leaf").select("leaf", "whole", "total", "n", "codes").checkpoint()
    length = F.length("codes") / CODE
    places = F.explode(F.sequence(F.lit(0), (length - 1).cast("int")))
    tokens = joined.select("leaf", "whole", "total", "n", length.alias("length"), places.alias("at"), code_at(F.col("codes"), F.col("at")).alias("code"))
    tokens = tokens.withColumn("code", F.hex("code")).filter(F.col("code") != "00" * CODE)
    common = tokens.groupBy("leaf", "at", "code").agg(F.sum("n").alias("lines"), F.first("total").alias("of"))
    common = common.filter(F.col("lines") >= F.greatest(F.lit(min_texts), F.col("of") * LEAF_PART)).drop("of").checkpoint()
    own = tokens.join(common, ["leaf", "at", "code"]).groupBy("leaf", "whole", "total", "length")
    own = own.agg(F.array_sort(F.collect_list(F.struct("at", "code", "lines"))).alias("parts"))
    least = F.explode(F.array_distinct(F.transform("parts", lambda p: p["lines"])))
    own = own.select("leaf", "whole", "total", "length", "parts", least.alias("least"))
    own = own.withColumn("kept", F.filter("parts", lambda p: p["lines"] >= F.col("least")))
    own = own.filter(F.size("kept") >= F.greatest(F.lit(min_tokens), F.col("length") * CONSTANT_PART))
    return own.select("leaf", "whole", F.xxhash64("leaf", "kept").alias("template"), "total")


def recurring_lines(docs: DataFrame, min_texts: int = 10, min_tokens: int = 4, depth: int = 3) -> DataFrame:
    """(doc_id, text_hash, lines): the numbers (from 0) of the boilerplate lines that a document loses."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = parsed_lines(F.col("text"), depth, min_tokens)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(lines).alias("l"))
    rows = rows.select("doc_id", "text_hash", "l.*").checkpoint()
    # Leaves that fewer lines reach than a template needs are dropped before anything else is counted.
    busy = rows.groupBy("leaf").count().filter(F.col("count") >= min_texts).select("leaf").checkpoint()
    rows = rows.join(busy, "leaf").checkpoint()
    # Stored, so that a leaf with many variants is not tied to one task by the count's partitioning.
    variants = rows.groupBy("leaf", "whole").agg(F.count("*").alias("n"), F.first("short").alias("short"), F.first("codes").alias("codes")).checkpoint()
    wide = line_templates(variants.filter(~F.col("short")), min_texts, min_tokens)
    exact = variants.select("leaf", "whole", F.xxhash64("leaf", "whole").alias("template"), F.lit(0).cast("long").alias("total"))
    kinds = exact.unionByName(wide).checkpoint()
    marked = rows.drop("codes").join(kinds, ["leaf", "whole"]).select("doc_id", "text_hash", "line", "short", "template", "total").checkpoint()
    texts = marked.groupBy("template", "short", "text_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("lines"), F.first("total").alias("total"))
    boilerplate = texts.groupBy("template", "short").agg(
        F.count("*").alias("texts"), F.min("first").alias("first"), F.sum("lines").alias("lines"), F.first("total").alias("total")
    )
    needed = F.when(F.col("short"), SHORT_FACTOR * min_texts).otherwise(min_texts)
    boilerplate = boilerplate.filter((F.col("texts") >= needed) & (F.col("lines") >= F.col("total") * LEAF_PART)).select("template", "short", "first").checkpoint()
    lost = marked.join(boilerplate, ["template", "short"]).filter(~F.col("doc_id").eqNullSafe(F.col("first")))
    return lost.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def cut_recurring_lines(docs: DataFrame, min_texts: int = 10, min_tokens: int = 4) -> DataFrame:
    """(row, cut_lines): each row of ``docs`` as a struct whose ``text`` has lost its boilerplate lines, and their numbers.

    All rows stay, and columns of any name.
    """
    lost = recurring_lines(docs, min_texts, min_tokens).select(F.struct("doc_id", "text_hash").alias("lost_key"), "lines")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    joined = rows.join(lost, F.col("key").eqNullSafe(F.col("lost_key")), "left")
    kept = F.filter(F.split(F.col("row")["text"], "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row")["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row"), F.coalesce("lines", F.array().cast("array<int>")).alias("cut_lines"))


def without_recurring_lines(docs: DataFrame, min_texts: int = 10, min_tokens: int = 4) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and the numbers of the cut lines in ``cut_lines``.

    A column named ``cut_lines`` is replaced.
    """
    return cut_recurring_lines(docs.drop("cut_lines"), min_texts, min_tokens).select("row.*", "cut_lines")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that recur across the corpus."""
    return without_recurring_lines(read_documents(spark, root)).select("doc_id", "text", "cut_lines")
