"""Quality rules whose limits adapt to each language and source.

Every document is measured: how much of it are symbols, capitals, words that only repeat the
word before them, and repeated lines. Quantile sketches of each measure are kept per language and source; they merge
into sketches per language and of the whole corpus, which serve groups of fewer than ``min_docs``
documents. A limit lies above the middle half of its group by ``SPREADS`` times that half's
width plus the measure's ``ROOM``. Documents are then joined with the limits of their group.

Documents that are too short or repeat themselves too much fail whatever their group is like.
A null text has no words and fails. A null language or source is a group like any other.
Repeated rows are judged alike, and columns other than the four named ones are ignored.
Sketches are exact for groups of up to about ``SKETCH_SIZE`` documents; beyond that a limit may
vary by a fraction of a percent of the ranks from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.common import read_documents
from feedforge.session import ensure_checkpoint_dir

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SPREADS = 3.0
SKETCH_SIZE = 1000
#: What a document may always have above its group's usual range, as a share.
ROOM = {"symbol_rate": 0.1, "capital_rate": 0.15, "stutter_rate": 0.15, "same_line_rate": 0.5}


def length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the counts of each text and the rates that the rules judge."""
    text = F.coalesce(F.col("text"), F.lit(""))
    row = docs.select("doc_id", "lang", "source", text.alias("text"))
    row = row.withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    row = row.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    row = row.select(
        "doc_id", "lang", "source", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        length_without(F.col("text"), f"[^{SYMBOLS}]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        length_without(F.col("text"), r"\P{Lu}+").alias("capitals"),
        F.size(F.filter("words", lambda w, i: w == F.get(F.col("words"), i - 1))).alias("stutters"),
    )
    row = with_repeated_words(row).drop("words")
    rate = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return row.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rate("n_symbols", "n_words").alias("symbol_rate"),
        rate("capitals", "word_chars").alias("capital_rate"),
        rate("stutters", "n_words").alias("stutter_rate"),
        rate("n_dup_lines", "n_lines").alias("same_line_rate"),
    )


def with_repeated_words(row: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a run of ``WINDOW`` words that stands twice or more in ``words``."""
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    run = lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW)])
    row = row.withColumn("runs", F.transform(starts, run))
    # Only texts that repeat a run at all are sorted.
    numbered = F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at")))
    row = row.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(numbered)))
    beside = lambda x, i: F.coalesce(F.get(F.col("sorted"), i)["run"] == x["run"], F.lit(False))
    again = F.filter("sorted", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    row = row.withColumn("places", F.sort_array(F.transform(again, lambda x: x["at"])))
    new = F.transform("places", lambda p, i: F.least(F.coalesce(p - F.get(F.col("places"), i - 1), F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(new, F.lit(0), lambda a, b: a + b)
    return row.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("runs", "sorted", "places")


def group_limits(rates: DataFrame, min_docs: int = 100) -> DataFrame:
    """(lang, source, limits): the largest rate that each rule accepts in each group."""
    sketches = rates.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in ROOM]
    ).checkpoint()
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in ROOM]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    whole = sketches.agg(*merged)
    wider = lambda df: F.struct("docs", *ROOM).alias(df)
    own = sketches.select("lang", "source", wider("own"))
    lang = by_lang.select(F.col("lang").alias("of_lang"), wider("by_lang"))
    held = own.join(lang, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("whole", whole.select(wider("whole")).scalar())
    enough = lambda c: F.col(c)["docs"] >= min_docs
    used = F.when(enough("own"), F.col("own")).when(enough("by_lang"), F.col("by_lang")).otherwise(F.col("whole"))
    held = held.select("lang", "source", used.alias("used"))
    quantile = lambda m, q: F.kll_sketch_get_quantile_double(F.col("used")[m], F.lit(q))
    limit = lambda m: quantile(m, 0.75) + SPREADS * (quantile(m, 0.75) - quantile(m, 0.25)) + ROOM[m]
    return held.select("lang", "source", F.struct(*[limit(m).alias(m) for m in ROOM]).alias("limits"))


def judge(docs: DataFrame, min_docs: int = 100) -> DataFrame:
    """The measures of every document, ``base_failed``, the ``broken`` rules by name, and ``kept``."""
    ensure_checkpoint_dir(docs.sparkSession)
    rates = measured(docs).checkpoint()
    limits = group_limits(rates, min_docs).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits").checkpoint()
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    broken = F.array_compact(F.array(*[F.when(F.col(m) > F.col("limits")[m], F.lit(m)) for m in ROOM]))
    judged = rates.join(limits, same_group, "left").drop("of_lang", "of_source")
    judged = judged.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive).withColumn("broken", broken)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken"
    )
