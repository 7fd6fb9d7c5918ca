"""Benchmark decontamination: find test items inside documents, allowing for edits.

Texts are compared as lower-cased words with single spaces. A test item of m characters may
differ by k = m // ``chars_per_edit`` edits. By the pigeonhole principle, an item cut into
k + 1 pieces leaves at least one piece whole in any passage within k edits, so an
Aho-Corasick scan for all pieces misses none; Myers' bit-parallel algorithm then measures the
edit distance around each hit. Test items are scanned for in blocks of bounded size, each
against every whole document.

Items without a word match nothing, and so do null and empty texts. A passage that several
items share is reported for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import ALPHANUMERIC, GAP, Block, blocks, byte_class, lower_ascii
from feedforge.llm.common import read_documents
from feedforge.session import ensure_checkpoint_dir, new_run_dir

ship_by_value(__name__)

FOUND = "item_id {key}, start long, end long, distance long"


def normalized(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them and a gap between texts, and each byte's origin."""
    data = lower_ascii(block.data)
    data[~byte_class(ALPHANUMERIC)[data]] = 32
    data[block.starts - 1] = GAP
    data[-1] = GAP
    space = data <= 32
    kept = np.ones(len(data), bool)
    kept[1:] = ~((data[1:] == 32) & space[:-1])
    kept[:-1] &= ~((data[:-1] == 32) & (data[1:] == GAP))
    origin = np.flatnonzero(kept)
    return data[origin], origin


def nearest_end(pattern: str, text: str) -> tuple[int, int]:
    """(least edit distance of the pattern to any stretch of the text, where the first such ends)."""
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, high = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    for j, c in enumerate(text):
        equal = masks.get(c, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & high) - bool(down & high)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, j + 1
    return best, end


class ItemIndex:
    """The pieces of some test items in one automaton."""

    def __init__(self, items: list[tuple[object, str]], chars_per_edit: int):
        import ahocorasick
        import pyarrow as pa

        self.items: list[tuple[object, str, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            for block in blocks(pa.array([text], pa.string())):
                plain = normalized(block)[0].tobytes().decode("latin-1").strip()
                budget = len(plain) // chars_per_edit
                cuts = np.linspace(0, len(plain), budget + 2).astype(int).tolist()
                for a, b in zip(cuts, cuts[1:], strict=False):
                    if a < b:
                        pieces.setdefault(plain[a:b], []).append((len(self.items), b))
                self.items.append((key, plain, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def passages(self, block: Block) -> Iterator[tuple[int, object, int, int, int]]:
        """(text, item, first byte, end byte, distance) of every passage within an item's budget."""
        if not len(self.automaton):
            return
        data, origin = normalized(block)
        text = data.tobytes().decode("latin-1")
        bounds = np.flatnonzero(data == GAP)
        tried: dict[int, tuple[int, int]] = {}  # item: last diagonal tried, end of its last passage
        for last, places in self.automaton.iter(text):
            for item, offset in places:
                diagonal = last + 1 - offset
                before, covered = tried.get(item, (None, 0))
                if diagonal == before or last < covered:
                    continue
                key, plain, budget = self.items[item]
                number = int(np.searchsorted(bounds, last)) - 1
                low = max(diagonal - budget, int(bounds[number]) + 1)
                high = min(diagonal + len(plain) + 2 * budget, int(bounds[number + 1]))
                distance, end = nearest_end(plain, text[low:high])
                if distance <= budget:
                    length = nearest_end(plain[::-1], text[low : low + end][::-1])[1]
                    covered = low + end
                    yield number, key, int(origin[covered - length]), int(origin[covered - 1]) + 1, distance
                tried[item] = (diagonal, covered)


def find_passages(docs: DataFrame, items: DataFrame, chars_per_edit: int = 15, items_per_block: int = 5000) -> DataFrame:
    """(doc_id, item_id, start, end, distance) for every passage of ``docs`` near an item (item_id, text).

    ``start`` and ``end`` are code points of the whole text. Each block of items is one scan
    of the documents, whose hits are stored before the next begins.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = items.schema["item_id"].dataType.simpleString()
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_kind}, {FOUND.format(key=kind)}"
    total = -(-items.count() // items_per_block)
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(total):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(total)) == number)
        rows = [(r["item_id"], r["text"]) for r in own.select("item_id", "text").collect()]

        def run(batches, rows=rows):
            import pyarrow as pa

            index = ItemIndex(rows, chars_per_edit)
            types = None
            for batch in batches:
                hits = []
                for block in blocks(batch.column(1)):
                    for text, key, a, b, distance in index.passages(block):
                        points = lambda x, y, d=block.data: int(np.count_nonzero(d[x:y] & 0xC0 != 0x80))
                        start = points(block.starts[text], a)
                        hits.append((block.first + text, key, start, start + points(a, b), distance))
                at, keys, *rest = zip(*hits, strict=True) if hits else ((),) * 5
                types = types or to_arrow(kind)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, types), *(pa.array(x, pa.int64()) for x in rest)],
                    ["doc_id", "item_id", "start", "end", "distance"],
                )

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(run, schema).checkpoint())
    return found


def to_arrow(kind: str):
    """The Arrow type of a key column."""
    import pyarrow as pa

    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def remove_contaminated(docs: DataFrame, items: DataFrame, chars_per_edit: int = 15) -> DataFrame:
    """The documents without a passage of any item, with all their columns.

    Each text is judged by itself, so rows that share a doc_id, or have none, do not decide for each other.
    The hashes of texts with a passage are stored as a table, whose size tells Spark whether they can be
    broadcast; while they can, the documents are not shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    folder = new_run_dir(spark, "passages")
    find_passages(texts, items, chars_per_edit).select(F.col("doc_id").alias("text_hash")).distinct().write.parquet(folder + "/texts")
    found = spark.read.parquet(folder + "/texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the corpus."""
    return find_passages(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
