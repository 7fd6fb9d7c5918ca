"""Packing of tokenized documents into training sequences of balanced attention cost.

Attention over a piece of n tokens costs ``n + n * n / quadratic_tokens``. Documents go, in
descending length, to the sequence of the lowest cost so far that has room for them; one that
fits nowhere is cut. All sequences of a group are full: the tokens that do not fill a last
sequence are laid out in sequences whose lengths are powers of two, which need no padding.

Every task packs its own rows in groups of bounded size while it streams over them, so
nothing is shuffled and no group grows with the input. A null or empty text is the end token alone.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import ALPHANUMERIC, SpanHasher, blocks, byte_class, lower_ascii, spans
from feedforge.llm.common import kept_in_worker, read_documents

ship_by_value(__name__)

MARK = 1  # a control character that is always a token of its own
GROUP_TOKENS = 1 << 21
KNOWN_WORDS = 1 << 20


class WordTokenizer:
    """Token ids of whole blocks, with each distinct word tokenized once.

    Holds for tokenizers that lower-case, drop white space and never join a letter with the
    sign after it. Texts that contain ``MARK`` or may contain a special token are tokenized whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self._setup(f.read())

    @classmethod
    def from_text(cls, text: str) -> "WordTokenizer":
        made = cls.__new__(cls)
        made._setup(text)
        return made

    def _setup(self, text: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        (self.mark,) = self.encode(chr(MARK))
        self.forget()

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # word hashes in order
        self.ids, self.size = np.zeros(1 << 16, np.uint32), 0
        self.cuts = np.zeros(1, np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of known words, -1 for others."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.number[at], -1)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        known = np.concatenate([self.known, hashes])
        number = np.concatenate([self.number, np.arange(len(self.number), len(known))])
        order = np.argsort(known, kind="stable")
        self.known, self.number, cuts = known[order], number[order], [self.cuts]
        for at in range(0, len(words), 4096):
            own = words[at : at + 4096]
            ids = np.array(self.encode((b" %c " % MARK).join([*own, b""]).decode()), np.uint32)
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) != len(own):
                raise ValueError("the tokenizer does not keep words apart")
            plain = ids[ids != self.mark]
            while self.size + len(plain) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.size : self.size + len(plain)] = plain
            cuts.append(self.size + ends - np.arange(len(own)))
            self.size += len(plain)
        self.cuts = np.concatenate(cuts)

    def __call__(self, block) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's ids end)."""
        data = lower_ascii(block.data)
        solid = byte_class(outside="\t\n\r ")[data]
        letter = byte_class(ALPHANUMERIC[10:], high=False)[data]
        starts, ends = spans(solid)
        inner = np.flatnonzero(letter[:-1] & ~letter[1:] & solid[1:] & (data[1:] < 128)) + 1
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
        hashes, which = np.unique(SpanHasher(data)(starts, ends), return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        sample = np.empty(len(hashes), np.int64)
        sample[which] = np.arange(len(which))
        odd = np.unique(block.text_of(np.flatnonzero((data == MARK) | ((data == 60) & (np.roll(data, -1) == 124)))))
        new = np.flatnonzero(self.numbers(hashes) < 0).tolist()
        if len(odd):
            new = [i for i in new if MARK not in data[starts[sample[i]] : ends[sample[i]]]]
        raw = data.tobytes()
        self._learn(hashes[new], [raw[starts[sample[i]] : ends[sample[i]]] for i in new])
        known = np.maximum(self.numbers(hashes), 0)[which]
        cuts = np.append(self.cuts, self.cuts[-1])
        first, length = cuts[known], cuts[known + 1] - cuts[known]
        stops = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - stops[:-1], length) + np.arange(stops[-1])] if len(starts) else self.ids[:0]
        text_ends = stops[np.searchsorted(starts, np.append(block.starts[1:], len(data)))]
        if len(odd):
            parts = np.split(ids, text_ends[:-1])
            for i in odd.tolist():
                text = block.data[block.starts[i] : block.ends[i]].tobytes().decode()
                parts[i] = np.array(self.encode(text), np.uint32)
            ids, text_ends = np.concatenate(parts), np.cumsum([len(x) for x in parts])
        return ids, text_ends


def capacities(total: int, sequence_tokens: int) -> np.ndarray:
    """Lengths of the sequences that ``total`` tokens fill: full ones, then powers of two."""
    full, rest = divmod(total, sequence_tokens)
    return np.array([sequence_tokens] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], np.int64)


def balance(lengths: np.ndarray, sequence_tokens: int, quadratic_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start in it, length, sequence, offset in it) of every piece."""
    room = capacities(int(lengths.sum()), sequence_tokens)
    size, cost, out = room.copy(), np.zeros(len(room)), []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        left, start = int(lengths[doc]), 0
        while left:
            fits = room >= left
            s = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(left, int(room[s]))
            out.append((doc, start, n, s, int(size[s] - room[s])))
            cost[s] += n + n * n / quadratic_tokens
            room[s] -= n
            start, left = start + n, left - n
    return out


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_token: int = 2,
    sequence_tokens: int = 4096,
    quadratic_tokens: int = 12288,
) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of all rows of (doc_id, text).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. Sequence ids
    are unique, not dense. The tokenizer's file is read by the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_text = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        # Words learned by earlier tasks of the process are known at once.
        tokenizer = kept_in_worker(tokenizer_text, lambda: WordTokenizer.from_text(tokenizer_text))
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[object, np.ndarray]] = []
        tokens = 0

        def packed():
            nonlocal sequence, held, tokens
            if not held:
                return
            lengths = np.array([len(ids) for _, ids in held], np.int64)
            pieces = balance(lengths, sequence_tokens, quadratic_tokens)
            doc, start, length, number, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
            keys = pa.concat_arrays([k for k, _ in held])
            ids = [held[d][1][a : a + n].tobytes() for d, a, n, *_ in pieces]
            yield pa.record_batch(
                [keys.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(ids, pa.binary())]
                + [pa.array(lengths[doc]), pa.array(number + sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(number.max()) + 1
            held, tokens = [], 0

        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, ends = tokenizer(block)
                ids = np.insert(ids, ends, end_token).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                for i, own in enumerate(np.split(ids, ends[:-1])):
                    held.append((batch.column(0).slice(block.first + i, 1), own))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield from packed()
        yield from packed()

    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Layout of the whole corpus in training sequences, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read_documents(spark, root), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
