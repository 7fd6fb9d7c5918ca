"""Small invented corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "the and ing her ion ent tha nth was eth for tio".split(),
    "de": "der sch ein ich die ung che und den ver ich gen".split(),
}


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    """Made-up words; the same seed gives the same text."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts, first=0):
    """A documents table with ids from ``first``; a text may be None."""
    rows = [(first + i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "x", "é", "\U0001f600 ok", "a\n\nb", "word " * 30000]
