"""Licence notices in texts, also misspelt ones.

Texts are reduced to lower-case words. A notice that may differ in k letters
is split into k + 1 parts: at least one of them must appear unchanged. Plain
substring search for these seeds finds the few places worth a closer look,
where bounded-error matching counts the edits and gives the exact span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

# Phrases that name a licence, with their labels. They count as such where they
# appear word by word; long ones are also searched with errors, like notices.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices as their authors ask to print them, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
}
# One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 12
# Words that tell one licence from another. They must be spelt right, since a
# letter or two turn one short name into the next.
NAMING_WORDS = set("apache mit gnu lesser affero mozilla creative commons cc by nc sa nd 0 2".split())

# Every ASCII byte that is no letter or digit separates words.
_SEPARATORS = bytes(byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256))
_PHRASES = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]


@dataclass(frozen=True)
class Notice:
    text: bytes
    label: str
    whole: bool  # a notice of NOTICES, not only the name of a licence
    edits: int
    seeds: tuple[tuple[int, bytes], ...]  # where in the notice, and what
    names: tuple[bytes, ...]  # its naming words, in order
    pattern: regex.Pattern


def naming_words(words: bytes) -> tuple[bytes, ...]:
    return tuple(word for word in words.split() if word.decode("utf-8", "replace") in NAMING_WORDS)


@lru_cache(maxsize=1)
def notices() -> list[Notice]:
    """All notices, and phrases long enough for an edit, with their seeds,
    compiled once per Python worker."""
    found = []
    names = {text: label for text, label in PHRASES.items() if len(text) >= LETTERS_PER_EDIT}
    for text, label in [*NOTICES.items(), *names.items()]:
        data = text.encode()
        edits = len(data) // LETTERS_PER_EDIT
        cuts = [i * len(data) // (edits + 1) for i in range(edits + 2)]
        seeds = tuple((a, data[a:b]) for a, b in zip(cuts, cuts[1:]))
        pattern = regex.compile(b"(?<= )(?:" + regex.escape(data) + b"){e<=%d}(?= )" % edits, regex.BESTMATCH)
        found.append(Notice(data, label, text in NOTICES, edits, seeds, naming_words(data), pattern))
    return found


def normalized(text: str | None) -> bytes:
    """The lower-case words of a text, each with a space on both sides."""
    return b" " + b" ".join((text or "").encode().lower().translate(_SEPARATORS).split()) + b" "


def places(words: bytes, part: bytes) -> Iterator[int]:
    at = words.find(part)
    while at >= 0:
        yield at
        at = words.find(part, at + 1)


def find_notices(words: bytes) -> list[tuple[str, int, int, int, float]]:
    """(label, first word, last word, edits, score) of the notices in ``words``.

    The score is 1 less the edits per letter. Where notices overlap, the one
    with the best score counts, and the longer of equally good ones. The mere
    name of a licence only counts outside them.
    """
    spans = []
    for notice in notices():
        size = len(notice.text)
        starts = sorted({at - offset for offset, seed in notice.seeds for at in places(words, seed)})
        done = -1
        for start in starts:
            if start < done:
                continue
            match = notice.pattern.search(words, max(0, start - notice.edits - 1), start + size + notice.edits + 1)
            if match and naming_words(match.group()) == notice.names:
                edits = sum(match.fuzzy_counts)
                spans.append((notice.whole, 1 - edits / size, match.end() - match.start(), match.start(), match.end(), edits, notice.label))
                done = match.end()
    found: list[tuple] = []
    for _, score, _, start, end, edits, label in sorted(spans, reverse=True):
        if all(end <= a or start >= b for a, b, _ in found):
            found.append((start, end, (label, words.count(b" ", 0, start) - 1, words.count(b" ", 0, end) - 1, edits, score)))
    return [notice for _, _, notice in sorted(found)]


def scan(text: str | None) -> tuple:
    """Word count, phrase places, their first and last word, labels of phrases,
    all labels, score, and the notices found."""
    words = normalized(text)
    hits = [(at, label) for phrase, label in _PHRASES for at in places(words, phrase)]
    found = find_notices(words)
    base = sorted({label for _, label in hits})
    labels = sorted({*base, *(notice[0] for notice in found)})
    first, last = (words.count(b" ", 0, f(at for at, _ in hits)) for f in (min, max)) if hits else (None, None)
    score = 1.0 if hits else max([0.0, *(notice[4] for notice in found)])
    return words.count(b" ") - 1 if words.strip() else 0, len(hits), first, last, ",".join(base), ",".join(labels), score, found


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]


def _scan_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([scan(text) for text in batch["text"]], columns=COLUMNS)
        found["notices"] = [[dict(zip(("label", "first_word", "last_word", "edits", "score"), notice)) for notice in row] for row in found["notices"]]
        found = found.astype({"first_word": "Int64", "last_word": "Int64"})
        found.insert(0, "id", batch["id"].to_numpy())
        yield found


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every text.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    PHRASES), ``first_word`` and ``last_word`` (where the first and last of
    them begin, or null), ``base_labels`` (of phrases), ``labels`` (of phrases
    and notices), ``score`` (1 for a phrase, less for a notice with edits, 0 for
    none) and ``notices`` (label, span in words, edits and score of each).
    Null texts count as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (
        "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: long, last_word: long, edits: int, score: double>>"
    )
    return rows.mapInPandas(_scan_documents, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))
