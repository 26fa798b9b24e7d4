"""Quality rules from how well a text compresses.

Prose compresses by about the same ratio everywhere. A text that compresses
much better repeats itself; one that hardly compresses is noise, such as
encoded data. Longer texts give zstandard more to refer back to, so the limits
for whole texts depend on their length. How far good prose of each length can be
compressed is learnt from labelled documents, since it differs by language and
by what a corpus is about; without enough of them, fixed limits hold. Chunks of
one fixed size are held to one limit each, which finds repetition that a long
text dilutes. Hexadecimal digits compress about as well as prose and are told by
their characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.folds import held_out
from tablewright.llm.staging import intermediate_tables, staged
from tablewright.sources.tables import read_table

LEVEL = 3
# Texts of fewer bytes than the first number: least and greatest ratio. Base64
# reaches 1.22, 1.29 and from 1,024 bytes on 1.36; prose starts at 1.38, 1.47
# and 1.57.
WHOLE_TEXT_BANDS = [
    (512, 1.28, 2.4),
    (1_024, 1.36, 2.4),
    (4_096, 1.45, 2.7),
    (16_384, 1.5, 3.0),
    (65_536, 1.5, 3.4),
    (float("inf"), 1.5, 4.0),
]
CHUNK_BYTES = 1_024
CHUNK_BAND = (1.4, 2.7)
# A text may have this share of its chunks outside the band.
STRAY_CHUNKS = 0.2

# Good labelled documents that a length needs. Lengths are grouped by powers of two.
LEAST_LABELLED = 40
# Share of good documents that learnt limits may reject, and room beyond it.
GOOD_LOST = 0.002
ROOM = 0.05

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "stray_chunks"]


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(numbers[:-1] * len(number) + numbers[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + numbers[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for place in range(3):
        covered[place : place + len(again)] |= again
    return int(covered.sum())


def base_rules(words: list[bytes]) -> tuple[int, bool]:
    """Words in repeated windows, and whether the text is too short or repeats
    itself too much."""
    repeated = repeated_window_words(words)
    return repeated, len(words) < 50 or 100 * repeated > 50 * len(words)


def is_hexadecimal(data: bytes) -> bool:
    """Whether nearly all of ``data`` is hexadecimal digits and white space,
    with more letters among them than numbers have."""
    solid = data.translate(None, b" \t\n\r\v\f")
    others = solid.translate(None, b"abcdefABCDEF")
    return 5 * (len(solid) - len(others)) > len(solid) and 20 * len(others.translate(None, b"0123456789")) < len(solid)


def chunks_of(data: bytes) -> list[bytes]:
    """All of ``data`` in chunks of CHUNK_BYTES; the last one overlaps the one
    before. Shorter texts have none, as their whole is judged already."""
    if len(data) < CHUNK_BYTES:
        return []
    starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
    return [data[start : start + CHUNK_BYTES] for start in starts]


@dataclass
class RatioLimits:
    """The greatest ratio of good texts by length: ``limits`` at ``lengths``
    (binary logarithms of bytes), and in between on straight lines."""

    lengths: np.ndarray
    limits: np.ndarray

    def greatest(self, size: int, otherwise: float) -> float:
        known = len(self.lengths) and self.lengths[0] - 0.5 <= np.log2(max(size, 1)) <= self.lengths[-1] + 0.5
        return float(np.interp(np.log2(size), self.lengths, self.limits)) if known else otherwise


NOT_LEARNT = RatioLimits(np.zeros(0), np.zeros(0))


def fit_limits(found: DataFrame) -> RatioLimits:
    """Limits that all but GOOD_LOST of the good texts in ``found`` (size, ratio)
    pass. Values are rounded to three places, so that exact quantiles need only
    count few different ones."""
    rows = found.select(F.round(F.log2(F.greatest("size", F.lit(1))), 3).alias("length"), F.round("ratio", 3).alias("ratio"))
    rows = rows.withColumn("group", F.rint("length"))
    usual = rows.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), F.median("length").alias("length"), F.median("ratio").alias("ratio"))
    groups = usual.filter(F.col("texts") >= LEAST_LABELLED).toPandas().sort_values("group")
    if groups.empty:
        return NOT_LEARNT
    centres, ratios = groups["length"].to_numpy(), groups["ratio"].to_numpy()

    @F.pandas_udf("double")
    def beyond(lengths: pd.Series, own: pd.Series) -> pd.Series:
        return own - np.interp(lengths, centres, ratios)

    greatest = rows.withColumn("beyond", F.round(beyond("length", "ratio"), 3)).groupBy("group").agg(F.percentile("beyond", 1 - GOOD_LOST).alias("beyond"))
    rooms = greatest.toPandas().set_index("group")["beyond"].loc[groups["group"]].to_numpy()
    return RatioLimits(centres, ratios + rooms + ROOM)


def compression_ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, np.ndarray]:
    """Ratio of the whole text, and of each chunk."""
    ratio = lambda part: len(part) / len(compressor.compress(part))
    return ratio(data), np.array([ratio(chunk) for chunk in chunks_of(data)])


def assess(text: str | None, compressor: zstandard.ZstdCompressor, learnt: RatioLimits = NOT_LEARNT) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    data = (text or "").encode()
    words = data.split()
    word_chars = len(text or "") - len(data) + len(data.translate(None, b" \t\n\r\v\f"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated, failed = base_rules(words)
    ratio, chunks = compression_ratios(data, compressor)
    low, high = next(band[1:] for band in WHOLE_TEXT_BANDS if len(data) < band[0])
    high = learnt.greatest(len(data), high)
    encoded = [is_hexadecimal(chunk) for chunk in chunks_of(data)]
    stray = float(((chunks < CHUNK_BAND[0]) | (chunks > CHUNK_BAND[1]) | encoded).mean()) if len(chunks) else 0.0
    kept = not failed and low <= ratio <= high and stray <= STRAY_CHUNKS and not is_hexadecimal(data)
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated, failed, kept, ratio, stray


def learn_limits(docs: DataFrame, labels: DataFrame) -> RatioLimits:
    """Learn from all documents that ``labels`` (doc_id, quality) marks 1, outside
    the held-out fold.

    Ratios are taken before the labels are joined, so that no text is shuffled.
    """

    def ratios(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            texts = [(doc_id, (text or "").encode()) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            found = [(doc_id, len(data), len(data) / len(compressor.compress(data))) for doc_id, data in texts if not base_rules(data.split())[1]]
            yield pd.DataFrame(found, columns=["doc_id", "size", "ratio"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    good = labels.filter(F.col("quality").cast("int") == 1).select(F.col("doc_id").cast("long").alias("doc_id"))
    found = texts.mapInPandas(ratios, "doc_id long, size long, ratio double").join(good, "doc_id", "left_semi")
    with intermediate_tables(docs.sparkSession):
        return fit_limits(staged(found.select("size", "ratio"), "compression_ratios"))


def compression_rules(docs: DataFrame, learnt: RatioLimits = NOT_LEARNT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every text by its words and its compression ratios.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    three-word windows), ``kept``, ``ratio`` and ``stray_chunks`` (share of
    chunks outside their band or hexadecimal). Null and blank texts have no words
    and fail. Repeated rows are judged alike.
    """

    def assess_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            values = pd.DataFrame([assess(text, compressor, learnt) for text in batch["text"]], columns=COLUMNS)
            values.insert(0, "id", batch["id"].to_numpy())
            yield values

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, stray_chunks double"
    )
    return rows.mapInPandas(assess_all, schema).withColumnRenamed("id", id_col)


def keep_compressible_documents(docs: DataFrame, learnt: RatioLimits = NOT_LEARNT, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        return pd.Series([assess(text, compressor, learnt)[COLUMNS.index("kept")] for text in texts], dtype=bool)

    return docs.filter(passes(F.col(text_col).cast("string")))


def document_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression rules over all documents, with limits learnt from labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return compression_rules(docs, learn_limits(docs, read_table(spark, data_dir, "labels")))
