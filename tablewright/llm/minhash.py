"""Near-duplicate documents by fast similarity sketches.

A document is the set of its distinct five-word shingles. A fast similarity
sketch throws the whole set into numbered bins, round after round, and keeps
for each bin the smallest value of the first round that reached it; from
round ``COORDINATES`` on a round fills one given bin, so every bin is filled.
Two sketches agree in a bin with a chance equal to the Jaccard similarity of
the sets, and the share of agreeing bins concentrates around it.

Documents that agree in all bins of a band become candidates. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.cells import CELL, earlier_groups, in_cells
from tablewright.llm.components import connected_components
from tablewright.llm.staging import staged
from tablewright.llm.words import hash_words, mix
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 5
# About 1 pair in 17,000 at a similarity of 0.8 shares no band.
BANDS, BAND_ROWS = 32, 6
COORDINATES = BANDS * BAND_ROWS
# Candidates whose sketches agree in fewer bins than the wanted similarity
# less this are let go: five standard deviations at a similarity of 0.8.
SKETCH_MARGIN = 0.15
# Documents of a bucket that are compared pairwise in one task, or twice as many.
BLOCK_DOCUMENTS = 400
# Partners of a central document that are compared with it in one task.
PARTNERS = 100

_random = np.random.default_rng(20250106)
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_ROUND_SEEDS = _random.integers(0, 2**63, 2 * COORDINATES, np.uint64)
_BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    one to four words is one shingle; a null or blank text has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = hash_words(words)
    count = len(words) - SHINGLE_WORDS + 1
    shingles = np.zeros(count, np.uint64)
    for place, factor in enumerate(_WORD_FACTORS):
        shingles += hashes[place : place + count] * factor
    return np.unique(mix(shingles))


def similarity_sketch(shingles: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set, ``COORDINATES`` values."""
    sketch = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    together = max(1, 8 * COORDINATES // len(shingles))  # rounds at a time; the result is the same for any number
    for first in range(0, 2 * COORDINATES, together):
        rounds = np.arange(first, min(first + together, 2 * COORDINATES), dtype=np.uint64)[:, None]
        drawn = mix(shingles[None, :] ^ _ROUND_SEEDS[first : first + together, None])
        bins = ((drawn >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
        bins = np.where(rounds < COORDINATES, bins, rounds - np.uint64(COORDINATES) * (rounds >= COORDINATES))
        np.minimum.at(sketch, bins.ravel().astype(np.intp), ((rounds << np.uint64(54)) | (drawn >> np.uint64(10))).ravel())
        if sketch.max() < (np.uint64(first + together) << np.uint64(54)):
            break
    return sketch


def _sketch_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, keys, bands, marks = [], [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), marks.append(None)
                continue
            sketch = similarity_sketch(shingles)
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(mix((sketch.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1)).view(np.int64))
            marks.append((sketch & np.uint64(255)).astype(np.uint8).tobytes())
        yield pd.DataFrame({"id": batch["id"], "content": batch["content"], "n_shingles": sizes, "set_key": keys, "bands": bands, "marks": marks})


def _similar_marks(least: float):
    """Keep candidate pairs whose one-byte bin marks agree often enough."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch[side]), np.uint8).reshape(len(batch), -1) for side in ("marks_a", "marks_b"))
                yield batch.loc[(left == right).mean(axis=1) >= least, ["a", "b", "piece"]]

    return keep


def _confirmed(numerator: int, denominator: int):
    """Keep pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = None, np.array([], np.uint64)
        for batch in batches:
            linked = []
            for a, left, right in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, held = a, shingle_set(left)
                other = shingle_set(right)
                shared = len(np.intersect1d(held, other, assume_unique=True))
                linked.append(denominator * shared >= numerator * (len(held) + len(other) - shared))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    return confirm


def _settle(numerator: int, denominator: int):
    """Links between documents of a bucket that are in different groups yet.

    Pairs that a link found before puts into one group need no comparison.
    """

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        groups = np.unique(rows["group"], return_inverse=True)[1]
        sets = [shingle_set(text) for text in rows["text"]]
        across = rows["cell_a"].iloc[0] != rows["cell_b"].iloc[0]
        earlier = earlier_groups(list(rows["buckets"]), rows["bucket"].iloc[0])
        links = []
        for i in range(len(rows) - 1):
            near = (marks[i + 1 :] == marks[i]).mean(axis=1) >= numerator / denominator - SKETCH_MARGIN
            near &= groups[i + 1 :] != groups[i]
            if across:
                near &= block[i + 1 :] != block[i]
            others = np.flatnonzero(near) + i + 1
            if not len(others):
                continue
            for j in others[~(earlier[others] & earlier[i]).any(axis=1)]:
                if groups[i] == groups[j]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if denominator * shared >= numerator * (len(sets[i]) + len(sets[j]) - shared):
                    links.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return settle


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) that a comparison of the whole texts confirms. The
    partners b of one a are compared in several tasks, by their ``piece``."""
    numerator, denominator = similarity
    marks = sketches.select("id", "marks")

    def of_central(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return pairs.select("a", "piece").distinct().join(values, "a")

    pairs = staged(pairs, "pairs")
    near = staged(
        pairs.join(marks.toDF("b", "marks_b"), "b")
        .join(of_central(pairs, marks.toDF("a", "marks_a")), ["a", "piece"])
        .mapInPandas(_similar_marks(numerator / denominator - SKETCH_MARGIN), "a long, b long, piece long"),
        "candidates",
    )
    return staged(
        near.join(texts.toDF("b", "text_b"), "b")
        .join(of_central(near, texts.toDF("a", "text_a")), ["a", "piece"])
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(_confirmed(numerator, denominator), "a long, b long"),
        "links",
    )


def near_duplicates(docs: DataFrame, similarity: tuple[int, int] = (85, 100), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``similarity`` (a fraction), directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of the group) and ``kept`` (true for that
    row). Null and blank texts are linked with nothing. Rows that repeat an id
    stay rows of their own, and are one node when links are followed. A row
    without an id belongs to the group of its text, or to none.

    Equal sets are collapsed first. In each band bucket the document that
    shares most buckets is compared with all others, which settles groups of
    copies with one comparison each. Only where this leaves documents of one
    bucket in different groups are these compared pairwise, block by block.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("content", F.xxhash64("text"))
    sketches = staged(
        rows.mapInPandas(_sketch_documents, "id long, content long, n_shingles long, set_key binary, bands array<long>, marks binary"), "sketches"
    )
    classes = sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    # Until links are followed, sets are numbered by content, so that repeated
    # ids can't mix up texts.
    firsts = staged(
        sketches.join(classes.withColumnRenamed("set_key", "key"), (F.col("id") == F.col("first_id")) & (F.col("set_key") == F.col("key")))
        .select(F.xxhash64("set_key").alias("id"), "first_id", "content", "bands", "marks")
        .dropDuplicates(["id"]),
        "sets",
    )
    in_bands = firsts.select("id", F.explode("bands").alias("bucket"))
    # Tables with a row per bucket are written before they are joined, so that
    # Spark may split a bucket with very many documents.
    shared = staged(in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "bucket-sizes")
    members = staged(in_bands.join(shared, "bucket"), "buckets")
    central = members.groupBy("id").agg(F.sum("size").alias("ties"))
    leaders = staged(members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("ties", (-F.col("id")).alias("id"))).alias("top")), "leaders")
    # A document with as many partners in every band has ``ties`` of BANDS times that.
    pieces = F.floor(F.col("top.ties") / F.lit(BANDS * PARTNERS)) + 1
    pairs = (
        members.join(leaders, "bucket")
        .select((-F.col("top.id")).alias("a"), F.col("id").alias("b"), F.pmod(F.xxhash64("id"), pieces).alias("piece"))
        .filter("a != b")
        .distinct()
    )
    sources = firsts.join(members.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("set"), F.col("first_id").alias("id"), "content")
    texts = staged(rows.join(sources, ["id", "content"]).select(F.col("set").alias("id"), "text").dropDuplicates(["id"]), "texts")
    stars = _links(pairs, firsts, texts, similarity)
    groups = connected_components(stars)

    placed = members.join(groups, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("component", "id").alias("group"))
    apart = staged(placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high"), "open-buckets")
    open_rows = placed.join(apart.select("bucket"), "bucket")
    own_buckets = open_rows.groupBy("id").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))  # at most one per band
    detailed = own_buckets.join(firsts.select("id", "marks"), "id").join(texts, "id")
    cells = in_cells(open_rows.join(detailed, "id"), "bucket", "id", BLOCK_DOCUMENTS)
    rest = cells.groupBy("bucket", *CELL).applyInPandas(_settle(*similarity), "a long, b long")
    # The groups found before say as much as the links that made them.
    links = staged(groups.filter("node != component").union(rest).toDF("a", "b"), "links")

    first = firsts.select("id", "first_id")
    between_ids = links.join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b").select("first_a", "first_b")
    several_sets = sketches.filter("n_shingles > 0").groupBy("id").agg(F.min(F.xxhash64("set_key")).alias("low"), F.max(F.xxhash64("set_key")).alias("high")).filter("low != high")
    same_id = sketches.join(several_sets, "id", "left_semi").join(classes, "set_key").select("id", "first_id")
    found = connected_components(between_ids.union(same_id).toDF("a", "b"))
    first_component = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sketches.join(first_component, F.col("set_key") == F.col("key"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    id, with all columns. Of rows alike in id and text one stays. Rows without an
    id stay."""
    found = staged(near_duplicates(docs, similarity).select(F.col("doc_id").alias("found_id"), "kept").filter("found_id is not null"), "duplicates")
    dropped = found.filter("not kept").select("found_id").distinct()
    repeated = found.filter("kept").groupBy("found_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("found_id")
    same = F.col("doc_id") == F.col("found_id")
    # Only the rows of repeated ids are compared by their text.
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(dropped.union(repeated), same, "left_anti").unionByName(once)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
