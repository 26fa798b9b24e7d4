"""Pack documents into fixed-length sequences by linear grouping.

Only lengths matter for packing, and there are no more different lengths than
a sequence has places. So the packing is planned on a table of counts per
length, whatever the number of documents, and documents then look up their
places by length and rank. The plan:

1. Lengths above a quarter of a sequence are large. They are sorted, split
   into groups of equal cardinality and rounded up to the longest of the group.
2. With so few sizes, all ways to fill a sequence can be listed. A linear
   program finds how often to use each so that fewest sequences are needed.
3. Actual lengths take the places of the rounded ones.
4. All others, longest first, go where they leave least room (best fit).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.encoding import library_encoder
from tablewright.llm.staging import staged
from tablewright.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUPS = 48
# Rows that one task ranks, at most about this many.
RANKED_ROWS = 500_000
# Ranks of one length lie below this; lengths times this fit a long.
RANKS = 1 << 48

PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def configuration_counts(sizes: list[int], wanted: list[int], capacity: int) -> dict[tuple[int, ...], int]:
    """How often to fill a sequence with which sizes (as indexes), rounded
    down from the linear program that needs fewest sequences."""
    k = len(sizes)
    most = capacity // min(sizes)
    options = [c for n in range(1, most + 1) for c in combinations_with_replacement(range(k), n) if sum(sizes[i] for i in c) <= capacity]
    uses = np.array([[option.count(i) for i in range(k)] for option in options], float).T
    wanted_counts = np.array(wanted, float)
    # Start from sequences of one size each; swap in options that save room.
    basis = [options.index((i,) * (capacity // sizes[i])) for i in range(k)]
    for _ in range(50 * k):
        prices = np.linalg.solve(uses[:, basis].T, np.ones(k))
        savings = prices @ uses - 1
        entering = int(savings.argmax())
        if savings[entering] < 1e-9:
            break
        amounts, change = np.linalg.solve(uses[:, basis], np.column_stack([wanted_counts, uses[:, entering]])).T
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[int(ratios.argmin())] = entering
    amounts = np.linalg.solve(uses[:, basis], wanted_counts)
    return {options[j]: int(amount + 1e-6) for j, amount in zip(basis, amounts) if amount >= 1 - 1e-6}


@dataclass
class PackingPlan:
    """Places for documents by length and rank.

    Documents of ``length`` with ranks from ``first_rank`` on go ``per_sequence``
    at a time into the sequences from ``sequence`` on, at ``offset``.
    """

    capacity: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    ranks: dict[int, int] = field(default_factory=dict)
    open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # room left: (first sequence, how many)

    def put(self, length: int, count: int, per_sequence: int, sequence: int, room: int) -> None:
        """Place ``count`` documents of one length into sequences with ``room``."""
        rank = self.ranks.get(length, 0)
        self.slots.append((length, rank, per_sequence, sequence, self.capacity - room))
        self.ranks[length] = rank + count

    def leave(self, sequence: int, count: int, room: int) -> None:
        if count:
            self.open.setdefault(room, []).append((sequence, count))


def _fill_configurations(plan: PackingPlan, lengths: list[int], counts: dict[int, int]) -> None:
    """Steps 1 to 3: large documents. Takes what it places from ``counts``."""
    total = sum(counts[length] for length in lengths)
    if total < GROUPS:
        return
    # Equal-cardinality groups of the sorted lengths, as runs (length, count).
    groups: list[list[list[int]]] = [[] for _ in range(GROUPS)]
    placed = 0
    for length in lengths:
        left = counts[length]
        while left:
            group = placed * GROUPS // total
            take = min(left, -(-(group + 1) * total // GROUPS) - placed)
            groups[group].append([length, take])
            placed, left = placed + take, left - take
    sizes = [group[0][0] for group in groups]
    for option, times in configuration_counts(sizes, [sum(n for _, n in group) for group in groups], plan.capacity).items():
        ranges = [(plan.sequences, times, plan.capacity)]
        plan.sequences += times
        for group in option:
            after = []
            for sequence, count, room in ranges:
                while count and groups[group]:
                    run = groups[group][0]
                    take = min(count, run[1])
                    plan.put(run[0], take, 1, sequence, room)
                    counts[run[0]] -= take
                    after.append((sequence, take, room - run[0]))
                    sequence, count, run[1] = sequence + take, count - take, run[1] - take
                    if not run[1]:
                        groups[group].pop(0)
                if count:
                    after.append((sequence, count, room))
            ranges = after
        for sequence, count, room in ranges:
            plan.leave(sequence, count, room)


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Plan places for ``histogram`` (count per length, 1 to ``capacity``)."""
    plan = PackingPlan(capacity)
    counts = dict(histogram)
    _fill_configurations(plan, sorted((n for n in counts if n > capacity // 4), reverse=True), counts)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in range(length, capacity):
            while left and plan.open.get(room):
                sequence, count = plan.open[room].pop()
                per_sequence = room // length
                full, rest = min(count, left // per_sequence), 0
                if full:
                    plan.put(length, full * per_sequence, per_sequence, sequence, room)
                    plan.leave(sequence, full, room - per_sequence * length)
                    left -= full * per_sequence
                if full < count and left:
                    rest = left
                    plan.put(length, rest, rest, sequence + full, room)
                    plan.leave(sequence + full, 1, room - rest * length)
                    left = 0
                plan.leave(sequence + full + bool(rest), count - full - bool(rest), room)
            if not left:
                break
        if left:
            per_sequence = capacity // length
            full, rest = divmod(left, per_sequence)
            if full:
                plan.put(length, full * per_sequence, per_sequence, plan.sequences, capacity)
                plan.leave(plan.sequences, full, capacity - per_sequence * length)
            if rest:
                plan.put(length, rest, rest, plan.sequences + full, capacity)
                plan.leave(plan.sequences + full, 1, capacity - rest * length)
            plan.sequences += full + bool(rest)
    return plan


def _cut_documents(vocabulary, capacity: int):
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = library_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = encode(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return cut


def _look_up(plan: PackingPlan):
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    keys = slots[:, 0] * RANKS + slots[:, 1]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            _, first_rank, per_sequence, sequence, offset = slots[np.searchsorted(keys, length * RANKS + rank, "right") - 1].T
            nth, within = np.divmod(rank - first_rank, np.maximum(per_sequence, 1))
            yield batch.assign(sequence_id=sequence + nth, offset=offset + within * length)

    return look_up


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a place in sequences of ``capacity`` tokens.

    Each text is encoded and ended with END_OF_DOCUMENT; a null text counts as
    empty. Longer documents are cut into pieces of ``capacity`` tokens and a
    rest. Returns one row per piece: the id, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``. Rows that repeat
    an id, or have none, are packed like all others.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Path(vocabulary_file).read_text("utf-8"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = staged(rows.mapInPandas(_cut_documents(vocabulary, capacity), PIECES), "pieces")
    histogram = dict(map(tuple, pieces.groupBy("length").count().collect()))  # at most ``capacity`` rows
    plan = plan_packing(histogram, capacity)

    # Number the pieces of each length, salted so that a frequent length
    # spreads over many tasks.
    salts = max(8, -(-sum(histogram.values()) // RANKED_ROWS))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)).cast("int"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32", "start")
    ranked = salted.withColumn("own", F.row_number().over(own)).join(starts, ["length", "salt"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank")
    )
    placed = ranked.mapInPandas(_look_up(plan), PIECES + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 lower-case word tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
