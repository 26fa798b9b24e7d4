"""Documents in shards of nearly equal bytes, by histogram sort.

Documents are ordered by a key made of a hash of the text and a hash of the id,
so copies of a text lie side by side. The shards are ranges of that order. Where
the ranges must end is found before anything is moved: bytes are counted exactly
below candidate boundaries, in all partitions at once, and between the two
candidates around each wanted boundary finer ones are tried, until it is close
enough. Then the documents are exchanged once.

A group of copies is only cut where it is too large to fit. A text that makes up
a third of all bytes thus fills a third of the shards.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import staged
from tablewright.session import checkpoint_root
from tablewright.sources.tables import read_table

SHARDS = 40
# Bytes that every document counts beyond its text.
ROW_BYTES = 16
# How far a boundary may be from its place, as a share of a shard's bytes.
TOLERANCE = 0.01
# Half of the key is the text's hash, and half the id's.
HASH_BITS = 31
KEY_BITS = 2 * HASH_BITS
# Bits by which candidates are refined: 4,096 of them at first, then up to 256
# around each boundary.
FIRST_BITS = 12
MORE_BITS = 8
# Rows that are numbered in one go.
BLOCK_ROWS = 250_000


def shard_key(doc_id: Column, text: Column) -> Column:
    """Position of a document in the order, from 0 to 2 ** KEY_BITS - 1."""
    by_text, by_id = [F.shiftrightunsigned(F.xxhash64(value), 64 - HASH_BITS) for value in (text, doc_id)]
    return F.shiftleft(by_text, HASH_BITS).bitwiseOR(by_id)


def find_splitters(sizes: DataFrame, shards: int) -> list[int]:
    """The ``shards`` - 1 keys at which a new shard begins, from the ``key`` and
    ``size`` of every document."""
    depth, total, splitters = 0, None, {}
    # For each wanted boundary the cell of keys it is in, and the bytes below it.
    around = dict.fromkeys(range(1, shards), (0, 0))
    while around:
        finer = min(KEY_BITS, depth + (MORE_BITS if depth else FIRST_BITS))
        inside = F.shiftright("key", KEY_BITS - depth).isin(sorted({cell for cell, _ in around.values()})) if depth else F.lit(True)
        counted = sizes.filter(inside).groupBy(F.shiftright("key", KEY_BITS - finer).alias("cell")).agg(F.sum("size").alias("bytes"))
        # At most 4,096 cells, or 256 for each boundary.
        cells = sorted((row.cell, row.bytes) for row in counted.collect())
        if total is None:
            total = sum(size for _, size in cells)
            if not total:
                return []
        for boundary, (outer, below) in list(around.items()):
            place = boundary * total / shards
            own = [(cell, size) for cell, size in cells if not depth or cell >> (finer - depth) == outer]
            for cell, size in own:
                if below + size > place or cell == own[-1][0]:
                    break
                below += size
            if size <= TOLERANCE * total / shards or finer == KEY_BITS:
                nearest = cell if place - below <= below + size - place else cell + 1
                splitters[boundary] = nearest << (KEY_BITS - finer)
                del around[boundary]
            else:
                around[boundary] = (cell, below)
        depth = finer
    return [splitters[boundary] for boundary in sorted(splitters)]


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` to ``path`` in ``shards`` shards of nearly equal bytes.

    The Parquet table has ``document`` (a struct with all columns of ``docs``,
    whatever their names), ``size``, ``slot`` (place in the shard, gapless from
    0) and ``shard``, by which it is partitioned. A null text has no bytes. Null
    ids are one id. Rows alike in id and text stay together. Without rows the
    table is empty.
    """
    spark = docs.sparkSession
    document, text = F.struct(*[F.col(f"`{name}`") for name in docs.columns]), F.col(f"`{text_col}`").cast("string")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")
    key = shard_key(F.col(f"`{id_col}`"), text)
    sizes = staged(docs.select(key.alias("key"), size.alias("size")), "shard-sizes")
    splitters = find_splitters(sizes, shards)

    shard = reduce(add, [(F.col("key") >= splitter).cast("int") for splitter in splitters], F.lit(0))
    rows = sizes.select(shard.alias("shard"), "key")
    # One row per BLOCK_ROWS documents and shard at most, plus one per shard.
    per_shard = rows.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).alias("blocks"))
    block = F.pmod("key", F.col("blocks")).alias("block")
    per_block = rows.join(F.broadcast(per_shard), "shard").groupBy("shard", "blocks", block).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(per_block.select("shard", "blocks", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "shard-blocks")

    placed = docs.select(document.alias("document"), size.alias("size"), key.alias("key")).withColumn("shard", shard)
    placed = placed.join(F.broadcast(starts.select("shard", "blocks").distinct()), "shard").withColumn("block", block)
    numbered = placed.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")))
    slot = (F.col("first") + F.col("nth") - 1).cast("long")
    numbered.join(F.broadcast(starts.drop("blocks")), ["shard", "block"]).select("document", "size", slot.alias("slot"), "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The shards that were written for ``docs``."""
    document = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")).schema
    return spark.read.schema(document.add("size", "long").add("slot", "long").add("shard", "integer")).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of nearly equal bytes, and report from what
    is read back where each lies."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{checkpoint_root(spark)}/document-shards-{uuid.uuid4().hex}"
    write_shards(docs, path)
    return read_shards(spark, path, docs).select(
        "document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
