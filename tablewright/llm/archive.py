"""Token ids in a compact binary archive with random access to documents.

An archive is a folder with two Parquet tables:

* ``dictionary``: one row with the shared zstandard dictionary and its hash;
* ``blocks``: documents in ascending id order, up to ``BLOCK_DOCUMENTS`` per
  row. ``data`` holds one zstandard frame per document, one after another;
  ``offsets`` says where each frame begins, so a short document is read by
  decompressing its few bytes alone. Shards follow one another; ``start`` counts
  the ids of the shard before the block.

The dictionary is trained on serialized ids of a bounded sample of documents.
It carries what short documents have in common, which they are too short to
show by themselves. It only changes the size of the archive, never its content.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.encoding import library_encoder
from tablewright.session import checkpoint_root
from tablewright.sources.tables import read_table

END_OF_DOCUMENT = 2
BLOCK_DOCUMENTS = 512
# Documents that the dictionary is trained on, and its size in bytes.
SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 * 1024

BLOCKS = "shard int, start long, dictionary_hash long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, data binary"
# Stands for a null id, which sorts first.
NULL_ID = -(2**63)


def serialized(ids: bytes) -> bytes:
    """Ids as the archive stores them: the low halves of all ids, then the
    high halves, which are zero for vocabularies below 65,536 ids."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def deserialized(stored: bytes) -> bytes:
    """Inverse of ``serialized``: little-endian unsigned 32-bit ids."""
    return np.frombuffer(stored, "<u2").reshape(2, -1).T.tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; with too few samples to train on, their content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _sample(docs: DataFrame) -> list[str | None]:
    """Texts of up to SAMPLE_DOCUMENTS documents, picked by a hash of the id."""
    picked = [row[0] for row in docs.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).collect()]
    return [row[0] for row in docs.filter(F.col("id").isin([i for i in picked if i is not None])).select("text").limit(SAMPLE_DOCUMENTS).collect()]


def write_archive(docs: DataFrame, path: str, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, end each with END_OF_DOCUMENT and write an archive.

    A null text counts as empty. Rows with a null id come first. Rows that
    repeat an id are kept, one after another.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    text = Path(vocabulary_file).read_text("utf-8")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    encode = library_encoder(text)
    dictionary = train_dictionary([serialized(encode(sample) + end) for sample in _sample(rows)])
    dictionary_hash = xxhash.xxh3_64_intdigest(dictionary) >> 1
    spark.createDataFrame([(dictionary_hash, dictionary)], "hash long, dictionary binary").write.parquet(f"{path}/dictionary")
    vocabulary = spark.sparkContext.broadcast(text)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = library_encoder(vocabulary.value)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True, write_dict_id=False)
        start = 0
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCUMENTS):
                block = batch.iloc[first : first + BLOCK_DOCUMENTS]
                frames, counts = [], []
                for words in block["text"]:
                    ids = encode(words) + end
                    counts.append(len(ids) // 4)
                    frames.append(compressor.compress(serialized(ids)))
                offsets = np.cumsum([0, *map(len, frames)])[:-1]
                yield pd.DataFrame(
                    {
                        "shard": [block["shard"].iloc[0]],
                        "start": [start],
                        "dictionary_hash": [dictionary_hash],
                        "doc_ids": [block["id"].to_numpy()],
                        "n_tokens": [counts],
                        "offsets": [offsets.tolist()],
                        "data": [b"".join(frames)],
                    }
                )
                start += sum(counts)

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (
        rows.withColumn("id", F.coalesce("id", F.lit(NULL_ID)))
        .repartitionByRange(shards, "id")
        .sortWithinPartitions("id")
        .withColumn("shard", F.spark_partition_id())
        .mapInPandas(compress, BLOCKS)
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/blocks")
    )


def _read_block(dictionary: zstandard.ZstdCompressionDict, data: bytes, offsets: np.ndarray) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    for start, stop in zip(offsets, [*offsets[1:], len(data)]):
        yield deserialized(decompressor.decompress(data[start:stop]))


def read_archive(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of an archive: its id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit."""
    dictionary_hash, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, and a shard is the work of one write task.
    totals = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)"))).collect()
    before, shard_start = 0, {}
    for shard, total in sorted(totals):
        shard_start[shard], before = before, before + total

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary_hash != dictionary_hash:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                counts = np.asarray(block.n_tokens)
                starts = shard_start[block.shard] + block.start + np.cumsum(counts) - counts
                ids = list(_read_block(shared, block.data, block.offsets))
                yield pd.DataFrame({"id": block.doc_ids, "start": starts, "n_tokens": counts, "ids": ids})

    documents = blocks.mapInPandas(restore, "id long, start long, n_tokens long, ids binary")
    return documents.select(F.nullif("id", F.lit(NULL_ID)).alias(id_col), "start", "n_tokens", "ids")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int], id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``ids`` of the given documents of an archive. Only their own
    frames are decompressed; a repeated id gives all its rows."""
    dictionary_hash, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    wanted = F.array(*[F.lit(doc_id).cast("long") for doc_id in doc_ids]) if doc_ids else F.array().cast("array<long>")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").filter(F.arrays_overlap("doc_ids", wanted))
    places = blocks.select("dictionary_hash", "data", F.inline(F.arrays_zip(
        "doc_ids", F.col("offsets"), F.slice(F.concat("offsets", F.array(F.length("data").cast("long"))), 2, F.size("offsets")).alias("ends"))))
    frames = places.filter(F.array_contains(wanted, F.col("doc_ids"))).select(
        "dictionary_hash", F.col("doc_ids").alias("id"), F.substring("data", F.col("offsets").cast("int") + 1, (F.col("ends") - F.col("offsets")).cast("int")).alias("frame"))

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            if (batch["dictionary_hash"] != dictionary_hash).any():
                raise ValueError(f"a block of {path} was written with another dictionary")
            yield pd.DataFrame({"id": batch["id"], "ids": [deserialized(decompressor.decompress(frame)) for frame in batch["frame"]]})

    return frames.mapInPandas(restore, "id long, ids binary").withColumnRenamed("id", id_col)


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive and report, from what is read
    back, where each document lies and a checksum of its ids."""
    path = f"{checkpoint_root(spark)}/token-archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
