"""Tokenised documents as raw binary shards with an index for keyed access.

A store is a folder with three parts:

- ``shards/``: files that hold nothing but token ids, little-endian, 2 bytes each if the vocabulary
  fits and 4 otherwise. Documents follow each other in ascending doc_id order, each with an end id.
- ``entries/``: a Parquet table with the shard, offset and length of every document.
- ``index/``: minimal perfect hashes over the documents' keys. A key's slot gives its shard, offset
  and length in constant time, and a stored fingerprint that tells unknown keys.

Every task writes files under names of its own and only the files of tasks that succeeded are
listed, so a repeated task never harms a store.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.perfect_hash import PerfectHash
from quarry.llm.tokenizing import text_encoder, vocabulary_size

ENTRIES = "doc_id long, copy long, shard string, first_id long, n_tokens long"
SHARDS = "shard string, position long, start long"
FOUND = "doc_id long, copy long, shard string, first_id long, n_tokens long"
# Documents for which one index file is built, in one task.
PART_KEYS = 200_000
# Ids that a reading task gathers before it hands them on.
READ_BYTES = 8_000_000


def _key(seed: int) -> Column:
    """One of the two hashes of a document's key: its doc_id and which of its repeats it is."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "copy")


def _unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def write_store(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the store to ``path``.

    A null text is empty and leaves the end id only. Rows that share a doc_id are kept as copies
    0, 1, ... of it, in the order of their texts; a null doc_id is a key like any other and comes first. ``path`` must be a new
    folder that all executors reach.
    """
    spark = documents.sparkSession
    stored_as = "<u2" if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else "<u4"
    filesystem, folder = FileSystem.from_uri(path)
    filesystem.create_dir(f"{folder}/shards")
    filesystem.create_dir(f"{folder}/index")

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer, by_word)
        filesystem, folder = FileSystem.from_uri(path)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], stored_as).tobytes()
        at, last, copy = 0, object(), 0
        with filesystem.open_output_stream(f"{folder}/shards/{name}") as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    copy = copy + 1 if doc_id == last else 0
                    last = doc_id
                    ids = np.frombuffer(encoder.ids([text or ""])[0], "<u4")
                    out.write(ids.astype(stored_as).tobytes() + end)
                    rows.append((doc_id, copy, name, at, len(ids) + 1))
                    at += len(ids) + 1
                yield pd.DataFrame(rows, columns=["doc_id", "copy", "shard", "first_id", "n_tokens"]).astype({"doc_id": "Int64"})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write_shard, ENTRIES).write.parquet(f"{path}/entries")
    entries = spark.read.schema(ENTRIES).parquet(f"{path}/entries")

    # One row per shard: where its first id stands in the whole store.
    sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select(
        "shard", F.lit(np.dtype(stored_as).itemsize).alias("id_bytes"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")
    ).write.parquet(f"{path}/shard_starts")

    def write_index(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = _unsigned(rows["first"]), _unsigned(rows["second"])
        hashes = PerfectHash.build(first, second)
        order = np.argsort(hashes.slots(first, second))
        shards, shard = np.unique(rows["shard"].to_numpy(str), return_inverse=True)
        data = io.BytesIO()
        np.savez(
            data, sizes=hashes.sizes, bits=hashes.bits, fingerprints=(second[order] >> np.uint64(32)).astype("<u4"),
            shards=shards, shard=shard[order].astype("<i4"), first_id=rows["first_id"].to_numpy("<i8")[order],
            n_tokens=rows["n_tokens"].to_numpy("<i8")[order],
        )
        filesystem, folder = FileSystem.from_uri(path)
        name = f"{rows['part'].iloc[0]:06d}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(f"{folder}/index/{name}") as out:
            out.write(data.getvalue())
        return pd.DataFrame({"part": rows["part"].iloc[:1], "file": [name]})

    n_parts = -(-entries.count() // PART_KEYS) or 1
    keyed = entries.select(
        F.pmod(_key(3), F.lit(n_parts)).alias("part"), _key(1).alias("first"), _key(2).alias("second"), "shard", "first_id", "n_tokens"
    )
    files = keyed.groupBy("part").applyInPandas(write_index, "part long, file string")
    files.withColumn("n_parts", F.lit(n_parts)).write.parquet(f"{path}/index_files")


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Shard, offset and length of each of ``keys`` (doc_id, copy); keys not stored are left out."""
    files = spark.read.parquet(f"{path}/index_files")
    n_parts = (files.select("n_parts").first() or [1])[0]
    routed = keys.select("doc_id", "copy", _key(1).alias("first"), _key(2).alias("second"), F.pmod(_key(3), F.lit(n_parts)).alias("part"))
    with_file = routed.join(files.select("part", "file"), "part")

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = FileSystem.from_uri(path)
        opened, index, hashes = None, None, None
        for batch in batches:
            for name, rows in batch.groupby("file"):
                if name != opened:
                    with filesystem.open_input_file(f"{folder}/index/{name}") as f:
                        index = dict(np.load(io.BytesIO(f.read())))
                    opened, hashes = name, PerfectHash(index["sizes"], index["bits"])
                second = _unsigned(rows["second"])
                slots = hashes.slots(_unsigned(rows["first"]), second)
                known = (slots >= 0) & (index["fingerprints"][slots] == (second >> np.uint64(32)))
                at = slots[known]
                yield rows.loc[known, ["doc_id", "copy"]].assign(
                    shard=index["shards"][index["shard"][at]], first_id=index["first_id"][at], n_tokens=index["n_tokens"][at]
                )

    return with_file.repartition("file").sortWithinPartitions("file").mapInPandas(look_up, FOUND)


def read_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The stored ids of each of ``keys`` (doc_id, copy), read from the shards.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included, and ``start`` is the
    number of ids stored before the document's.
    """
    starts = spark.read.parquet(f"{path}/shard_starts")
    placed = locate(spark, path, keys).join(starts, "shard")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = FileSystem.from_uri(path)
        columns = ["doc_id", "copy", "start", "n_tokens", "ids"]
        frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        for batch in batches:
            for (shard, id_bytes), rows in batch.groupby(["shard", "id_bytes"]):
                done, held = [], 0
                with filesystem.open_input_file(f"{folder}/shards/{shard}") as f:
                    for doc_id, copy, first, n, start in zip(*(rows[c] for c in ("doc_id", "copy", "first_id", "n_tokens", "start"))):
                        ids = np.frombuffer(f.read_at(n * id_bytes, first * id_bytes), f"<u{id_bytes}").astype("<u4").tobytes()
                        done.append((None if pd.isna(doc_id) else int(doc_id), copy, start + first, n, ids))
                        held += len(ids)
                        if held > READ_BYTES:
                            yield frame(done)
                            done, held = [], 0
                yield frame(done)

    return placed.repartition("shard").sortWithinPartitions("shard", "first_id").mapInPandas(
        read, "doc_id long, copy long, start long, n_tokens long, ids binary"
    )


def keys_of(documents: DataFrame) -> DataFrame:
    """The keys under which ``documents`` are stored: doc_id and the number of each repeat."""
    repeats = documents.groupBy("doc_id").agg(F.count("*").alias("n"))
    return repeats.select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))

