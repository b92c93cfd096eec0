"""Removing passages that stand elsewhere in the corpus too.

A passage of ``length`` bytes is repeated if another place of the corpus, in the same document or
not, starts with the same bytes. Comparing all places with each other would mean sorting every
suffix of the corpus in one place. Instead each place is assigned to an anchor, the piece of text
within its passage whose hash is smallest. Equal passages have equal anchors at the same distance,
so only the places of one anchor have to be compared. Neighbouring places that share an anchor form
a fragment. Equal fragments are counted by their hash; where fragments of one anchor differ, their
places are sorted by a hash of the passage that follows and each is compared with its neighbour.
The fragments of a very common anchor are cut into slices, which are compared in tasks of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import batches_of, mixed, polynomial_sums
from quarry.session import fresh_dir

LENGTH = 200
# Bytes of an anchor.
ANCHOR = 24
# Differing fragments that are compared in one task; those of an anchor with more are cut into slices.
TASK_FRAGMENTS = 20_000


def ranked_anchors(sums: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every possible anchor of a text, and numbers that are smallest where the anchor is chosen."""
    anchors = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[: len(sums) - ANCHOR])
    # The lower bits hold the place, so that the first of equal anchors wins.
    return anchors, (anchors & ~np.uint64(2**28 - 1)) | np.arange(len(anchors), dtype=np.uint64)


def fragments(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The fragments of texts that stand behind each other in ``data`` and end at ``ends``.

    Returns the first and last place of each fragment, its anchor's hash and a hash of its text.
    """
    sums, inverses = polynomial_sums(data)
    span = length - ANCHOR + 1
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    anchors, least = ranked_anchors(sums, inverses)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(data) - length + 1
    least = np.minimum(least[:n], least[span - width : span - width + n])
    at = (least & np.uint64(2**28 - 1)).astype(np.int64)
    owner = np.searchsorted(ends, np.arange(n), side="right")
    valid = np.arange(n) + length <= ends[owner]
    begins = np.flatnonzero(valid & (np.diff(at, prepend=-1) != 0) | valid & ~np.concatenate([[False], valid[:-1]]))
    stops = np.flatnonzero(valid & (np.diff(at, append=-1) != 0) | valid & ~np.concatenate([valid[1:], [False]]))
    text = (sums[stops + length] - sums[begins]) * inverses[begins]
    return begins, stops, anchors[at[begins]].view(np.int64), mixed(text).view(np.int64)


def slices(data: bytes, length: int, n: int) -> Iterator[tuple[int, int, bytes]]:
    """The text of one fragment cut into up to ``n`` slices: number of the slice, its first place, its text.

    Places are dealt by their distance from the anchor, which equal passages have in common, so they
    fall into slices of the same number. If there are more slices than distances, each holds one
    passage, and the passages of one distance are dealt by their hash.
    """
    at = int(np.argmin(ranked_anchors(*polynomial_sums(data[:length]))[1]))
    distances = length - ANCHOR + 1
    width = -(-distances // n)
    dealt = -(-n // distances)
    # Place p has the distance at - p; the last place of a slice has the smallest one.
    first = 0
    while first <= len(data) - length:
        number = (at - first) // width
        last = min(at - number * width, len(data) - length)
        text = data[first : last + length]
        yield number * dealt + (zlib.crc32(text) % dealt if dealt > 1 else 0), first, text
        first = last + 1


def passages(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place with ``length`` bytes to come: its text's number, its position, the hash of these bytes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    sums, inverses = polynomial_sums(b"".join(texts))
    n_places = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), n_places)
    place = np.arange(len(owner)) - (np.cumsum(n_places) - n_places)[owner]
    at = (np.cumsum(sizes) - sizes)[owner] + place
    return owner, place, mixed((sums[at + length] - sums[at]) * inverses[at]).view(np.int64)


def repeated_runs(texts: list[bytes], anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose passage also starts elsewhere in ``texts``: text number, first and last place."""
    owner, place, passage = passages(texts, length)
    order = np.argsort(passage)
    same = (np.diff(passage[order]) == 0) & (np.diff(anchors[owner[order]]) == 0)
    shared = np.zeros(len(order) + 1, bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    # A run ends with its text; the last entry closes the last run.
    begins_text = np.append(place == 0, True)
    first = np.flatnonzero(shared & (begins_text | ~np.roll(shared, 1)))
    last = np.flatnonzero(shared[:-1] & (begins_text[1:] | ~shared[1:]))
    return owner[first], place[first], place[last]


FRAGMENTS = "content binary, anchor long, piece long, first int, last int"
RANGES = "anchor long, piece long, from int, to int"
PIECES = "anchor long, piece long, slice int, start int, data binary"
TEXTS = "doc_id long, content binary, packed binary"


def packed_texts(documents: DataFrame) -> DataFrame:
    """The texts as UTF-8 bytes, compressed for their way between executors, with a digest; a null text is empty."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            batch["packed"] = [packer.compress(text.encode()) for text in batch.pop("text")]
            yield batch

    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select("doc_id", F.unhex(F.md5(text)).alias("content"), text).mapInPandas(pack, TEXTS)


def _written(table: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def shared_fragments(documents: DataFrame, length: int) -> DataFrame:
    """The fragments of all texts whose anchor another fragment has too (and a few more, by chance)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in batches_of(texts):
                data = [t.encode() for t in texts[part]]
                ends = np.cumsum([len(d) for d in data])
                begins, stops, anchors, pieces = fragments(b"".join(data), ends, length)
                owner = np.searchsorted(ends, begins, side="right")
                offset = (ends - [len(d) for d in data])[owner] if len(owner) else owner
                yield pd.DataFrame(
                    {"content": batch["content"].to_numpy()[part][owner], "anchor": anchors, "piece": pieces, "first": begins - offset, "last": stops - offset}
                )

    texts = documents.select(F.unhex(F.md5("text")).alias("content"), "text").where(F.octet_length("text") >= length)
    # Most anchors stand alone. A count by a short hash tells which, before whole rows are shuffled; for
    # that the texts are cut twice, which costs less than storing all fragments.
    pieces = texts.mapInPandas(cut, FRAGMENTS).withColumn("short", F.hash("anchor"))
    common = pieces.groupBy("short").agg(F.count("*").alias("n")).where("n > 1").select("short")
    return _written(pieces.join(_written(common, "anchors"), "short", "left_semi").drop("short"), "fragments")


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each distinct text with repeated passages: its digest and the ranges of their places."""
    pieces = shared_fragments(documents, length)
    alike = pieces.groupBy("anchor", "piece").agg(
        F.count("*").alias("n"), F.min(F.struct("content", "first", "last")).alias("example")
    )
    several = alike.withColumn("variants", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1 OR variants > 1")
    variants = _written(several, "variants")
    whole = variants.where("n > 1").select("anchor", "piece", F.lit(0).alias("from"), (F.col("example.last") - F.col("example.first")).alias("to"))

    differing = variants.where("variants > 1").select("anchor", "piece", "variants", "example.*")
    task_fragments = TASK_FRAGMENTS
    n_tasks = differing.count() // task_fragments + 1
    wanted = differing.groupBy("content").agg(F.collect_list(F.struct("anchor", "piece", "variants", "first", "last")).alias("wanted"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        frame = lambda rows: pd.DataFrame(rows, columns=["anchor", "piece", "slice", "start", "data"])
        for batch in batches:
            rows = []
            for packed, wanted in zip(batch["packed"], batch["wanted"]):
                data = unpacker.decompress(packed)
                for w in wanted:
                    text = data[w["first"] : w["last"] + length]
                    n = -(-w["variants"] // task_fragments)
                    parts = slices(text, length, n) if n > 1 else [(0, 0, text)]
                    rows += [(w["anchor"], w["piece"], *part) for part in parts]
                if len(rows) > task_fragments:
                    yield frame(rows)
                    rows = []
            yield frame(rows)

    # Equal texts are read once.
    once = packed_texts(documents).select("content", "packed").dropDuplicates(["content"])
    with_text = once.join(wanted, "content").select("packed", "wanted").mapInPandas(take, PIECES)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        owner, first, last = repeated_runs(rows["data"].tolist(), rows["anchor"].to_numpy(), length)
        start = rows["start"].to_numpy()[owner]
        return rows[["anchor", "piece"]].iloc[owner].assign(**{"from": start + first, "to": start + last})

    task = F.pmod(F.xxhash64("anchor", "slice"), F.lit(n_tasks)).alias("task")
    partly = with_text.select(task, "anchor", "piece", "start", "data").groupBy("task").applyInPandas(compare, RANGES)
    ranges = whole.union(partly)
    placed = pieces.select("content", "anchor", "piece", "first").join(ranges, ["anchor", "piece"])
    return placed.select("content", F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")).alias("range")).groupBy(
        "content"
    ).agg(F.collect_set("range").alias("ranges"))


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``documents``: what is left when every repeated passage is taken out.

    All occurrences go, the first too. ``kept`` holds the remaining bytes of the UTF-8 text,
    ``n_removed`` counts the others and ``n_spans`` the runs they form. A null text is empty. Rows that
    share a doc_id are texts of their own, so equal ones are removed whole.
    """
    ranges = repeated_ranges(documents, length)

    def take_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, found in zip(batch["packed"], batch["ranges"]):
                data = np.frombuffer(unpacker.decompress(packed), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                for r in found if found is not None else ():
                    depth[r["first"]] += 1
                    depth[r["last"] + length] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            kept = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)
            kept.insert(0, "doc_id", batch["doc_id"])
            yield kept

    return packed_texts(documents).join(ranges, "content", "left").select("doc_id", "packed", "ranges").mapInPandas(take_out, KEPT)
