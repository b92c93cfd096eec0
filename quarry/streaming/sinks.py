"""Durable, replay-safe sinks and runners for streaming queries."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.latest import latest_per_key

BATCH_COLUMN = "batch_id"
_BATCH = re.compile(r"^batch-(\d+)-([0-9a-f]+)-[0-9a-f]+$")
_FOLDED = re.compile(r"^folded-(\d+)-[0-9a-f]+$")


class UpdateLog:
    """The changing result of an aggregating stream, kept as one folder per micro-batch.

    Each micro-batch in update mode carries the new value of every group
    it changed.  ``write`` stores those rows under the batch's number and
    the id of the streaming query; a batch that Spark replays after a
    failure finds its folder already committed and is run without being
    written, so each batch lands exactly once.  A query that starts on a new
    checkpoint numbers its batches from 0 again, so it may not continue the
    log of another query.
    ``read`` keeps, for each key, the row of the newest batch.  Writing
    costs the size of the micro-batch, whatever the size of the result;
    ``fold`` writes the current result as one folder so that reads start
    from it instead of from the first batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _committed(self, pattern: re.Pattern = _BATCH, names: str = "*") -> dict[int, str]:
        """Committed folders called like ``names`` and matching ``pattern``, by batch number."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return {}
        found = {}
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, names)):
            m = pattern.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found[int(m.group(1))] = status.getPath().toString()
        return found

    def refuse_other_query(self, query_id: str) -> None:
        """Raise if the log holds batches of a query with another checkpoint."""
        others = {p for p in self._committed().values() if f"-{query_id}-" not in p}
        if others:
            raise ValueError(f"{self.path} was written under another checkpoint; start a new table")

    def write(self, batch: DataFrame, batch_id: int, query_id: str = "0") -> None:
        if self._committed(names=f"batch-{batch_id:012d}-{query_id}-*"):
            # Spark needs the batch to run, or its state would lack a version.
            batch.write.format("noop").mode("overwrite").save()
            return
        # A fresh folder per attempt: an attempt that died part way is left
        # uncommitted and ignored, never overwritten.
        target = f"{self.path}/batch-{batch_id:012d}-{query_id}-{uuid.uuid4().hex}"
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        tagged.write.mode("errorifexists").parquet(target)

    def _live(self) -> tuple[list[str], int]:
        """Folders a read needs: the newest fold and the batches after it."""
        folds = self._committed(_FOLDED)
        upto = max(folds) if folds else -1
        paths = [p for b, p in self._committed().items() if b > upto]
        if folds:
            paths.append(folds[upto])
        return paths, upto

    def _latest(self, paths: list[str]) -> DataFrame:
        return latest_per_key(self.spark.read.parquet(*paths), self.keys, BATCH_COLUMN)

    def read(self, empty: DataFrame) -> DataFrame:
        paths, _ = self._live()
        if not paths:
            return empty
        return self._latest(paths).select(*empty.columns)

    def fold(self) -> None:
        """Write the current result as one folder, so reads skip the batches before it.

        The fold keeps each row's batch number, so batches written later still
        replace its rows.  Folding twice, or a fold that dies part way,
        changes nothing that a read sees.
        """
        paths, upto = self._live()
        batches = [b for b in self._committed() if b > upto]
        if not batches:
            return
        target = f"{self.path}/folded-{max(batches):012d}-{uuid.uuid4().hex}"
        self._latest(paths).write.mode("errorifexists").parquet(target)


EVENT_TIME = "_event_time"


def drop_repeats_within(df: DataFrame, keys: Sequence[str], time_col: str, lateness: str) -> DataFrame:
    """Drop repeated ``keys`` seen within ``lateness`` of the newest ``time_col``; state stays bounded.

    Watermarks need a zoned timestamp, so a zoned copy of the stored
    wall-clock time (read in the session's zone) carries the watermark and
    is dropped afterwards.  Rows older than the watermark are dropped too.
    """
    timed = df.withColumn(EVENT_TIME, F.col(time_col).cast("timestamp")).withWatermark(EVENT_TIME, lateness)
    return timed.dropDuplicatesWithinWatermark(list(keys)).drop(EVENT_TIME)


def file_limit(max_files_per_trigger: int | None) -> dict[str, int]:
    """Source options for a limit on the files of one micro-batch; none by default."""
    return {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB instead of executor memory.

    A state store that the session names itself is left as it is, and a
    query that continues from a checkpoint keeps the store it began with.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark keeps in a streaming query's checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"].replace("-", "")


def update_sink(log: UpdateLog, checkpoint_dir: str | None = None, fold_every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's changed groups to ``log``.

    Every ``fold_every`` batches the log is folded, so a read never has to
    combine more than that many batch folders with the newest fold.
    """

    started = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not started:
            started.append(query_id(log.spark, checkpoint_dir) if checkpoint_dir else "0")
            log.refuse_other_query(started[0])
        log.write(batch, batch_id, started[0])
        if fold_every > 0 and batch_id % fold_every == fold_every - 1:
            log.fold()

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, surfacing its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
