"""Keyed tables kept up to date by a stream: a base snapshot and the changes since.

Micro-batches are grouped into epochs of ``merge_every``.  Each batch stores only its own
changes, in ``epoch=E/batch=B``.  The first batch of an epoch also stores the whole table as
it stood before it, under the number of the batch before.

So a read opens one base and at most ``merge_every`` changes however long the stream has
run, the table can be read as it stood after any batch, and a replayed batch overwrites its
own folders with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tessera.streaming.core import run_available, start_batches


def newest_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """For each key the row with the highest ``order`` (nulls lowest), combined before the shuffle."""
    rest = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(order)).alias("_newest"))
    return newest.select(*(F.col(c) if c in key else F.col("_newest")[c].alias(c) for c in rows.columns))


@dataclass(frozen=True)
class KeyedTable:
    """The newest row (by ``order``) of each ``key``.

    With ``split_by``, rows lie in ``splits`` folders by the hash of that column, so a batch can
    read only the folders of the values it touches.  Rows in which the boolean column
    ``removed`` is true delete their key.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    order: str
    merge_every: int = 20
    split_by: str | None = None
    splits: int = 64
    removed: str | None = None

    def split_of(self, value: Column | str) -> Column:
        """The folder number of a value of ``split_by``."""
        return F.pmod(F.hash(value), F.lit(self.splits)).cast("int")

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch; batches are numbered from 0 without gaps."""
        epoch, place = divmod(batch_id, self.merge_every)
        if epoch and place == 0:
            self._write(self.read(changes.sparkSession, batch_id - 1), epoch, batch_id - 1)
        self._write(newest_per_key(changes.select(*self.schema.names), self.key, self.order), epoch, batch_id)

    def _write(self, rows: DataFrame, epoch: int, batch_id: int) -> None:
        folder = f"{self.path}/epoch={epoch}/batch={batch_id}"
        if self.split_by is None:
            rows.write.mode("overwrite").parquet(folder)
        else:
            # Rebalancing gives each folder few files, and a large folder several writers.
            placed = rows.withColumn("split", self.split_of(self.split_by)).hint("rebalance", "split")
            placed.write.mode("overwrite").partitionBy("split").parquet(folder)

    def read(self, spark: SparkSession, batch_id: int | None = None, splits: Sequence[int] | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
        """The table as it stood after ``batch_id`` (by default the last batch; empty before batch 0).

        ``splits`` limits the read to those folders, ``columns`` to those columns; they must
        include the key and the order.
        """
        names = list(columns or self.schema.names)
        if batch_id is None:
            batch_id = self.last_batch(spark)
        if batch_id < 0:
            return spark.createDataFrame([], self.schema).select(*names)
        stored = StructType([*self.schema.fields]).add("batch", LongType())
        if self.split_by is not None:
            stored = stored.add("split", IntegerType())
        rows = spark.read.schema(stored).parquet(f"{self.path}/epoch={batch_id // self.merge_every}")
        rows = rows.where(F.col("batch") <= batch_id)
        if splits is not None:
            rows = rows.where(F.col("split").isin(list(splits)))
        newest = newest_per_key(rows.select(*names), self.key, self.order)
        return newest if self.removed is None else newest.where(~F.col(self.removed))

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch stored, found by listing two folders."""
        epoch = _newest_folder(spark, self.path, "epoch=")
        return _newest_folder(spark, f"{self.path}/epoch={epoch}", "batch=")


def _newest_folder(spark: SparkSession, folder: str, prefix: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = (f.getPath().getName() for f in found)
    return max(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def upsert(stream: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Bring ``table`` up to date with everything available on ``stream``.

    Keys may be null; rows whose order is null are ignored.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.store(batch.where(F.col(table.order).isNotNull()), batch_id)

    run_available(start_batches(stream, sink, checkpoint, "append"))
