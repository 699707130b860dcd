"""Tables that micro-batches keep current, split by key into hash buckets.

A batch reads and rewrites only the buckets that hold its keys; the table's log
(see ``ledgerline.sources.stored``) names the folder of each bucket's rows, so neither
old versions nor other buckets are listed or scanned. A batch is one change of the
table, numbered like the batch: replayed after a failure, it is applied once.

The number of buckets is chosen when the table is created and stored with it. One
bucket should fit one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.stored import StoredTable

BYTES_PER_BUCKET = 512 << 20
LEAST_BUCKETS = 8


def buckets_for(source: DataFrame) -> int:
    """Buckets for a table about as large as the files behind ``source``."""
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(LEAST_BUCKETS, -(-int(str(size)) // BYTES_PER_BUCKET))


class BucketTable:
    """The table at ``path``, created empty with ``buckets`` buckets if there is none."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int):
        self.table = StoredTable(spark, path, schema)
        layout = f"{self.table.path}/layout"
        spark.range(buckets, buckets + 1, numPartitions=1).write.mode("ignore").parquet(layout)
        self.buckets = spark.read.schema("id long").parquet(layout).first()[0]
        self.bucket = F.pmod(F.hash(key), F.lit(self.buckets)).cast("string")

    def read(self) -> DataFrame:
        return self.table.read()

    def touched(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The rows that the buckets of ``new``'s keys held before a batch."""
        names = [row[0] for row in new.select(self.bucket).distinct().collect()]
        return self.table.read(names, until=batch_id)

    def upsert(self, new: DataFrame, batch_id: int,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Apply a batch to the buckets that hold keys of ``new``.

        ``merge`` gets the new rows and the stored rows of those buckets and returns
        all rows that the buckets hold from now on, at least one for each new key.
        """
        if self.table.version() <= batch_id:
            rows = merge(new, self.touched(new, batch_id)).select(self.table.schema.names)
            self.table.write(rows.repartition(self.bucket), self.bucket, version=batch_id + 1)
