"""Tables that later runs find, read and change.

A stored table lies in parts, such as a month of sales. A change writes new files for
the parts that it touches and then adds their folders to the table's log, in one small
file. Readers take the folders that the log names last, so they never see half a change,
and a run that fails before its log entry leaves the table as it was. Files are only
added; folders that the log no longer names can be expired when nobody reads them. One
run at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.tables import create_table

PART = "_part"
LOG = "version long, part string, folder string, replaces boolean"


class StoredTable:
    """The table at ``path``, created empty if there is none."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        create_table(spark, f"{self.path}/log", LOG)

    def _log(self, until: int | None = None) -> DataFrame:
        log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        return log if until is None else log.where(F.col("version") <= until)

    def version(self) -> int:
        """How many changes the table has seen."""
        return self._log().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def folders(self, parts: Collection[str] | None = None, until: int | None = None) -> list[str]:
        """The folders that hold the table's rows, or those of some parts, after version ``until``."""
        replaced = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("part"))
        rows = (self._log(until).withColumn("since", replaced)
                .where((F.col("version") >= F.coalesce("since", F.lit(0))) & F.col("folder").isNotNull()))
        if parts is not None:
            rows = rows.where(F.col("part").isin(list(parts)))
        return [f"{self.path}/{r['folder']}" for r in rows.orderBy("version", "part").collect()]

    def read(self, parts: Collection[str] | None = None, until: int | None = None) -> DataFrame:
        """The table's rows, or those of some parts, now or as version ``until`` left them."""
        folders = self.folders(parts, until)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, part: Column, added: Collection[str] = (),
              emptied: Collection[str] = (), version: int | None = None) -> None:
        """Replace the parts in which ``rows`` lie, as one change.

        Parts named in ``added`` keep their rows and get more; those in ``emptied`` lose
        all rows unless ``rows`` has new ones. Part names are short plain words or dates.
        Callers who number their changes pass ``version``, higher each time; a change that
        the table has seen already is left out.
        """
        seen = self.version()
        if version is not None and version <= seen:
            return
        version = version or seen + 1
        folder = f"data/{version:08d}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names, part.alias(PART)).write.partitionBy(PART).parquet(
            f"{self.path}/{folder}")
        # The files' folders name the parts, so the rows need not be read again.
        files = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").inputFiles()
        names = {file.split("/")[-2].removeprefix(f"{PART}=") for file in files}
        entries = [(version, name, f"{folder}/{PART}={name}", name not in added) for name in names]
        entries += [(version, name, None, True) for name in set(emptied) - names]
        if entries:
            self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(
                f"{self.path}/log")

    def bring_to(self, rows: DataFrame, part: Column) -> set[str]:
        """Make the table hold exactly ``rows``, which are distinct; return the parts rewritten.

        Parts are compared by row count and 128 bits of row hashes. If all are equal,
        nothing is written.
        """
        if not self.version():
            self.write(rows, part)
            return set()
        columns = [F.col(c) for c in self.schema.names]
        summary = [F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("a"),
                   F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("b")]
        new, old = (df.groupBy(part.alias(PART)).agg(*summary) for df in (rows, self.read()))
        differs = reduce(lambda x, y: x | y, [~new[c].eqNullSafe(old[c]) for c in "nab"])
        touched = {r[0] for r in new.join(old, new[PART] == old[PART], "full").where(differs)
                   .select(F.coalesce(new[PART], old[PART])).collect()}
        if touched:
            self.write(rows.where(part.isin(list(touched))), part, emptied=touched)
        return touched
