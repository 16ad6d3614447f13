"""Exactly-once micro-batch output without a table format.

``BatchLog`` stores what each micro-batch produced in its own folder and then records a
commit marker naming it.  A batch replayed after a failure finds its marker and writes
nothing; readers see only committed batches.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.store import _FS


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._marker(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> None:
        if self.committed(batch_id):
            return
        location = f"{self.root}/data/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.parquet(location)
        self._fs.write_text(self._marker(batch_id), location)

    def locations(self) -> list[str]:
        return [self._fs.read_text(f"{self.root}/_commits/{name}").strip()
                for name in sorted(self._fs.list_files(f"{self.root}/_commits")) if not name.startswith(".")
                and ".tmp-" not in name]

    def read(self, schema) -> DataFrame:
        paths = self.locations()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
