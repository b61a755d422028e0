"""Tables that grow together, one batch at a time.

A batch writes its rows to a folder of its own in every table. Then one small file
records the batch as complete, and from that moment readers see its rows in
all tables at once. A run that stops before this leaves folders that nobody reads,
and the next run does the batch again. Nothing is overwritten or deleted.

One run may add to a store at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.session import run_id

_COMPLETE = T.StructType([T.StructField("batch", T.StringType())])


class BatchStore:
    """The tables under ``root``, given by their names and schemas."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]):
        self.spark = spark
        self.root = root
        self.schemas = schemas

    def batches(self) -> list[str]:
        """Names of the complete batches, oldest first: one short text per run that added rows."""
        try:
            rows = self.spark.read.schema(_COMPLETE).parquet(f"{self.root}/complete/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r.batch for r in rows)

    def read(self, table: str, last: int | None = None) -> DataFrame:
        """All rows of the complete batches, or of the ``last`` ones."""
        batches = self.batches()
        paths = [f"{self.root}/{table}/{batch}" for batch in batches[-last if last else 0 :]]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def add(self, tables: Mapping[str, DataFrame]) -> str:
        """Write one batch to all tables, then make it visible; returns its name."""
        if tables.keys() != self.schemas.keys():
            raise ValueError(f"a batch needs rows for {sorted(self.schemas)}, not {sorted(tables)}")
        batch = run_id()
        for name, rows in tables.items():
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name]]
            rows.select(*columns).write.parquet(f"{self.root}/{name}/{batch}")
        self.spark.createDataFrame([(batch,)], _COMPLETE).coalesce(1).write.parquet(f"{self.root}/complete/{batch}")
        return batch
