"""Intermediate tables in the folder that the cluster shares, and their schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for intermediate tables in the folder that the whole cluster shares."""
    return f"{checkpoint_root(spark)}/marquee-llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the table's
    real size, from which it decides by itself whether a join may broadcast it.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def widened(frame: DataFrame, name: str, kind: str) -> T.StructType:
    """The table's schema with one more column, whose type is given in SQL."""
    return T.StructType([*frame.schema.fields, T.StructField(name, T.DataType.fromDDL(kind))])


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if the table has such a column already."""
    while wanted.lower() in map(str.lower, frame.columns):
        wanted += "_"
    return wanted


def numbered(frame: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows with their place in ``order``, from 1, in a new column of type long.

    Many tasks sort a range of the rows each. Only their numbers of rows meet in one place.
    """
    part, place = free_name(frame, "part"), free_name(frame, "place")
    number = F.monotonically_increasing_id()  # its lower 33 bits count the rows of a partition
    ranges = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumns({part: F.shiftright(number, 33), place: number.bitwiseAND((1 << 33) - 1) + 1}), "ranges")
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(part).agg(F.count("*").alias("n")).select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(name))
    return ranges.join(sizes, part).withColumn(name, F.col(name) + F.col(place)).select(*frame.columns, name)


#: Rows of 64 bits that sum up a table's keys.
SUMMARY_ROWS = 1 << 17


def split_by_key(frame: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``keys``, and those whose key certainly isn't.

    Only the former need to be shuffled for a join with the keys' table. The keys, of type
    long, are summed up in a bitmap of 1 MB, whatever their number. With very many keys
    it lets more rows through, but never holds one back.
    """
    word, bits = free_name(frame, "word"), free_name(frame, "bits")

    def slot(column: str) -> tuple[Column, Column]:
        place = F.pmod(F.coalesce(column, F.lit(0)), F.lit(SUMMARY_ROWS * 64))
        return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))

    own_word, own_bit = slot(keys.columns[0])
    summary = keys.select(own_word.alias(word), own_bit.alias(bits)).groupBy(word).agg(F.bit_or(bits).alias(bits))
    wanted, bit = slot(key)
    found = frame.withColumn(word, wanted).join(F.broadcast(summary), word, "left")
    hit = F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False))
    return found.filter(hit).select(*frame.columns), found.filter(~hit).select(*frame.columns)
