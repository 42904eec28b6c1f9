"""Reading the text tables and storing intermediate results of the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_root

#: Characters that separate words, as a character class shared by Java's and Python's patterns.
SPACE = "[\\x20\\x09-\\x0D]"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, where no executor's loss can reach it."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def words_of(text: Column) -> Column:
    """The words of a text, unchanged: runs of anything but ASCII white space. NULL has none."""
    spaced = F.coalesce(text, F.lit(""))
    for character in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def smallest_hashes(frame: DataFrame, id_col: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest hashes of their ids, or all if there are fewer.

    Hashes are spread evenly, so a bound that about twice as many rows pass is known from the number of rows. Only
    those are sorted, however large the table is. Should very many rows share few ids, fewer than ``most`` may pass.
    """
    share = 2 * most / max(frame.count(), 1)
    place = F.xxhash64(id_col)
    passed = frame.where(place < int((share - 0.5) * 2**64)) if share < 1 else frame
    return passed.orderBy(place, *frame.columns).limit(most)
