"""Turns the document table into packed training sequences, one stored step after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import contamination, packing, quality, repeats, simhash
from quarry.llm.tables import read
from quarry.session import job_dir

#: Each step takes (spark, documents so far, folder of the raw tables) and returns what it keeps.
STAGES = [
    ("quality rules", quality.keep_good_documents),
    ("near-duplicates", simhash.keep_one_of_each_group),
    ("repeated passages", repeats.cut_repeated_passages),
    ("benchmark leaks", contamination.drop_contaminated_documents),
    ("packing", packing.pack_kept_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents of ``folder``; each one's result is written to the shared folder and read again."""
    documents = read(spark, folder, "documents")
    where = job_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        path = f"{where}/{number}"
        step(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
