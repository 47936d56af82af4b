"""Turn a document collection into packed training sequences.

Documents of poor quality go, of similar documents one stays, benchmark
passages are cut out, secrets are masked, and what is left is packed into
sequences of 2,048 tokens. Each stage reads the table that the stage before it
wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clustermart.llm.common import stored
from clustermart.llm.decontamination import remove_leaks
from clustermart.llm.packing import pack_documents
from clustermart.llm.quality import keep_good
from clustermart.llm.secrets import mask_secrets
from clustermart.llm.similar import keep_one_of_each
from clustermart.session import table_path


#: Texts that Spark hands to a Python worker at once; each of them is held on both sides meanwhile.
TEXTS_PER_BATCH = 1_000


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size, so that long texts don't fill the executors' memory."""
    spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier and their site's record judge to be of poor quality."""
    _use_small_batches(spark)
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles are similar."""
    _use_small_batches(spark)
    return keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that hold little else."""
    _use_small_batches(spark)
    return remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and other secret strings in the texts."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    _use_small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("n-gram Jaccard join", remove_similar),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    batch = spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_SETTING, batch)
    return docs
