"""From raw documents to a training order: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the other tables
(``labels``, ``benchmark``), and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import free_name, stored
from changelake.llm.decontamination import drop_contaminated
from changelake.llm.mixing import training_order, word_count
from changelake.llm.near_duplicates import keep_one_per_group
from changelake.llm.personal_data import redact_personal_data
from changelake.llm.text_quality import fit_likeness, fit_toxicity, judge_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are not toxic."""
    verdict = free_name(docs, "verdict")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = judge_quality(docs, fit_likeness(docs, labels), result=verdict, toxicity=fit_toxicity(docs, labels))
    return judged.where(F.col(verdict)["kept"]).drop(verdict)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per repetition of each document that the mix of sources takes, in training order."""
    return training_order(docs, word_count(F.col("text")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_people),
    ("source mix", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
