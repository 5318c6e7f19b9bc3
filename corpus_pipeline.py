"""From raw documents to token files.

Each stage takes the documents that the one before it kept; the last one
writes their tokens and returns where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propline.llm.decontamination import drop_contaminated
from propline.llm.files import output_folder
from propline.llm.mixing import mix_documents
from propline.llm.quality import drop_low_quality
from propline.llm.simhash import drop_near_duplicates
from propline.llm.token_files import encode_documents
from propline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark items make up a twentieth of, or more, go."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources are cut or repeated to their target weights; texts aren't cut up for shards."""
    return mix_documents(docs, shard_col=None)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokens go to bit-packed files."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order; what each returns is written to a folder of this
    run, which the next one reads."""
    docs, folder = read_table(spark, root, "documents"), output_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
