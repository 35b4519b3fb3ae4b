"""Pipeline that transforms a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory of corpus tables, including the labelled documents used to train the
classifiers and the benchmark that must not leak into the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm import queries
from tonemill.llm.decontamination import drop_contaminated
from tonemill.llm.near_duplicates import drop_near_duplicates
from tonemill.llm.packing import pack
from tonemill.llm.quality import drop_low_quality
from tonemill.llm.toxicity import drop_toxic
from tonemill.runtime import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_FROM)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as an empty string."""
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.GOOD_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since answers often appear near a match."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(queries.sequence_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet.

    Filter stages preserve all input columns. An empty corpus produces an empty result.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
