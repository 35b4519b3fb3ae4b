"""Bin-pack document chunks into as few training sequences as possible, without splitting any.

A single packing plan covers the whole corpus. It is built from the histogram of chunk lengths,
which has at most ``max_tokens`` rows, and assigns a position to the n-th chunk of each length. The
chunks stay on the executors, where they are ranked within each length and joined to the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonemill.errors import UsageError
from tonemill.llm.frames import temp_column_name, with_struct_fields
from tonemill.llm.linear_grouping import Placement, plan_packing
from tonemill.runtime import collect_at_most, materialise, create_small_dataframe

_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class PackingSettings:
    """Chunks over ``large_share`` of a sequence are rounded to at most ``n_groups`` lengths."""

    max_tokens: int = 2048
    large_share: float = 0.25
    n_groups: int = 256


def pack(chunks: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks in a sequence are contiguous from offset 0. Existing ``sequence_id`` and ``offset``
    columns are replaced; other columns pass through. Chunks of equal length are assigned by
    ``doc_id`` and ``piece``, so within a session the result is independent of input partitioning.
    Duplicate rows each get their own position. Raises ``UsageError`` if a length is null or outside
    1 to ``max_tokens``; ``tokenize_into_chunks`` never produces such lengths.
    """
    spark = chunks.sparkSession
    temp_column = temp_column_name()
    chunks = materialise(chunks, "pieces")
    histogram = _histogram(chunks, settings.max_tokens)
    large_threshold = int(settings.large_share * settings.max_tokens)
    plan = plan_packing(
        histogram, settings.max_tokens, large_threshold, settings.n_groups
    )
    plan_df = create_small_dataframe(
        spark, plan, ", ".join(f"{name} long" for name in Placement._fields)
    )

    keyed = chunks.select("doc_id", "piece", "length", struct("*").alias(temp_column))
    index = col("rank") - col("first_rank")
    joined = _rank_within_length(keyed, histogram).join(broadcast(plan_df), "length")
    position = struct(
        (col("first_bin") + expr("(rank - first_rank) div per_bin")).alias(
            "sequence_id"
        ),
        (col("offset") + index % col("per_bin") * col("length")).alias("offset"),
    )
    joined = joined.where(index.between(0, col("n_items") - 1))
    return with_struct_fields(
        joined.select(f"{temp_column}.*", position.alias(temp_column)), col(temp_column)
    ).drop(temp_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks' token ``ids`` into (sequence_id, ids, offsets, doc_ids) rows."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _histogram(chunks: DataFrame, max_tokens: int) -> dict[int, int]:
    length = when(col("length").between(1, max_tokens), col("length"))
    counts = collect_at_most(chunks.groupBy(length).count(), max_tokens + 1, "lengths")
    histogram = dict(zip(*counts.to_pydict().values()))
    if None in histogram:
        raise UsageError(
            f"{histogram[None]:,} pieces have no length from 1 to {max_tokens}"
        )
    return histogram


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting common lengths to avoid skew.

    There is at most one salt bucket per distinct length, plus a few per shuffle partition.
    """
    spark = chunks.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = sum(histogram.values()) // (_BUCKETS_PER_PARTITION * n_partitions) + 1
    buckets_per_length = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    buckets_per_length = create_small_dataframe(
        spark, buckets_per_length, "length long, n_lots long"
    )
    salted = chunks.join(broadcast(buckets_per_length), "length")
    salted = salted.withColumn("lot", pmod(xxhash64("doc_id", "piece"), "n_lots"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = (
        salted.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    ranked = salted.withColumn("within", local_rank).join(
        broadcast(offsets), ["length", "lot"]
    )
    return ranked.withColumn("rank", col("before") + col("within") - 1)
