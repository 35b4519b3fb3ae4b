"""Predefined corpus queries over a folder of tables, each of the form ``query(spark, folder)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tonemill.llm import chat
from tonemill.llm.decontamination import find_contamination
from tonemill.llm.language import fit_languages, identify_language
from tonemill.llm.main_text import extract_main_text
from tonemill.llm.near_duplicates import near_duplicate_groups
from tonemill.llm.neighbours import nearest_neighbours
from tonemill.llm.packing import PackingSettings, pack
from tonemill.llm.quality import QualityModel, fit_quality, score_quality
from tonemill.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from tonemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tonemill.llm.web_archive import WebArchive
from tonemill.runtime import scratch_folder, union_all

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

GOOD_FROM, TOXIC_FROM = 0.7, 0.5
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    scored = score_quality(
        table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return _select_predictions(scored, "quality", GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    scored = score_toxicity(
        table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return _select_predictions(scored, "toxicity", TOXIC_FROM)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(~_is_held_out("language")))
    return identify_language(documents, model).select(
        "doc_id",
        _is_held_out("language"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "ambiguous",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    overlap = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate and markup."""
    extracted = extract_main_text(table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read each back through the capture index and return its metadata."""
    pages = table(spark, folder, "pages")
    archive = WebArchive(spark, scratch_folder(spark, "archive"))
    archive.write(pages, datetime.now(timezone.utc))
    n_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    records = archive.fetch(pages)
    return records.select(
        "page_id", n_bytes, "payload_digest", "record_type", "refers_to"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token training sequence."""
    return pack(sequence_pieces(table(spark, folder, "documents")).drop("ids"))


def chat_digests(
    conversations: DataFrame, settings: chat.ChatSettings = chat.ChatSettings()
) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and targets.

    Digests that match those of the input show that formatting lost no data and duplicated no
    training targets. Hashing needs the full text in a single value, so unlike the formatting
    itself, this check collects each conversation into one row.
    """
    windows = chat.build_chat_windows(conversations, settings)
    sorted_windows = sort_array(
        collect_list(struct("first_turn", "text", "n_repeated", "loss_spans"))
    )
    turns = transform("windows", lambda w: chat.parse_new_turns(w.text, w.n_repeated))
    targets = transform("windows", lambda w: chat.targets(w.text, w.loss_spans))
    # Aggregate separately so that only the windows of segmented conversations are reshuffled.
    subsets = windows.where(~col("segmented")), windows.where("segmented")
    grouped = union_all(
        df.groupBy("conv_id").agg(sorted_windows.alias("windows")) for df in subsets
    )
    parsed = grouped.select(
        "conv_id",
        flatten(turns).alias("turns"),
        flatten(targets).alias("targets"),
        length(array_join("windows.text", "")).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(array_join("targets", "")).cast("long").alias("loss_chars"),
        sha2(array_join("targets", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on a folder's documents, excluding held-out labels."""
    labels = table(spark, folder, "labels").where(~_is_held_out("quality"))
    return fit_quality(table(spark, folder, "documents"), labels)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on a folder's documents, excluding held-out labels."""
    labels = table(spark, folder, "labels").where(~_is_held_out("toxicity"))
    return fit_toxicity(table(spark, folder, "documents"), labels)


def sequence_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of token ids using the default tokenizer and sequence length."""
    tokenizer_path = get_tokenizer_path(TOKENIZER)
    return tokenize_into_chunks(
        documents, tokenizer_path, PackingSettings.max_tokens, END_OF_DOCUMENT
    )


def _is_held_out(task: str) -> Column:
    """Return a boolean column that flags documents in the task's held-out fold."""
    fold, n_folds = {"quality": (2, 4), "toxicity": (0, 5), "language": (1, 3)}[task]
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _select_predictions(scored: DataFrame, task: str, threshold: float) -> DataFrame:
    predicted = (col(task) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(task), col(task).alias("score"), predicted
    )
