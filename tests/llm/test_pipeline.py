import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows
from tonemill.llm import queries
from tonemill.runtime import create_small_dataframe

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = (
    "toxicity quality attention kept component_id spans n_words length offset"
)


@pytest.fixture(scope="module")
def survivors(spark, sample_tables):
    """Return the sample documents that pass every pipeline stage, joined with their labels."""
    packed_df = corpus_pipeline.run(spark, sample_tables)
    documents_df = queries.table(spark, sample_tables, "documents").join(
        packed_df, "doc_id", "semi"
    )
    return documents_df.join(
        queries.table(spark, sample_tables, "labels"), "doc_id", "left"
    )


def test_pipeline_keeps_most_clean_documents_and_drops_nearly_all_others(
    spark, sample_tables, survivors
):
    labels_df = queries.table(spark, sample_tables, "labels")
    is_clean = "quality = 1 and toxic = 0"
    for condition, min_rate, max_rate in (
        (is_clean, 0.7, 1),
        (f"not ({is_clean})", 0, 0.03),
    ):
        assert (
            min_rate
            <= survivors.where(condition).count() / labels_df.where(condition).count()
            <= max_rate
        )
    contaminated_df = queries.benchmark_overlap(spark, sample_tables).where(
        "contaminated"
    )
    assert survivors.join(contaminated_df, "doc_id").isEmpty()
    assert survivors.select("text").distinct().count() == survivors.count()


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_drops_target_document_and_handles_edge_cases(
    spark, sample_tables, survivors, name
):
    clean_texts = [
        text
        for (text,) in rows(survivors.where("n_chars > 2000 and quality = 1"), "text")
    ]
    benchmark_text = queries.table(spark, sample_tables, "benchmark").first().text
    # Synthetic test data: one document for each filter to reject.
    bad_text_by_stage = {
        "toxicity": f"{clean_texts[1]} You stupid, worthless idiot.",
        "quality": "!! ".join(clean_texts[2].upper().split()),
        "near_duplicates": f"{clean_texts[0]} and so on",
        "decontamination": f"{clean_texts[3]} {benchmark_text}",
    }
    texts = [
        clean_texts[0],
        " ".join(clean_texts[4:9] * 60),
        *bad_text_by_stage.values(),
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [(k, text, None, None, None) for k, text in enumerate(texts)]
    input_rows += [input_rows[0], (None, clean_texts[9], None, None, None)]
    documents_df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, queries.SCHEMAS["documents"]),
        CONFLICTING_COLUMNS,
    )

    result_df = STAGES[name](spark, documents_df, sample_tables)
    retained_ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert retained_ids.count(0) >= 2 and {1, None} <= set(retained_ids)
    assert {
        stage for k, stage in enumerate(bad_text_by_stage, 2) if k not in retained_ids
    } == {name} & set(bad_text_by_stage)
    if name in bad_text_by_stage:
        assert result_df.dtypes == documents_df.dtypes
    assert STAGES[name](spark, documents_df.limit(0), sample_tables).collect() == []
