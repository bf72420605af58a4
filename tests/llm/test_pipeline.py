import pytest

import corpus_pipeline
from lendwatch.llm import queries
from lendwatch.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    generate_text,
    read_rows,
)


def test_output_excludes_toxic_duplicate_and_contaminated_documents(
    spark, sample_dir, tmp_path
):
    def collect_doc_ids(job, condition):
        return {
            row.doc_id for row in job(spark, sample_dir).filter(condition).collect()
        }

    corpus_pipeline.main([sample_dir, f"{tmp_path}/tokens"])
    token_rows = spark.read.parquet(f"{tmp_path}/tokens").collect()
    output_ids = {row.doc_id for row in token_rows}
    flagged_ids = collect_doc_ids(
        queries.document_toxicity, "predicted = 1"
    ) | collect_doc_ids(queries.benchmark_contamination, "contaminated")
    groups = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert flagged_ids and not output_ids & flagged_ids
    assert {row.component_id for row in groups} - flagged_ids <= output_ids
    assert len({row.fingerprint for row in groups if row.doc_id in output_ids}) == len(
        token_rows
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in token_rows)


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, empty):
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    # Synthetic documents: one toxic, one near-duplicate and one contaminated.
    injected_rows = [
        (20, f"{generate_text(20)} stupid idiot moron"),
        (21, f"{LONG_TEXT} more"),
        (22, f"{generate_text(22)} {benchmark_text}"),
    ]
    docs = make_documents(spark, [] if empty else EDGE_CASE_ROWS + injected_rows)
    expected_ids_by_stage = [
        [1, 2, 3, 4, None, None, 6, 6, 7, 7, 21, 22],
        [1, 3, 4, None, 6, 7, 7, 21, 22],
        [1, 4, None, 6, 7, 7, 22],
        [1, 4, None, 6, 7, 7],
        [1, 4, None, 6, 7, 7],
    ]
    input_dtypes = docs.dtypes
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        assert sorted_rows(docs.select("doc_id").collect()) == sorted_rows(
            zip([] if empty else expected_ids)
        )
