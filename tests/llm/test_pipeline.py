from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def ids(docs_df: DataFrame) -> list:
    return [row.doc_id for row in docs_df.orderBy("doc_id").collect()]


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (doc_id, generate_text(doc_id, 60), "en", "web" if doc_id % 4 else "books")
        for doc_id in range(100, 300)
    ]
    # These documents are intentionally corrupted.
    corrupted_rows = [
        (doc_id, generate_text(doc_id, 60).replace(" ", "### "))
        for doc_id in range(10, 20)
    ]
    exact_duplicate = (300, generate_text(100, 60).capitalize())
    near_duplicate = (301, generate_text(101, 62))
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *clean_rows,
            *corrupted_rows,
            exact_duplicate,
            near_duplicate,
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in corrupted_rows[:5]
    ]
    make_labels_df(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")

    inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, docs_df, folder: stage(
            spark, inputs.setdefault(name, docs_df), folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert ids(inputs["exact_dedup"]) == [None, None, 4, 4, 4, 5, *range(100, 302)]
    assert ids(inputs["near_dedup"]) == [None, None, 4, 4, 5, *range(101, 302)]
    assert ids(inputs["source_mixing"]) == [None, None, 4, 4, 5, *range(101, 301)]
    assert 20 < inputs["packing"].count() < 200
    assert inputs["packing"].columns == docs_df.columns and to_multiset(
        inputs["packing"]
    ) <= to_multiset(inputs["source_mixing"])
    assert ids(packed_df.filter("start = 0")) == ids(inputs["packing"])
