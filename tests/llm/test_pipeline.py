"""End-to-end tests for the corpus pipeline. The low-quality and toxic texts are synthetic test data."""

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, prose

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_drops_only_expected_documents(spark, documents, frame, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(100, 400)}
    toxic = {
        doc_id: prose(doc_id).replace(" ", " idiot moron ", 1)
        for doc_id in range(400, 440)
    }
    low_quality = {
        500: prose(500).replace(" ", "### "),
        501: prose(501).upper(),
        502: "the " * 90,
    }
    duplicates = {
        600: clean[399],
        601: clean[398] + " And more.",
        602: clean[397].replace(" ", " other ", 1),
    }
    labels = [
        (doc_id, 1, int(doc_id in toxic))
        for doc_id in [*range(100, 300), *range(400, 425)]
    ]
    frame(labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    edge_cases = [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[-4:]]
    docs_df = documents(
        [*(clean | toxic | low_quality | duplicates).items(), *edge_cases]
    )

    dropped_ids_by_stage = {
        "quality": {*low_quality, -3, -2, -1, None},
        "toxicity": set(toxic),
        "near_duplicates": set(duplicates),
        "packing": set(),
    }
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= dropped_ids_by_stage[name]
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, name
    assert docs_df.filter("start = 0").count() == len(remaining_ids)


def test_empty_corpus_produces_empty_output(spark, documents, frame, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    frame([], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
