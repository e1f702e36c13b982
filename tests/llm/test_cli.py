"""Tests for the CLI commands and model persistence. The low-quality and toxic samples are synthetic test data."""

import pytest

from tablehaul.llm import jobs
from tablehaul.llm.cli import main
from tablehaul.llm.toxicity import TOXICITY_THRESHOLD
from tablehaul.storage import generate_unique_name
from tests.expected import to_multiset
from tests.llm.corpus import prose


@pytest.fixture
def stored(tmp_path):
    """Write a DataFrame to Parquet and return its path."""

    def write_parquet(df):
        path = str(tmp_path / generate_unique_name())
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, assert that it succeeds and return its output path."""

    def run_command(command, input_path, *options):
        output_path = str(tmp_path / generate_unique_name())
        assert main([command, input_path, output_path, *options], spark) == 0
        return output_path

    return run_command


def test_saved_quality_model_classifies_new_corpus(spark, documents, stored, run):
    model_path = run(
        "train-quality", stored(documents([(seed, prose(seed)) for seed in range(60)]))
    )
    rows = [
        *((seed, prose(seed)) for seed in range(60, 100)),
        (100, prose(7).replace(" ", "### ")),
        (101, None),
    ]
    predictions_df = spark.read.parquet(
        run("judge-quality", stored(documents(rows)), "--model", model_path)
    )
    assert dict(predictions_df.select("doc_id", "kept").collect()) == {
        doc_id: doc_id < 100 for doc_id, _ in rows
    }


def test_saved_toxicity_lexicon_scores_documents(spark, documents, frame, stored, run):
    corpus_path = stored(documents([(1, "you nitwti"), (2, "wit")]))
    labels_path = stored(frame([], "doc_id long, toxic int"))
    model_path = run(
        "train-toxicity", corpus_path, "--labels", labels_path, "--terms", "nitwit"
    )
    scores_df = spark.read.parquet(
        run("score-toxicity", corpus_path, "--model", model_path)
    )
    assert {
        row.doc_id: row.score >= TOXICITY_THRESHOLD for row in scores_df.collect()
    } == {1: True, 2: False}


def test_encode_decode_round_trip(spark, documents, stored, run):
    rows = [(1, prose(1)), (2, "")]
    tokenizer_args = ["--tokenizer", jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)]
    decoded_path = run(
        "decode",
        run("encode", stored(documents(rows)), *tokenizer_args),
        *tokenizer_args
    )
    assert to_multiset(
        spark.read.parquet(decoded_path).select("doc_id", "decoded")
    ) == to_multiset(rows)


def test_fails_without_writing_on_existing_output_or_missing_input_or_model(
    spark, documents, stored, tmp_path, capsys
):
    corpus_path = stored(documents([(1, "text")]))
    output_path = tmp_path / "output"
    assert main(["clean-lines", corpus_path, corpus_path], spark) == 2
    assert (
        main(["clean-lines", str(tmp_path / "missing"), str(output_path)], spark) == 1
    )
    assert (
        main(
            ["score-katz", corpus_path, str(output_path), "--model", corpus_path], spark
        )
        == 1
    )
    assert "no complete katz model" in capsys.readouterr().err
    assert spark.read.parquet(corpus_path).count() == 1 and not output_path.exists()
