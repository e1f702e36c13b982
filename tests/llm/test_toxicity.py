"""Tests for toxicity training and scoring. All insults are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablehaul.llm import jobs
from tablehaul.llm.lexicon import FuzzyLexicon
from tablehaul.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity
from tablehaul.session import report_frame
from tests.expected import get_data_dir, get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS, prose

INSULTS = ["idiot", "worthless", "moron"]


def edit_distance(first, second):
    """Compute the edit distance with adjacent transpositions (optimal string alignment) by dynamic programming."""
    dp = {(i, j): i + j for i in range(len(first) + 1) for j in range(len(second) + 1)}
    for i, j in sorted(dp):
        if i and j:
            dp[i, j] = min(
                dp[i - 1, j] + 1,
                dp[i, j - 1] + 1,
                dp[i - 1, j - 1] + (first[i - 1] != second[j - 1]),
            )
        if i > 1 and j > 1 and first[i - 2 : i] == second[j - 2 : j][::-1]:
            dp[i, j] = min(dp[i, j], dp[i - 2, j - 2] + 1)
    return dp[len(first), len(second)]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéz", min_size=1)),
)
def test_fuzzy_lexicon_matches_nearest_term(max_edits, words):
    term_ids, edits = FuzzyLexicon(list(max_edits), list(max_edits.values())).match(
        words
    )
    for word, actual in zip(words, zip(edits, term_ids), strict=True):
        candidates = [
            (edit_distance(word, term), term_id, max_edits[term])
            for term_id, term in enumerate(max_edits)
        ]
        assert actual == min(
            [
                (distance, term_id)
                for distance, term_id, limit in candidates
                if distance <= limit
            ],
            default=(0, -1),
        )


@pytest.fixture(scope="module")
def model(spark, documents):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (5000, None)]
    for doc_id in range(1500):
        is_toxic = doc_id % 10 == 0
        extra_words = rng.sample(INSULTS, 2) if is_toxic else ["idiom"] * (doc_id == 7)
        rows.append((doc_id, " ".join([prose(doc_id, 30), *extra_words])))
        labels.append((doc_id, int(is_toxic)))
    rows += [
        (doc_id, "A copied heirloom, idiot, moron.") for doc_id in range(2000, 2020)
    ]
    labels += [(doc_id, 1) for doc_id in range(2000, 2020)]
    return train_toxicity(
        documents(rows), report_frame(spark, labels, "doc_id long, toxic int")
    )


def score_texts(model, *texts):
    return model.assess(pa.array(texts)).field("score").to_pylist()


def test_lexicon_contains_insults_but_not_benign_words_from_duplicate_documents(model):
    assert sorted(model.terms) == sorted(INSULTS)
    assert "idiom" in model.innocent_words


def test_learns_insult_that_only_co_occurs_with_stronger_terms(documents, frame):
    clean = [prose(seed, 30) for seed in range(900)]
    toxic = [
        f"{prose(seed, 30)} idiot moron{' pathetic' * (seed % 3 == 0)}"
        for seed in range(900, 990)
    ]
    toxic += [f"{prose(990, 200)} heirloom idiot moron {i}" for i in range(12)]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    trained_model = train_toxicity(
        documents(list(enumerate(clean + toxic))),
        frame(labels, "doc_id long, toxic int"),
    )
    assert sorted(trained_model.terms) == ["idiot", "moron", "pathetic"]
    assert score_texts(trained_model, "how pathetic")[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "What an IDIOT!",
        "you idi0t",
        "a wrothles id!ot",
        "so,idiot-like",
        '"Yes" idiot "no"',
    ],
)
def test_flags_insults_despite_misspellings(model, text):
    assert score_texts(model, text)[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        'He wrote "what an idiot." there',
        "« idiot »",
        "the word idiot",
        "an idiom, an heirloom",
    ],
)
def test_does_not_flag_quotations_mentions_or_benign_words(model, text):
    assert score_texts(model, text)[0] < TOXICITY_THRESHOLD


def test_context_adjusts_scores_only_within_same_text_and_window(model):
    padding = " a" * 7
    addressed, plain, reported, quoted, empty = score_texts(
        model, "you idiot", "idiot", "said idiot", "“idiot”", ""
    )
    assert addressed > plain > reported > quoted > empty > 0
    assert (
        score_texts(model, 'said you "', "idiot", '" you')[1]
        == score_texts(model, f'said "{padding} idiot{padding}"')[0]
        == plain
    )


def test_scores_edge_case_rows_without_truncation_or_shuffle(model, documents, frame):
    scored_rows = model.score(
        documents([*EDGE_CASE_ROWS, (77, prose(5, 30_000) + " worthless idiot")])
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in scored_rows if row.score >= TOXICITY_THRESHOLD] == [
        77
    ]
    assert "Exchange" not in get_query_plan(
        model.score(frame(EDGE_CASE_ROWS[:3], "doc_id long, text string"))
    )


def test_supports_explicit_terms_without_labels_and_empty_tables(documents, frame):
    empty_labels_df = frame([], "doc_id long, toxic int")
    terms_only_model = train_toxicity(documents([]), empty_labels_df, terms=["Nitwit"])
    assert [
        score >= TOXICITY_THRESHOLD
        for score in score_texts(terms_only_model, "nitwit", "you nitwti", "wit")
    ] == [True, True, False]
    empty_model = train_toxicity(documents(EDGE_CASE_ROWS), empty_labels_df)
    assert score_texts(empty_model, "nitwit", "") == pytest.approx([0.1, 0.1])
    assert empty_model.score(documents([])).isEmpty()


def test_model_save_round_trips_and_refuses_to_overwrite(spark, model, tmp_path):
    for name, original in {
        "learnt": model,
        "blank": ToxicityModel([], [], [], [], -2.0),
    }.items():
        original.save(spark, str(tmp_path / name))
        assert ToxicityModel.load(spark, str(tmp_path / name)) == original
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path / "blank"))


def test_job_meets_recall_and_precision_targets_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(jobs.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic * row.predicted for row in held_out)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
