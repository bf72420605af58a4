import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lendwatch.llm.batches import iter_slices
from lendwatch.llm.boosting import BoostingConfig, fit_gradient_boosting, fit_isotonic
from lendwatch.llm.classifiers import sample_labelled_documents
from lendwatch.llm.quality import (
    compute_document_statistics,
    fit_quality,
    quality_scores,
)
from lendwatch.llm.queries import document_quality, document_toxicity, read_table
from lendwatch.llm.toxic_lexicon import Lexicon
from lendwatch.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    extract_toxicity_features,
    toxicity_scores,
)
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    physical_plan,
    generate_text,
    read_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
JOBS = [(document_toxicity, "toxic", 3, 1), (document_quality, "quality", 4, 2)]
CLASSIFIERS = [(fit_toxicity, toxicity_scores), (fit_quality, quality_scores)]


def generate_toxic_text(seed: int, suffix: str) -> str:
    """Generate text with three synthetic insults whose shared stem is not in any built-in lexicon."""
    rng = random.Random(seed)
    words = generate_text(seed).split() + [
        f"zorgl{suffix}{rng.choice('aeiou')}" for _ in range(3)
    ]
    return " ".join(rng.sample(words, len(words)))


def test_boosting_learns_interaction_and_flattened_trees_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    forest = fit_gradient_boosting(
        features[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert np.mean((forest.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.96

    def traverse_tree(row, root, node=0):
        if node >= 7:
            return forest.value[root + node]
        goes_right = row[forest.feature[root + node]] > forest.threshold[root + node]
        return traverse_tree(row, root, 2 * node + (2 if goes_right else 1))

    expected_margins = [
        sum(traverse_tree(row, root) for root in range(0, 30 * 15, 15))
        for row in features[:50]
    ]
    assert replace(forest, bias=0.0).margin(features[:50]) == pytest.approx(
        expected_margins
    )


def test_monotonic_constraint_holds_with_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(600, 5))
    true_labels = features[:, 0] + features[:, 1] > 0.5
    noisy_labels = (true_labels ^ (rng.random(600) < 0.15)).astype(int)
    forest = fit_gradient_boosting(
        features,
        noisy_labels,
        BoostingConfig(trees=40, feature_share=0.5, monotone=True),
    )
    assert np.mean((forest.margin(features) > 0) == true_labels) > 0.9
    for delta in np.concatenate([0.1 * np.eye(5), np.eye(5)]):
        assert (forest.margin(features + delta) >= forest.margin(features)).all()


def test_isotonic_calibration_pools_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([0, 1.5, 2, 3, 4, 5, 9])) == pytest.approx(
        [0, 0.25, 0.5, 0.5, 0.5, 0.75, 1]
    )


def test_slices_cover_all_rows_without_splitting_texts():
    slices = iter_slices(
        pa.array(["a" * 700, "b" * 700, "c" * 5000, "", "", "", "", "d"]),
        max_bytes=1600,
    )
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 8)]


def test_document_statistics_match_expected_values():
    statistics = compute_document_statistics(
        pa.array(["go go go go\ngo go go go", "", "go on, GO."])
    )
    expected = {
        "words": [8, 0, 3],
        "echoed_words": [7 / 8, 0, 0],
        "repeated_triples": [5 / 8, 0, 0],
        "commonest_word": [1, 0, 1 / 3],
        "repeated_lines": [1 / 2, 0, 0],
        "closed_lines": [0, 0, 1],
        "capital_words": [0, 0, 1 / 3],
        "capitals": [0, 0, 0.2],
    }
    assert {name: list(statistics[name]) for name in expected} == {
        name: pytest.approx(v) for name, v in expected.items()
    }


def test_toxicity_features_match_expected_values():
    # Synthetic abusive text, some of it obfuscated.
    texts = pa.array(
        [
            "You are an ID1OT!",
            "s.t.u.p.i.d and stuuupid, so they say to you",
            "idiot",
            "fine",
        ]
    )
    features = extract_toxicity_features(texts, Lexicon({}))
    assert list(features["insult_density"]) == [1 / 4, 2 / 8, 1, 0]
    assert list(features["aimed_abuse"]) == [1, 0, 0, 0]
    assert list(features["disguised_abuse"]) == [1, 2, 0, 0]
    assert list(features["shouted_abuse"]) == [1, 0, 0, 0]


def test_finds_peak_toxicity_window_without_crossing_document_boundaries():
    # Synthetic abusive text: clustered terms, scattered terms and a single repeated term.
    clustered = f"{generate_text(1, 5000)} stupid worthless idiot"
    scattered = f" {generate_text(2, 100)} ".join(["stupid", "scum", "idiot"])
    features = extract_toxicity_features(
        pa.array([clustered, scattered, "trash Trash trash!", ""]), Lexicon({})
    )
    word_counts = {
        name: list(np.round(features[name] / 0.8**2, 6))
        for name in ("peak_50", "peak_250", "varied_abuse")
    }
    assert word_counts == {
        "peak_50": [3, 1, 3, 0],
        "peak_250": [3, 3, 3, 0],
        "varied_abuse": [3, 3, 1, 0],
    }


@pytest.mark.parametrize(("job", "label", "folds", "held_out_fold"), JOBS)
def test_jobs_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path, job, label, folds, held_out_fold
):
    scores = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(scores) == len(read_rows(sample_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_rows(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    }
    assert (
        np.mean(
            [scores[doc_id].predicted == value for doc_id, value in true_labels.items()]
        )
        > 0.92
    )

    flipped_label = when(
        col("doc_id").isin(list(true_labels)), 1 - col(label)
    ).otherwise(col(label))
    read_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id: row for row in job(spark, str(tmp_path)).collect()} == scores


def test_learns_toxic_stems_without_overfitting_to_duplicate_documents(spark):
    duplicate_text = generate_toxic_text(0, "b") + " harmless rarity"
    texts = (
        [duplicate_text] * 40
        + [generate_toxic_text(n, "b") for n in range(1, 60)]
        + [generate_text(n) for n in range(100, 700)]
    )
    labels = create_local_dataframe(
        spark, [(n, 1, int(n < 99)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, enumerate(texts)), labels)
    assert list(model.lexicon.weigh(pa.array(["zorglxa", "harmless"])) > 0) == [
        True,
        False,
    ]
    unseen_texts = [
        generate_toxic_text(900, "x"),
        generate_text(901),
        generate_text(902) + " harmless rarity" * 2,
    ]
    filtered_df = drop_toxic(
        create_local_dataframe(
            spark, enumerate(unseen_texts), "doc_id bigint, text string"
        ),
        model,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]
    assert "Exchange" not in physical_plan(filtered_df)


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = make_documents(
        spark,
        [
            *((n, generate_text(n, 3)) for n in range(50)),
            (1, "a second text"),
            (None, "no id"),
        ],
    )
    rows = [
        *((n, 0, 0) for n in range(10)),
        (1, 1, 1),
        (20, None, None),
        (21, 2, 2),
        (None, 1, 1),
    ]
    labels = create_local_dataframe(spark, rows, LABELS_SCHEMA)
    sample = sample_labelled_documents(
        docs, labels, 100, "toxic", "doc_id", "text"
    ).collect()
    assert len(sample) == 10 and [row.text for row in sample if row.label] == [
        "a second text"
    ]
    assert (
        sample_labelled_documents(docs, labels, 4, "toxic", "doc_id", "text").count()
        == 4
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fits_and_scores_edge_case_rows(spark, fit, score):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    labels = create_local_dataframe(
        spark,
        [(n, n % 2, n % 2) for n in (1, 2, 3, 4, 6, 6, 7)] + [(None, None, None)],
        LABELS_SCHEMA,
    )
    scores = score(docs, fit(docs, labels)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        dict(scores)[1] == dict(scores)[2]
        and len({row for row in scores if row.doc_id == 6}) == 1
    )


@pytest.mark.parametrize(
    ("fit", "score", "uninformed"), [(*CLASSIFIERS[0], 0.0), (*CLASSIFIERS[1], 0.5)]
)
def test_empty_input_returns_constant_model_and_no_rows(spark, fit, score, uninformed):
    model = fit(
        make_documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score(make_documents(spark, []), model).collect() == []
    assert score(make_documents(spark, [(1, "text")]), model).collect() == [
        (1, uninformed)
    ]
