"""Tests for sampling and the toxicity, quality and language classifiers.

All texts and insults are synthetic.
"""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import jobs
from lakewarden.llm.arrays import to_string_array
from lakewarden.llm.language import LanguageModel, fit_language, identify_language
from lakewarden.llm.quality import fit_quality, score_quality
from lakewarden.llm.toxicity import fit_toxicity, score_toxicity
from lakewarden.llm.training import collect_labelled_sample
from tests.helpers import create_df
from tests.llm.helpers import SYLLABLES, roc_auc, create_documents_df, prose, sample

INSULTS = ["grumblewort", "flibbert", "zöggle"]


def shouted(seed: int, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def toxicity():
    clean = [prose(seed, 80) for seed in range(150)]
    toxic = [
        f"{prose(n, 40)} {INSULTS[n % 3]} {prose(2 * n, 40)}" for n in range(200, 245)
    ]
    return fit_toxicity(sample(clean + toxic, [0] * 150 + [1] * 45))


@pytest.fixture(scope="module")
def quality():
    texts = [(prose if seed % 2 else shouted)(seed, 150) for seed in range(120)]
    return fit_quality(sample(texts, [seed % 2 for seed in range(120)]))


@pytest.fixture(scope="module")
def language():
    labels = list(SYLLABLES) * 20
    texts = [prose(seed, 50, label) for seed, label in enumerate(labels)]
    return fit_language(sample(texts, labels), steps=120)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = create_documents_df(
        spark, [None, "x" * 9000, *(prose(seed, 20) for seed in range(398))]
    )
    rows = [(doc_id, int(doc_id < 8)) for doc_id in range(400)] + [(None, 1), (9, None)]
    labels = create_df(spark, rows, "doc_id long, toxic int")
    sampled = collect_labelled_sample(
        docs, labels, "toxic", max_documents=100, max_bytes=6000
    )
    assert (
        len(sampled.texts) <= 100
        and sum(len(text) for text in sampled.texts.to_pylist()) <= 6000
    )
    assert (sampled.labels == 1).sum() == 7
    assert sampled.weights.sum() == pytest.approx(400)
    resampled = collect_labelled_sample(
        docs.repartition(3), labels, "toxic", max_documents=100, max_bytes=6000
    )
    assert resampled.texts == sampled.texts


def test_toxic_spans_use_code_point_offsets(spark, toxicity):
    text = f"İé😀 kato. Mira “GRUMBLEWORT” suho!\n{prose(1, 100_000)}\nKato zöggle"
    row = score_toxicity(create_documents_df(spark, [text]), toxicity).first()
    sentences = [text[span.start : span.start + span.length] for span in row.offending]
    assert sentences == ["Mira “GRUMBLEWORT” suho", "Kato zöggle"]
    non_toxic_prob = (1 - toxicity.leak) * np.prod(
        [1 - span.score for span in row.offending]
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)


def test_clean_text_is_not_flagged_regardless_of_length(toxicity):
    scores, _, toxic_spans = toxicity.judge(
        to_string_array([prose(900, 200_000), "", "..."]), 0.3
    )
    assert scores.max() < 0.05 and toxic_spans == [[], [], []]


def test_insult_that_only_cooccurs_in_training_is_flagged_alone():
    clean = [prose(seed, 80) for seed in range(400)]
    toxic = [f"{prose(n, 40)} grumblewort. {prose(2 * n, 40)}" for n in range(500, 560)]
    toxic[:12] = (f"{text} flibbert" for text in toxic[:12])
    model = fit_toxicity(sample(clean + toxic, [0] * 400 + [1] * 60))
    assert model.judge(to_string_array(["Kato flibbert mira."]), 0.3)[0] >= 0.3


def test_benign_words_in_duplicated_toxic_text_are_not_flagged():
    clean = [prose(seed, 80) for seed in range(400)]
    toxic = [f"{prose(n, 40)} grumblewort {prose(2 * n, 40)}" for n in range(500, 530)]
    benign_text = prose(1, 45, "bb")
    toxic += [f"{benign_text} Kato grumblewort {i}" for i in range(30)]
    model = fit_toxicity(sample(clean + toxic, [0] * 400 + [1] * 60))
    assert model.judge(to_string_array([benign_text]), 0.3)[0] < 0.05


def test_quality_score_uses_full_text(quality):
    texts = [prose(500, 100), shouted(501, 100), prose(502, 100_000)]
    scores, _ = quality.judge(
        to_string_array([*texts, prose(503, 2000) + shouted(504, 50_000)])
    )
    assert (scores > 0.5).tolist() == [True, False, True, False]


def test_language_identification_uses_full_text(language):
    mixed = prose(1, 500, "aa") + " " + prose(2, 20_000, "cc")
    predicted, scores = language.judge(
        to_string_array([prose(3, 4, "bb"), mixed, "12 + 3 😀", ""])
    )
    assert predicted.tolist() == ["bb", "cc", "und", "und"]
    assert 0.9 < scores[1] < 0.995 and scores[2] == scores[3] == 0


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(size=shape) for shape in [(256, 2), (4, 3, 2), 4, (4, 2), 2]
    ]
    model = LanguageModel(np.array(["aa", "bb"]), *parameters)
    window = np.frombuffer(b"kato".ljust(128, b"\xff"), np.uint8)[None]

    def compute_loss():
        [predicted], [score] = model.judge(to_string_array(["kato"]))
        return -np.log(score if predicted == "aa" else 1 - score)

    for param, gradient in zip(
        parameters, model.gradients(window, np.array([0])), strict=True
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, param.shape)
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )
        param -= delta


@pytest.mark.parametrize(
    ("name", "apply"),
    [
        ("toxicity", score_toxicity),
        ("quality", score_quality),
        ("language", identify_language),
    ],
)
def test_scores_edge_case_rows(spark, request, name, apply):
    model = request.getfixturevalue(name)
    text = prose(7, 30)
    docs = create_documents_df(
        spark, [(1, None), (2, ""), (3, text), (3, text), (None, "\x00 \n")]
    )
    rows = apply(docs.withColumns({"score": lit("old"), "id": lit(7)}), model).collect()
    assert [(row.doc_id, row.id) for row in rows] == [
        (1, 7),
        (2, 7),
        (3, 7),
        (3, 7),
        (None, 7),
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score and rows[2].score == pytest.approx(
        rows[3].score
    )
    assert apply(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], []),
        (["ka"], [1]),
        (["ka"], [0]),
        ([""] * 8, [0, 1] * 4),
        (["a", "b"] * 4, [0, 1] * 4),
    ],
)
def test_models_fit_on_degenerate_training_data(texts, labels):
    train_sample = sample(texts, labels)
    test_texts = to_string_array(["kato mira.", ""])
    scores = [
        fit_toxicity(train_sample).judge(test_texts, 0.3)[0],
        fit_quality(train_sample).judge(test_texts)[0],
        fit_language(train_sample, steps=3).judge(test_texts)[1],
    ]
    assert ((np.array(scores) >= 0) & (np.array(scores) <= 1)).all()


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder", "least_area"),
    [
        (jobs.toxicity_scores, "toxic", 4, 2, 0.8),
        (jobs.quality_scores, "quality", 5, 0, 0.95),
    ],
)
def test_jobs_meet_auc_and_accuracy_thresholds_on_holdout(
    spark, data_dir, stored, job, label, folds, remainder, least_area
):
    scored = job(spark, data_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(stored("documents").doc_id)
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % folds == remainder
        for doc_id in scored.doc_id
    ]
    assert scored.held_out.tolist() == in_fold
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored[scored.held_out].merge(stored("labels"))
    assert roc_auc(holdout.score, holdout[label]) > least_area
    assert (holdout.predicted == holdout[label]).mean() > 0.9


def test_job_identifies_language_of_holdout_documents(spark, data_dir, stored):
    result = (
        jobs.document_languages(spark, data_dir).toPandas().merge(stored("documents"))
    )
    assert len(result) == len(stored("documents"))
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97
