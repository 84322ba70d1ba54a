"""The insults in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daywright.llm import jobs
from daywright.llm.convnet import ConvNet
from daywright.llm.toxicity import (
    calibrate_thresholds,
    encode_texts,
    fit_toxicity,
    flag_toxic,
    with_toxicity,
)
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles
from tests.llm.corpora import documents, generate_text, table

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["grobnik", "flurg", "Zibbet"]


def make_text_with_phrases(seed, *phrases):
    words = generate_text(seed, 40).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def examples(seeds):
    return [
        (make_text_with_phrases(n, *[INSULTS[n % 3]] * (n % 4 == 0)), int(n % 4 == 0))
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, 1), ("flurg", None), ("flurg", 7)]
    return fit_toxicity(
        table(spark, examples(range(400)) + invalid_rows, LABELLED_SCHEMA), steps=300
    )


def test_gradients_match_finite_differences():
    net, labels = ConvNet(), np.array([1, 0, 0])
    texts = encode_texts(pa.array(["a b c d", "b e", ""]))
    rng = np.random.default_rng(0)
    net.embeddings[:-1], net.weights[:] = rng.normal(size=net.embeddings[1:].shape), 0.1
    dense_grads, row_indices, row_grads = net._gradients(*net._padded(texts), labels)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_perturbed_loss(param, delta):
        param += delta
        loss = -np.mean(np.log(np.abs(1 - labels - net.score(texts))))
        param -= delta
        return loss

    parameters = [net.filters, net.biases, net.weights, net.intercept, net.embeddings]
    for param, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (
            compute_perturbed_loss(param, step) - compute_perturbed_loss(param, -step)
        ) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_wide_filters_learn_word_order():
    texts = [
        make_text_with_phrases(n, "rot you" if n % 2 else "you rot")
        for n in range(3000)
    ]
    net, labels = ConvNet(), np.arange(3000) % 2
    short_texts = [
        " ".join(word for word in text.split() if len(word) < 4) for text in texts
    ]
    net.fit(encode_texts(pa.array(short_texts[:2800])), labels[:2800], steps=600)
    assert (
        np.mean(
            (net.score(encode_texts(pa.array(short_texts[2800:]))) > 0.5)
            == labels[2800:]
        )
        > 0.95
    )


def test_classifies_unseen_texts(spark, model):
    scored_df = with_toxicity(
        table(spark, examples(range(1000, 1200)), LABELLED_SCHEMA), model
    )
    assert scored_df.where("(toxicity >= 0.7) = (toxic = 1)").count() >= 198
    assert count_shuffles(get_physical_plan(scored_df)) == 0


def test_scoring_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(0, 300_000, "bb")
    texts = [None, "", long_text, long_text + " FLURG!", "zibbet", "zibbet"]
    docs = documents(spark, [(None, text) for text in texts]).withColumnRenamed(
        "lang", "toxicity"
    )
    scores = [row.toxicity for row in with_toxicity(docs, model).drop("text").collect()]
    assert [score >= 0.7 for score in scores] == [False] * 3 + [True] * 3
    assert scores[::4] == pytest.approx(scores[1::4], abs=1e-6)


def test_handles_empty_input_and_single_class_training_data(spark, model):
    assert with_toxicity(documents(spark, []), model).isEmpty()
    for rows, expected_score in (([], 0.5), ([("one", 0), ("two", 0)], 0.25)):
        fitted = fit_toxicity(table(spark, rows, LABELLED_SCHEMA))
        assert fitted.score(encode_texts(pa.array(["one", None]))) == pytest.approx(
            expected_score
        )


def test_thresholds_are_calibrated_per_language(spark):
    scores = {
        "low": (0.1, 0.305),
        "high": (0.805, 1.0),
        "wide": (0.0, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 10
    rows += [("rare", 0.2, 1), ("low", None, 1), ("low", 0.2, None)]
    scored_df = table(
        spark, rows, "lang string, toxicity double, toxic int, threshold string"
    )
    thresholds = calibrate_thresholds(scored_df)
    assert collect_sorted_rows(thresholds) == [
        ("high", 0.81, 1),
        ("low", 0.3, 1),
        ("wide", 0.7, 1),
    ]
    flagged_df = (
        flag_toxic(scored_df, thresholds)
        .where("flagged")
        .select("lang", "toxic", "threshold")
    )
    assert collect_sorted_rows(flagged_df.distinct()) == [
        ("high", 1, 0.81),
        ("low", 1, 0.3),
        ("wide", 1, 0.7),
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = jobs.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = jobs.toxicity_scores(spark, sample_dir).where("held_out")
    scored_pdf = held_out_df.join(labels, "doc_id").toPandas()
    assert (scored_pdf.predicted == scored_pdf.toxic).mean() > 0.93
