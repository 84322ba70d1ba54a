import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daywright.llm import jobs
from daywright.llm.language import (
    LANE_BYTES,
    LanguageModel,
    count_phrases,
    fit_language_model,
    filter_by_language_score,
    normalise,
    with_language,
)
from daywright.llm.support.words import to_utf8_bytes
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles
from tests.llm.corpora import SYLLABLES, documents, generate_text


def reference_phrase_count(text: str, sample: str) -> int:
    n_phrases = 0
    for start in range(0, len(text), LANE_BYTES):
        chunk = text[start : start + LANE_BYTES]
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in sample:
                length += 1
            chunk, n_phrases = chunk[length:], n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    invalid_rows = [(1, None, "xx"), (2, "12 34", "yy"), (3, "without a label")]
    return fit_language_model(documents(spark, rows + invalid_rows), sample_bytes=4000)


@settings(deadline=None)
@given(
    st.text("abc", min_size=1),
    st.lists(st.text("abcd", min_size=1), min_size=1, max_size=4),
)
def test_automaton_finds_longest_matches(sample, texts):
    texts = [*texts, (texts[0] * LANE_BYTES)[: LANE_BYTES + 9]]
    counts = count_phrases(
        to_utf8_bytes(pa.array(texts)), LanguageModel(("x",), (sample.encode(),))
    )
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_normalise_lowercases_and_strips_digits_and_punctuation():
    rows = normalise(pa.array(["ÉTÉ, 12 Fois", "", "!a?"])).rows()
    assert [row.tobytes().decode() for row in rows] == [" été fois", " ", " a "]


def test_fit_caps_sample_size_and_skips_invalid_rows(model):
    assert model.languages == ("aa", "bb", "cc")
    assert [len(sample) for sample in model.samples] == [4000] * 3


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 5, lang), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    predictions_df = with_language(documents(spark, rows), model)
    assert (
        predictions_df.where(
            "lang_pred = lang AND lang_score BETWEEN 0.5 AND 1"
        ).count()
        == 120
    )
    assert count_shuffles(get_physical_plan(predictions_df)) == 0


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = generate_text(1, 60_000, "aa") + " " + generate_text(2, 500_000, "cc")
    assert with_language(documents(spark, [(1, text)]), model).first().lang_pred == "cc"


def test_edge_case_rows(spark, model):
    text = generate_text("odd", 30, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²? 😀"),
        (4, "привет"),
        (5, text),
        (5, text),
        (None, text),
    ]
    docs = documents(spark, rows).withColumnRenamed("source", "LANG_PRED")
    predictions_df = with_language(docs, model)
    assert [name.lower() for name in predictions_df.columns].count("lang_pred") == 1
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "lang_score")
    ) == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        (4, "aa", 0),
        *((doc_id, "bb", pytest.approx(1)) for doc_id in (5, 5, None)),
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)[4:]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_inputs(spark, model):
    empty_df = documents(spark, [])
    assert with_language(empty_df, model).isEmpty()
    predictions_df = with_language(
        documents(spark, [(1, "kalo")]), fit_language_model(empty_df)
    )
    assert collect_sorted_rows(predictions_df.select("lang_pred", "lang_score")) == [
        ("und", 0)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        jobs.language_id(spark, sample_dir)
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() > 0.97
