"""Test language identification: word lookup, n-gram backoff and held-out accuracy."""

import pytest

from kerbstone.llm.language import identify_language, train_language_model
from kerbstone.llm.queries import document_languages, read_table
from tests.comparing import rows_of
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def model(spark):
    """Train on two synthetic languages. "kakaku" is a "mo" word whose n-grams resemble "ka"."""
    return train_language_model(
        documents(
            spark,
            {"lang": "ka", "text": "Kaka kaku, kakaka akaku kuka."},
            {"lang": "mo", "text": "momé mémo omom kakaku"},
            {"lang": None, "text": "zzz"},
            {"lang": "xx", "text": None},
        )
    )


def predict_languages(spark, model, *texts):
    predictions_df = identify_language(documents(spark, *texts), model)
    return [row[1:] for row in rows_of(predictions_df, "doc_id", "lang_pred", "score")]


def test_backs_off_to_longest_known_feature(model):
    assert model.languages == ["ka", "mo"]
    assert model.rows_of("kakaku") == [model.words["kakaku"]]
    assert model.rows_of("momx") == [model.grams[" mom"]]
    assert model.rows_of("xomx") == [model.grams["om"]]
    assert model.rows_of("xéx") == [model.grams["é"]]


def test_known_words_take_precedence_over_ngrams(spark, model):
    predictions = predict_languages(spark, model, "KAKAKU!", "kakakaku", "xéx")
    assert [lang for lang, _ in predictions] == ["mo", "ka", "mo"]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_handles_texts_without_known_features(spark, model):
    assert predict_languages(spark, model, None, "", "12 ?\u0301", "жук") == [
        *[("und", 0.0)] * 3,
        ("ka", 0.5),
    ]
    assert predict_languages(spark, train_language_model(documents(spark)), "kaka") == [
        ("und", 0.0)
    ]


def test_long_text_is_not_truncated(spark, model):
    assert predict_languages(spark, model, "kaka " * 20_000 + "omom " * 30_000) == [
        ("mo", 1.0)
    ]


def test_model_prunes_infrequent_features(spark, sample_tables):
    pruned_model = train_language_model(
        read_table(spark, sample_tables, "documents"), min_frequency=0.01
    )
    assert 0 < len(pruned_model.words) <= 100 * len(pruned_model.languages)


def test_scores_rare_words_by_actual_frequency(spark):
    """The larger of two synthetic languages has "momomo" and "kuku" once each in a million words."""
    large_doc = {"lang": "ka", "text": "kaka " * 999_998 + "momomo kuku"}
    small_doc = {"lang": "mo", "text": "momo omom " * 49_999 + "momo kuku"}
    model = train_language_model(documents(spark, large_doc, small_doc))
    exclusive_word_pred, shared_word_pred = predict_languages(
        spark, model, "momomo", "kuku"
    )
    assert exclusive_word_pred[0] == "ka"
    assert shared_word_pred == ("mo", pytest.approx(10 / 11, abs=1e-4))


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("kerbstone.llm.language.MAX_FEATURES", 5)
    with pytest.raises(ValueError, match="min_frequency"):
        train_language_model(documents(spark, "kaka kaku"))


def test_accuracy_on_held_out_documents(spark, sample_tables):
    held_out_df = document_languages(spark, sample_tables).filter("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, sample_tables, "documents"), "doc_id"
    )
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
