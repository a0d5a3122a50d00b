"""Test language identification against a pure-Python reference and on held-out documents."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import create_df, with_extra_columns
from tillstream.llm import jobs
from tillstream.llm.language import identify_language, train_language_model

LABELLED = [
    ("en", "the weather is rather nice, and the other things are there with them"),
    ("en", "We think that nothing is in the way"),
    ("de", "das Wetter ist schön und die anderen Dinge sind nicht in der Nähe"),
    ("ru", "погода сегодня хорошая и всё остальное тоже"),
    ("xx", "123 ..."),
    ("de", None),
    (None, "unlabelled words teach nothing"),
]
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(spark, LABELLED, SCHEMA), longest_gram=3, min_share=0.01
    )


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def plain_prediction(text):
    def split_words(raw_text):
        return re.findall(r"[^\W\d_]+", (raw_text or "").lower())

    counts = defaultdict(Counter)
    gains = defaultdict(dict)
    for lang, sample in LABELLED[:-1]:
        for n in range(4):
            counts[lang, n].update(
                f for word in split_words(sample) for f in features(word, n)
            )
    for (lang, n), feature_counts in counts.items():
        for feature, count in feature_counts.items():
            if count / feature_counts.total() >= 0.01:
                gains[n, feature][lang] = math.log(
                    count / feature_counts.total() / 0.001
                )
    scores = dict.fromkeys(["en", "de", "ru"], 0.0)
    for word in split_words(text):
        backoff_levels = (
            [g for f in features(word, n) if (g := gains[n, f])] for n in (0, 3, 2, 1)
        )
        matched_gains = next(filter(None, backoff_levels), [{}])
        for lang in scores:
            scores[lang] += sum(gain.get(lang, 0) for gain in matched_gains) / len(
                matched_gains
            )
    best_lang = max(scores, key=scores.get)
    logits = (
        (score - scores[best_lang]) / math.sqrt(len(split_words(text)))
        for score in scores.values()
    )
    return best_lang, pytest.approx(1 / sum(map(math.exp, logits)), abs=1e-5)


def test_matches_reference_implementation(spark, model):
    texts = [
        "in",
        "THE",
        "Schönheit",
        "хорошо,weather",
        "thinner 42 dinge",
        "qz",
        "字",
        "in die " * 9000,
    ]
    actual = identify_language(create_df(spark, enumerate(texts)), model).collect()
    assert [(row.lang_pred, row.score) for row in actual] == list(
        map(plain_prediction, texts)
    )
    assert [row.lang_pred for row in actual[1:3]] == ["en", "de"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (None, None), (1, ""), (2, " 12 ² _ !́ 🙂")]
    docs = with_extra_columns(create_df(spark, rows), "row", "found", "score")
    actual = identify_language(docs, model).collect()
    assert actual == [(*row, "row", "found", 0.0, "und") for row in rows]


def test_model_respects_max_entries(spark):
    small_model = train_language_model(
        create_df(spark, LABELLED, SCHEMA), max_entries=60
    )
    assert (
        small_model.languages == ["en", "de", "ru"] and 0 < len(small_model.gains) <= 60
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(create_df(spark, [], SCHEMA))
    assert identify_language(create_df(spark, [(1, "a")]), empty_model).collect() == [
        (1, "a", "und", 0.0)
    ]
    assert identify_language(create_df(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    predictions = (
        jobs.predicted_languages(spark, data_dir).join(docs, "doc_id").collect()
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 0.2 < len(is_correct) / len(predictions) < 0.3 and sum(
        is_correct
    ) > 0.97 * len(is_correct)
