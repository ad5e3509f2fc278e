import re
from collections import Counter

import pytest

from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import collect_rows
from tillhouse.llm import language_id

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 150, language), language)
    for language in SYLLABLES
    for seed in range(20)
]


def build_reference_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    ignored_rows = [
        (None, "north"),
        ("123", "digits"),
        (generate_text(0, 900, "east"), None),
    ]
    return language_id.train_profiles(
        spark.createDataFrame(TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA), 200
    )


def test_identifies_held_out_texts_by_out_of_place_distance(spark, profiles):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(100 + i, 4 + 5 * i, language) for i, language in enumerate(labels)
    ]
    predictions = sorted(
        collect_rows(
            language_id.identify(documents(spark, [*enumerate(texts)]), profiles)
        )
    )
    assert [language for _, language, _ in predictions] == labels

    reference_profiles = {
        language: build_reference_profile(
            [text for text, label in TRAINING_ROWS if label == language], 200
        )
        for language in SYLLABLES
    }
    for doc_id, language, score in predictions:
        doc_profile, lang_profile = (
            build_reference_profile([texts[doc_id]], 400),
            reference_profiles[language],
        )
        distances = [
            abs(lang_profile.index(g) - rank) if g in lang_profile else 200
            for rank, g in enumerate(doc_profile)
        ]
        assert score == pytest.approx(
            1
            - sum(min(distance, 200) for distance in distances) / 200 / len(doc_profile)
        )


def test_chunk_size_does_not_affect_predictions(profiles, monkeypatch):
    texts = [generate_text(0, 40)[:length] for length in range(1, 30)] + [
        generate_text(1, 900, "east")
    ]
    languages, scores = profiles.identify(texts)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    chunked_result = profiles.identify(texts)
    assert (languages, scores.tolist()) == (
        chunked_result[0],
        chunked_result[1].tolist(),
    )


def test_handles_edge_case_rows(spark, profiles):
    rows = [*make_edge_case_rows(), (1, "́́ ²Ⅷ")]
    predictions = collect_rows(
        language_id.identify(documents(spark, rows, ["score", "lang"]), profiles)
    )
    assert Counter(
        (doc_id, language == "und") for doc_id, language, _ in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(0 <= score <= (language != "und") for _, language, score in predictions)


def test_filter_preserves_rows_in_requested_languages(spark, profiles):
    texts = [
        generate_text(1, 60),
        generate_text(2, 60, "south"),
        "日本語のテキストです",
        None,
        "42",
    ]
    docs = documents(spark, [*enumerate(texts)], ["score"])
    filtered_rows = sorted(collect_rows(language_id.filter_by_language(docs, profiles)))
    assert filtered_rows == [(0, texts[0], "extra"), (1, texts[1], "extra")]
    south_docs = language_id.filter_by_language(docs, profiles, wanted=["south"])
    assert collect_rows(south_docs, "doc_id") == [(1,)]


def test_breaks_ties_by_language_name(spark):
    identical_profiles = language_id.train_profiles(
        spark.createDataFrame([("ab", "y"), ("ab", "x")], LABELLED_SCHEMA)
    )
    assert collect_rows(
        language_id.identify(documents(spark, [(1, "AB")]), identical_profiles)
    ) == [(1, "x", 1.0)]


def test_handles_empty_input(spark, profiles):
    empty_profiles = language_id.train_profiles(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    assert collect_rows(
        language_id.identify(documents(spark, [(1, "a")]), empty_profiles)
    ) == [(1, "und", 0)]
    assert language_id.identify(documents(spark, []), profiles).count() == 0


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="over 2 different"):
        language_id.train_profiles(
            spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA), max_languages=2
        )
