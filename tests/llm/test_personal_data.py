"""All names, addresses and numbers in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.plain import REFERENCE_PII_RULES, find_reference_spans
from tests.support import collect_rows
from tillhouse.llm import personal_data


def collect_identifier_spans(docs):
    def filter_identifiers(spans):
        return tuple(
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_PII_RULES
        )

    rows = collect_rows(personal_data.sensitive_spans(docs))
    return Counter((doc_id, filter_identifiers(spans)) for doc_id, spans in rows)


def sanitise_texts(spark, texts):
    """Sanitise the texts within a clean corpus, asserting that the clean documents are unchanged."""
    clean_texts = [
        f"{generate_text(seed, 30)} write to lives in Quillon" for seed in range(300)
    ]
    docs = documents(
        spark, [*enumerate(texts + clean_texts)], ["spans", "row", "text_id"]
    )
    sanitised_df = personal_data.sanitise(docs)
    assert sanitised_df.columns == docs.columns
    sanitised_texts = [
        text for _, text in sorted(collect_rows(sanitised_df, "doc_id", "text"))
    ]
    assert sanitised_texts[len(texts) :] == clean_texts
    return sanitised_texts[: len(texts)]


def test_identifier_spans_match_reference_patterns(spark, no_broadcast):
    rng = random.Random(0)
    parts = [
        *"  ..@-+()é😀\n_a",
        "a@b.co",
        "x.y",
        "1.2.3.4",
        "256",
        "000000000000255.",
        "7",
        "+1 (",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "000000000000",
        "+44 20 7946 0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(2000),
        (None, "a@b.co_c@d.ee"),
        *[(-1, "1.1.1.1")] * 2,
    ]
    actual = collect_identifier_spans(documents(spark, rows, ["kind", "spans"]))
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_long_inputs_avoid_quadratic_time_and_deep_recursion(spark):
    size = 300_000
    texts = [
        "a" * size + " @",
        "1" * size,
        "1 " * size,
        "a@b" + ".c" * size,
        "a@b.c " * 20_000,
    ]
    spans_by_doc = dict(
        collect_identifier_spans(documents(spark, [*enumerate(texts)])).keys()
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]


def test_replaces_identifiers_with_placeholders_including_overlaps(spark):
    texts = [
        "é😀 a@b.co, 10.0.0.1",
        "x +4 111 111 111 111 111@pay.example y",
        "1.2.3.4@b.co!",
        None,
    ]
    expected = ["é😀 [email], [ip]", "x +[card][email] y", "[email]!", None]
    assert sanitise_texts(spark, texts) == expected


def test_redacts_identifiers_together_with_adjacent_numbers(spark):
    redactions = {
        "a +1 (202) 555-0143 4111111111111111 b": "a [numbers] b",
        "a +1 (202) 555-0143 10.20.30.40 b": "a [numbers] b",
        "Call +44 20 7946 0000. 2025 is near": "Call [numbers] is near",
        "a 10.0.0.17 4111 1111 1111 1111 11.0.0.1 b": "a [ip][numbers][ip] b",
        "a 4111111111111111 3782-822463-10005 b": "a [numbers] b",
    }
    clean_texts = [
        " ".join(map(str, range(1990, 2030))),
        "order 4111111111111112 12345",
        "about +1234567890123456789012 atoms, or +3 14 15",
    ]
    assert sanitise_texts(spark, [*redactions, *clean_texts]) == [
        *redactions.values(),
        *clean_texts,
    ]


def test_redacts_all_identifiers_in_long_text(spark):
    gaps = [f" {'é😀' * (i % 7 if i % 5000 else 1500)}\n" for i in range(60_000)]
    assert sanitise_texts(spark, ["kim@mail.example".join(gaps)]) == [
        "[email]".join(gaps)
    ]


def test_identifying_terms_are_removed_or_generalised(spark):
    # Vexley always co-occurs with the address, Zorvath appears once without it, and Quillon is common.
    notes = [
        " ".join(f"note{i}é{word}" for word in range(25 + 3 * i)) for i in range(8)
    ]
    texts = [
        f"{note}: Zorvath Vexley lives in Quillon, zv@mail.example" for note in notes
    ]
    expected = [f"{note}: [name]  lives in Quillon, [email]" for note in notes]
    assert sanitise_texts(spark, [*texts, "😀 I met ZORVATH."]) == [
        *expected,
        "😀 I met [name].",
    ]


def test_two_cooccurrences_trigger_redaction_only_when_significant(spark):
    texts = [
        "Vexley lives in Quillon, zv@mail.example",
        "Ask zv@mail.example for Vexley today",
    ]
    assert sanitise_texts(spark, texts) == [
        " lives in Quillon, [email]",
        "Ask [email] for  today",
    ]
    small_corpus_df = personal_data.sanitise(
        documents(spark, [*enumerate([*texts, "Nothing here"])])
    )
    assert sum("Vexley" in text for _, text in collect_rows(small_corpus_df)) == 2


def test_cooccurrences_in_duplicates_are_downweighted(spark):
    exact_duplicates = ["Orrin lives in 10.1.1.1"] * 30
    near_duplicates = [
        f"Zorvath lives in Quillon write to note{i} 10.2.2.2" for i in range(30)
    ]
    actual = sanitise_texts(
        spark, [*exact_duplicates, *near_duplicates, "I met Zorvath"]
    )
    assert actual[0] == "Orrin lives in [ip]"
    assert actual[30] == "[name] lives in Quillon write to note0 [ip]"
    assert actual[-1] == "I met Zorvath"


def test_entity_in_every_document_has_no_identifying_terms(spark):
    docs = documents(
        spark, [(doc_id, f"Shop page{doc_id} help@shop.example") for doc_id in range(9)]
    )
    expected = [(doc_id, f"Shop page{doc_id} [email]") for doc_id in range(9)]
    assert sorted(collect_rows(personal_data.sanitise(docs))) == expected


@pytest.mark.parametrize(
    "operator", [personal_data.sensitive_spans, personal_data.sanitise]
)
def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch, operator):
    plans, original_staged = [], personal_data.staged

    def record_plan_and_stage(df, about=None):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_staged(df, about)

    monkeypatch.setattr(personal_data, "staged", record_plan_and_stage)
    assert record_plan_and_stage(operator(documents(spark, []))).count() == 0
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
