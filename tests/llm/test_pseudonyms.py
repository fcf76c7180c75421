"""Tests for PII detection and pseudonymisation. All names, numbers, addresses and secrets are synthetic."""

import re

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tilth.llm import pseudonyms
from tilth.llm.entities import find_mentions
from tilth.llm.jobs import pseudonymised_documents, read_corpus_table
from tilth.llm.names import GENDER_OF_NAME
from tilth.llm.pseudonyms import assign_surrogates, pseudonymise
from tilth.llm.surrogates import generate_surrogate, format_surrogate

KEY = b"made up for the tests"
IDENTIFIERS = [
    ("email", "write to {}.", "Zoë.kim+1@mail.example.org"),
    ("phone", "call {} now", "+1 (202) 555-0143"),
    ("phone", "call {} now", "202.555.0143"),
    ("phone", "call {} now", "+44 20 7946 0958"),
    ("card", "pay with {}!", "4111 1111 1111 1111"),
    ("card", "pay with {}!", "378282246310005"),
    ("iban", "send to {} today", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "number {}", "123-45-6789"),
    ("ipv4", "from {}.", "203.0.113.57"),
    ("ipv6", "from {} on", "2001:db8::8a2e:370:7334"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "API_KEY: {}", "Made-up-key-0042"),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [
        (mention["kind"], text[mention["start"] : mention["end"]])
        for mention in find_mentions(pa.array([text]))[0].as_py()
    ]


@pytest.mark.parametrize(("kind", "frame", "value"), IDENTIFIERS)
def test_surrogate_is_different_valid_identifier_with_same_format(kind, frame, value):
    assert extract_mentions(frame.format(value)) == [(kind, value)]
    (mention,) = find_mentions(pa.array([frame.format(value)]))[0].as_py()
    for attempt in range(4):
        surrogate = format_surrogate(
            value, kind, generate_surrogate(KEY, kind, mention["value"], attempt)
        )
        assert surrogate != value and extract_mentions(frame.format(surrogate)) == [
            (kind, surrogate)
        ]
        assert kind == "ipv6" or re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", value
        )


def test_no_false_positives_on_text_resembling_pii():
    assert not extract_mentions(
        "4111111111111112, v1.2.3.4.5, 999.1.1.1, 2024-01-02 12:30:45, 100-2000, @home, Apache License"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mrs Maria Keller met Peter Keller. KELLER said that Maria left.",
        "Анна Петрова и Иван Петров",
        "Dr. Keller",
    ]
    latin_text, cyrillic_text, honorific_text = (
        text
        for (text,) in collect_tuples(
            pseudonymise(documents(spark, texts), KEY).orderBy("doc_id").select("text")
        )
    )
    female_name, surname, male_name, upper_surname = re.fullmatch(
        r"Mrs (\w+) (\w+) met (\w+) \2\. (\w+) said that \1 left\.", latin_text
    ).groups()
    assert (GENDER_OF_NAME[female_name.lower()], GENDER_OF_NAME[male_name.lower()]) == (
        "female",
        "male",
    )
    assert (
        upper_surname == surname.upper()
        and honorific_text == f"Dr. {surname}"
        and not {female_name, surname, male_name} & {"Maria", "Keller", "Peter"}
    )
    female_name, male_name = re.fullmatch(
        r"([А-я]+) [А-я]+ова и ([А-я]+) [А-я]+ов", cyrillic_text
    ).groups()
    assert (GENDER_OF_NAME[female_name.lower()], GENDER_OF_NAME[male_name.lower()]) == (
        "female",
        "male",
    ) and "Петров" not in cyrillic_text


def test_edge_case_rows_are_unchanged_and_entity_variants_share_surrogate(spark):
    long_text = (
        "word " * 300_000
        + "🙂 A@example.org, a@example.org, b@example.org, (202) 555-0143, +1 202 555 0143"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, long_text),
        (20, long_text),
    ]
    docs_df = documents(spark, rows)
    result_df = pseudonymise(docs_df, KEY)
    assert result_df.columns == [*docs_df.columns, "n_entities", "entities"]
    assert_same_rows(
        result_df.filter("n_entities = 0").select("doc_id", "text"), rows[:-3]
    )
    changed_rows = result_df.filter("n_entities > 0 AND mentions = 'extra'").collect()
    assert len(changed_rows) == 3 and len({row.text for row in changed_rows}) == 1
    upper_email, lower_email, other_email, local_phone, intl_phone = (
        changed_rows[0].text[span.start : span.end] for span in changed_rows[0].entities
    )
    assert (
        upper_email == lower_email.capitalize()
        and lower_email != other_email
        and lower_email.split("@")[1] == other_email.split("@")[1] != "example.org"
    )
    assert (
        "1" + re.sub(r"\D", "", local_phone)
        == re.sub(r"\D", "", intl_phone)
        != "12025550143"
    )


def test_resolves_collisions_in_small_surrogate_space(spark):
    values = [f"{number:02d}" for number in range(20)]
    entities_df = spark.createDataFrame(
        [("phone", value) for value in values * 2], ["kind", "value"]
    )
    first_attempts = [generate_surrogate(KEY, "phone", value, 0) for value in values]
    assert len(set(first_attempts) - set(values)) < 20
    assert first_attempts != [
        generate_surrogate(b"another key", "phone", value, 0) for value in values
    ]
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, KEY).collect()
    ]
    assert len(surrogates) == len(set(surrogates) - set(values)) == 20


def test_exhausted_surrogate_space_raises(spark, monkeypatch):
    monkeypatch.setattr(pseudonyms, "MAX_ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="no free surrogate"):
        assign_surrogates(
            spark.createDataFrame(
                [("phone", digit) for digit in "0123456789"], ["kind", "value"]
            ),
            KEY,
        )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(documents(spark, [])).collect() == []


def test_sample_corpus_identifiers_are_replaced_and_other_documents_unchanged(
    spark, sample_dir
):
    original_texts = dict(
        collect_tuples(read_corpus_table(spark, sample_dir).select("doc_id", "text"))
    )
    pseudonymised_texts = dict(
        collect_tuples(
            pseudonymised_documents(spark, sample_dir).select("doc_id", "text")
        )
    )
    assert (
        pseudonymised_texts.keys() == original_texts.keys()
        and pseudonymised_texts != original_texts
    )
    for doc_id, text in original_texts.items():
        assert not any(
            value in pseudonymised_texts[doc_id]
            for value in re.findall(
                r"\d+@[\w.]+|555-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}", text
            )
        )
        assert re.search(r"\d", text) or pseudonymised_texts[doc_id] == text
