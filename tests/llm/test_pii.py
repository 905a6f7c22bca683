"""Tests for replacing PII with surrogates. All names, addresses and numbers here are synthetic."""

from __future__ import annotations

import re
import time

import pytest

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.entities import (
    GIVEN_NAME_POOLS,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from stationflow.llm.names import GIVEN_NAME_ENDINGS, GIVEN_NAMES, TITLES
from stationflow.llm.pii import replace_personal_data
from stationflow.llm.surrogates import generate_surrogate, format_surrogate
from tests.build import collect_sorted_rows
from tests.llm import corpora

SECRET_KEY = b"only for tests"


def replace_pii_in_texts(spark, texts, key: bytes = SECRET_KEY) -> list[str]:
    result_df = replace_personal_data(corpora.documents(spark, texts), key)
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


@pytest.mark.parametrize(
    ("written", "kind", "form"),
    [
        (
            "Jo.D42@mail.example.org",
            "email",
            r"[A-Z][a-z]\.[A-Z]\d\d@[a-z]{4}\.[a-z]{7}\.org",
        ),
        ("иван@пример.рф", "email", r"[а-ѿ]{4}@[а-ѿ]{6}\.рф"),
        ("+1 (202) 555-0143", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("202.555.0143", "phone", r"\d{3}\.\d{3}\.\d{4}"),
        ("+44 20 7946 0018", "phone", r"\+44 \d\d \d{4} \d{4}"),
        ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
        ("9807915762804491", "card", r"9\d{15}"),
        ("000-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
        ("192.0.2.17", "ipv4", r"\d{3}\.\d\.\d\.\d\d"),
        (
            "2001:db8::8a2e:7334",
            "ipv6",
            r"[\da-f]{4}:[\da-f]{3}::[\da-f]{4}:[\da-f]{4}",
        ),
        ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    ],
)
def test_surrogate_preserves_entity_type_and_format(written, kind, form):
    text = f"({written})."
    ((start, end, detected_kind, value, _),) = find_mentions(text)
    surrogate = generate_surrogate(SECRET_KEY, kind, value, 0)
    replaced = text[1:start] + format_surrogate(kind, text[start:end], surrogate)
    assert (
        (detected_kind, end) == (kind, len(text) - 2)
        and replaced != written
        and re.fullmatch(form, replaced)
    )
    assert [mention.kind for mention in find_mentions(replaced)] == [kind]
    assert kind != "card" or luhn_remainder(surrogate) == 0
    assert kind != "iban" or iban_remainder(surrogate) == 1


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 of 2024-01-15 at 12:30:45 costs 1,299.00, or 300.1.2.3.",
        "Pi is 3.1415926535897932 and the hash is a1234567890123456b.",
        "The Big Apple. I met Anna. Then We left. DrMaria Things, std::vector and a@b.",
        "In 1999 the Road ended, 3 Big Stores shut on Elm Street. Er ging weg 5 Tage, Geh weg 2.",
    ],
)
def test_clean_text_has_no_mentions(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("written", "form"),
    [
        ("417B Old Quarry Road", r"\d{3}[A-Z] [A-Z][a-z]{2} [A-Z][a-z]{5} Road"),
        ("12, rue de la Fontaine", r"\d\d, rue de la [A-Z][a-z]{7}"),
        ("Calle del Molino, 7", r"Calle del [A-Z][a-z]{5}, \d"),
        ("Mühlenstraße 25a", r"[A-Z][a-z]{5}straße \d\d[a-z]"),
        ("Bremer Platz 3", r"[A-Z][a-z]{5} Platz \d"),
    ],
)
def test_address_surrogate_preserves_only_street_type_and_format(written, form):
    ((start, end, kind, value, _),) = find_mentions(f"{written}.")
    replaced = (
        format_surrogate(
            kind, written[:end], generate_surrogate(SECRET_KEY, kind, value, 0)
        )
        + written[end:]
    )
    assert (start, kind) == (0, "address") and re.fullmatch(form, replaced)
    assert not re.search("Quarry|Fontaine|Molino|Mühlen|Bremer", replaced)
    assert [mention.kind for mention in find_mentions(replaced)] == ["address"]


@pytest.mark.parametrize(
    ("written", "kind"),
    [
        ("192.0.2.17", "ipv4"),
        ("4111 1111 1111 1111", "card"),
        ("12@example.org", "email"),
    ],
)
def test_entity_after_street_name_is_not_parsed_as_house_number(written, kind):
    assert [mention.kind for mention in find_mentions(f"Gartenweg {written}")] == [kind]


def test_address_variants_share_a_surrogate_and_distinct_addresses_do_not(spark):
    full, abbreviated, neighbour = replace_pii_in_texts(
        spark, ["41 Quarry Street", "41 Quarry St", "43 Quarry St"]
    )
    assert (
        full == f"{abbreviated}reet"
        and abbreviated != neighbour
        and "Quarry" not in abbreviated + neighbour
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin, cyrillic, titled = replace_pii_in_texts(
        spark,
        [
            "Maria Novak met John Novak. Mrs. Novak thanked John.",
            "Ольга Петрова, Иван Петров",
            "Dr Novak",
        ],
    )
    pattern = r"(\w+) (\w+) met (\w+) \2\. Mrs\. \2 thanked \3\."
    female_name, surname, male_name = re.fullmatch(pattern, latin).groups()
    assert (
        female_name in GIVEN_NAMES["LATIN", "female"]
        and male_name in GIVEN_NAMES["LATIN", "male"]
    )
    assert (
        not {female_name, surname, male_name} & {"Maria", "Novak", "John"}
        and titled == f"Dr {surname}"
    )
    female_name, male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова, (\w+) [А-Я][а-я]+ов", cyrillic
    ).groups()
    assert (
        female_name in GIVEN_NAMES["CYRILLIC", "female"]
        and male_name in GIVEN_NAMES["CYRILLIC", "male"]
    )
    assert "Петров" not in cyrillic


def test_infers_gender_of_unlisted_names_from_titles_across_corpus(spark):
    texts = [
        "Frau Dr. Ingrid Holm",
        "Dr Ingrid Holm",
        "Mr Luca Holm",
        "Госпожа Любовь Ким",
    ]
    titled, untitled, male, cyrillic = (
        text.split()[-2] for text in replace_pii_in_texts(spark, texts)
    )
    assert titled == untitled and titled.endswith(
        tuple(GIVEN_NAME_ENDINGS["LATIN", "female"])
    )
    assert male.endswith(tuple(GIVEN_NAME_ENDINGS["LATIN", "male"]))
    assert cyrillic.endswith(tuple(GIVEN_NAME_ENDINGS["CYRILLIC", "female"]))


def test_replaces_uppercase_names_and_surnames_after_particles(spark):
    (text,) = replace_pii_in_texts(
        spark, ["EMMA BERG SPEAKS. Emma van der Berg met Mr al-Farsi."]
    )
    pattern = r"(\w+ \w+) SPEAKS\. (\w+) van der (\w+) met Mr al-\w+\."
    uppercase_name, given_name, surname = re.fullmatch(pattern, text).groups()
    assert uppercase_name == f"{given_name} {surname}".upper() and not re.search(
        "Emma|Berg|Farsi", text
    )


def test_generated_names_do_not_collide_with_listed_names_or_titles():
    names = ("Kim", "Novak")
    generated = {
        generate_surrogate(b"%d" % key, "name", name, 0)
        for key in range(40_000)
        for name in names
    }
    assert not generated & {*GIVEN_NAME_POOLS, *TITLES}


def test_format_variants_share_a_key_dependent_surrogate(spark):
    texts = ["jo@example.org +1 (202) 555-0143", "JO@EXAMPLE.ORG 202-555-0143"]
    first, second = replace_pii_in_texts(spark, texts)
    assert first.split()[0].upper() == second.split()[0]
    assert re.sub(r"\D", "", first) == "1" + re.sub(r"\D", "", second)
    assert replace_pii_in_texts(spark, texts, b"another")[0] != first


def test_surrogates_are_unique_and_exclude_real_values_in_small_value_space(
    spark, no_broadcast
):
    originals = [f"{name}@{host}.org" for name in range(10) for host in range(7)]
    replaced = replace_pii_in_texts(spark, originals + originals[:1] * 50)
    assert len(set(replaced)) == len(originals) and not set(replaced) & set(originals)
    assert replaced[len(originals) :] == replaced[:1] * 50


@pytest.mark.parametrize(
    "unit",
    ["a.", ".", "1", "1 ", "a@", "Anna ", "a:", "@a-", "Weg", "1 Ab-", "Mr van "],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_mentions("@ 1 " + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark):
    pii_row = (None, corpora.generate_text(1, 50_000) + " 😀 jo@example.org")
    rows = [*corpora.generate_edge_case_rows(), pii_row, pii_row]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    result_df = replace_personal_data(docs_df, SECRET_KEY)
    unchanged_df = result_df.filter("size(replacements) = 0")
    clean_df = corpora.documents(spark, corpora.generate_edge_case_rows())
    assert collect_sorted_rows(unchanged_df, "doc_id", "text") == collect_sorted_rows(
        clean_df, "doc_id", "text"
    )
    first, second = result_df.filter("size(replacements) > 0").collect()
    ((kind, start, end),) = first.replacements
    assert first == second and (kind, end) == ("email", len(pii_row[1]))
    assert first.text[:start] == pii_row[1][:start] and "example" not in first.text
    corpora.assert_conflicting_columns_preserved(result_df)
    assert replace_personal_data(docs_df.limit(0), SECRET_KEY).isEmpty()


def test_query_replaces_pii_and_preserves_other_text(spark, medium_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    before = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    after = collect_sorted_rows(
        queries.surrogate_texts(spark, medium_dir), "doc_id", "text"
    )
    values = [
        {match for _, t in rows for match in pii_pattern.findall(t)}
        for rows in (before, after)
    ]
    assert len(values[0]) == len(values[1]) > 0 and not values[0] & values[1]
    masked = [
        [(doc_id, pii_pattern.sub("", text)) for doc_id, text in rows]
        for rows in (before, after)
    ]
    assert masked[0] == masked[1]
