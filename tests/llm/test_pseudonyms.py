"""Tests for PII pseudonymisation. All addresses, numbers and keys are fake or public examples."""

import random
import re
import string

import pytest

from tests.compare import assert_same_rows, table_to_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tickloom.llm.feistel import FeistelCipher
from tickloom.llm.pseudonyms import pseudonymise, restore, pseudonymise_text

KEY = b"key made up for the test"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)

VALID_PII = {
    "Zoé.Doe+42@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "192.0.2.17": "ipv4",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII = (
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "192.0.2.256",
        "1.2.3.4.5",
        "666-05-1120",
    ),
    *(
        "2023-02-29",
        "1776-07-04",
        "Version 2.0.",
        "ab4111111111111111",
        "0.4111111111111111",
    ),
    *(
        "name@host",
        "password: required",
        "token = 12",
        "commit 0123456789abcdef0123456789abcdef",
    ),
)
SECRETS = {
    'token = "{}"': "0123456789abcdef0123456789abcdef01234567",
    "export MADE_UP_API_KEY={}": "Made-Up_key+42/xyz",
    '{{"password": "{}"}}': "madeup123.madeup456",
}


def pseudonymize(value: str) -> str:
    return pseudonymise_text(value, FORWARD)[0]


@pytest.mark.parametrize("bound", [1, 2, 10, 17, 1000])
def test_feistel_cipher_is_an_invertible_permutation(bound):
    permuted = [FORWARD.permute(number, bound, "tweak") for number in range(bound)]
    assert sorted(permuted) == list(range(bound))
    assert [BACKWARD.permute(value, bound, "tweak") for value in permuted] == list(
        range(bound)
    )


@pytest.mark.parametrize(("value", "kind"), VALID_PII.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"see ({value}), or {value}."
    masked, spans = pseudonymise_text(text, FORWARD)
    assert [(pii_type, text[start:end]) for pii_type, start, end in spans] == [
        (kind, value)
    ] * 2
    assert (
        value not in masked
        and masked != pseudonymise_text(text, FeistelCipher(b"other"))[0]
    )
    for predicate in (str.isdigit, str.isupper, str.islower):
        assert list(map(predicate, masked)) == list(map(predicate, text))
    assert pseudonymise_text(masked, BACKWARD) == (text, spans)


@pytest.mark.parametrize("value", INVALID_PII)
def test_invalid_pii_is_left_unchanged(value):
    assert pseudonymise_text(value, FORWARD) == (value, [])


@pytest.mark.parametrize(("line", "secret"), SECRETS.items())
def test_replaces_secret_value_and_preserves_key_name(line, secret):
    masked, [(kind, start, end)] = pseudonymise_text(line.format(secret), FORWARD)
    pseudonym = masked[start:end]
    assert kind == "secret" and pseudonym != secret and masked == line.format(pseudonym)
    assert [c in string.hexdigits for c in pseudonym] == [
        c in string.hexdigits for c in secret
    ]
    assert pseudonymize(f"Secret: {secret}.") == f"Secret: {pseudonym}."
    assert pseudonymise_text(masked, BACKWARD)[0] == line.format(secret)


def test_very_long_secret_is_fully_replaced():
    text = "token=" + "0123456789abcdef" * 4000
    assert "0123456789abcdef" not in pseudonymize(text)
    assert pseudonymise_text(pseudonymize(text), BACKWARD)[0] == text


def test_pseudonyms_are_consistent_across_formats():
    year, month, day = pseudonymize("2024-02-29").split("-")
    assert (
        pseudonymize("29.02.2024 02/29/2024")
        == f"{day}.{month}.{year} {month}/{day}/{year}"
    )
    assert pseudonymize("4111-1111-1111-1111").replace("-", "") == pseudonymize(
        "4111111111111111"
    )
    international, national = (
        re.sub(r"\D", "", pseudonymize(x))
        for x in ("+1 (202) 555-0143", "202-555-0143")
    )
    assert international == f"1{national}"
    assert pseudonymize("JO@EXAMPLE.ORG").lower() == pseudonymize("jo@example.org")


def test_random_value_combinations_round_trip():
    rng = random.Random(0)
    secret_lines = [line.format(secret) for line, secret in SECRETS.items()]
    for _ in range(2500):
        values = rng.choices(
            [*VALID_PII, *INVALID_PII, *secret_lines, "token=", "7", "word"], k=4
        )
        text = "".join(
            value + rng.choice(["", " ", " ", "\n", ".", "-"]) for value in values
        )
        assert pseudonymise_text(pseudonymize(text), BACKWARD)[0] == text


def test_documents_share_pseudonyms_and_round_trip(spark):
    rows = [
        (1, "at 192.0.2.17"),
        (2, f"{generate_text(1, 50_000)} 192.0.2.17"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    masked_df = pseudonymise(docs_df, KEY)
    first, second, *edge_case_rows = masked_df.collect()
    assert first.text[3:] == second.text[-10:] == pseudonymize("192.0.2.17")
    assert [(row.doc_id, row.text, row.spans) for row in edge_case_rows] == [
        (*r, []) for r in make_edge_case_rows()
    ]
    assert_same_rows(restore(masked_df, KEY).drop("spans"), table_to_rows(docs_df))
    assert pseudonymise(make_documents_df(spark, []), KEY).isEmpty()
