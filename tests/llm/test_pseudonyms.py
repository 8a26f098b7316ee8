"""Tests that pseudonymization is format-preserving, consistent and reversible with the key."""

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import documents, with_clashing_columns
from tillflow.llm import queries
from tillflow.llm.feistel import permute
from tillflow.llm.pseudonyms import pseudonymize, replace_values

# The key and all PII in this module are synthetic test data.
KEY = "made-up key"
VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "social_security",
    "192.0.2.41": "ip_address",
    "DE89 3704 0044 0532 0130 00": "bank_account",
    "GB82WEST12345698765432": "bank_account",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "February 29, 1984": "date",
    "Jo.Doe-42@mail.example.com": "email",
    "jo.doe-42@mail.example.com": "email",
}
NON_PII_TEXT = (
    "4111111111111112, 2023-02-30, 666-12-3456, 10.0.0.256, 1.2.3.4.5, x4111111111111111, "
    "0.4111111111111111, DE88 3704 0044 0532 0130 00, version 2.0, @home, 12345, "
    "30/02/1984, 13/13/1984, 4821 4111 1111 1111 1112"
)
# The second digit group could also be the start of a card number.
AMBIGUOUS_CARD = "5555 5555 5555 4444"
ADJACENT_VALUES = (
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "1984-02-29",
    "1984.jo@example.com",
)


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [*VALUES, NON_PII_TEXT, " ".join(VALUES), "1984-02-29T10:00:00"]
    texts.append("12/2027 4111 1111 1111 1111 2028")
    texts += [
        "29/02/1984",
        "29/2/1984",
        "order 4821 4111 1111 1111 1111 12/27",
        ADJACENT_VALUES[-1],
    ]
    texts += [
        AMBIGUOUS_CARD,
        *(f"{AMBIGUOUS_CARD} {other}" for other in ("4821", *ADJACENT_VALUES)),
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn("original", F.col("text"))
    rows = collect_rows(pseudonymize(docs_df, KEY), "original", "text", "replaced")
    return {original: (text, pii_types) for original, text, pii_types in rows}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    digits = [int(digit) for digit in reversed(extract_digits(card))]
    return sum(digits[0::2] + [sum(divmod(2 * n, 10)) for n in digits[1::2]]) % 10 == 0


def test_replaces_values_and_preserves_format(replaced):
    def get_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for value, pii_type in VALUES.items():
        text, pii_types = replaced[value]
        assert text != value and pii_types == [pii_type]
        assert get_format_mask(text) == get_format_mask(value) or value.startswith(
            "February"
        )


def test_pseudonyms_are_valid(replaced):
    for card in ("4111111111111111", "3782-822463-10005"):
        assert passes_luhn(replaced[card][0])
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        iban = replaced[account][0].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert ipaddress.ip_address(replaced["192.0.2.41"][0])
    assert 1900 <= date.fromisoformat(replaced["1984-02-29"][0]).year <= 2099


def test_pseudonyms_are_consistent_across_formats_and_documents(replaced):
    pseudonyms = {value: text for value, (text, _) in replaced.items()}
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jo.Doe-42@mail.example.com"].lower()
        == pseudonyms["jo.doe-42@mail.example.com"]
    )
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert pseudonyms["29.02.1984"] == f"{day:%d.%m.%Y}"
    assert pseudonyms["February 29, 1984"] == f"{day:%B} {day.day}, {day.year}"
    assert pseudonyms["1984-02-29T10:00:00"] == f"{day}T10:00:00"
    assert pseudonyms[" ".join(VALUES)] == " ".join(
        pseudonyms[value] for value in VALUES
    )


def test_detects_card_adjacent_to_year(replaced):
    card, _ = replaced["4111 1111 1111 1111"]
    assert replaced["12/2027 4111 1111 1111 1111 2028"] == (
        f"12/2027 {card} 2028",
        ["card"],
    )


def test_detects_card_adjacent_to_four_digit_group(replaced):
    card = replaced["4111 1111 1111 1111"][0]
    other_card = replaced[AMBIGUOUS_CARD][0]
    expected = f"order 4821 {card} 12/27", ["card"]
    assert replaced["order 4821 4111 1111 1111 1111 12/27"] == expected
    assert other_card != AMBIGUOUS_CARD and replaced[f"{AMBIGUOUS_CARD} 4821"] == (
        f"{other_card} 4821",
        ["card"],
    )


@pytest.mark.parametrize("other", ADJACENT_VALUES)
def test_detects_pii_immediately_after_card(replaced, other):
    (card, _), (text, pii_types) = replaced[AMBIGUOUS_CARD], replaced[other]
    assert pii_types and replaced[f"{AMBIGUOUS_CARD} {other}"] == (
        f"{card} {text}",
        ["card", *pii_types],
    )


def test_unambiguous_day_first_date_is_replaced_consistently(replaced):
    day = date.fromisoformat(replaced["1984-02-29"][0])
    assert replaced["29/02/1984"] == (f"{day:%d/%m/%Y}", ["date"])
    assert replaced["29/2/1984"] == (f"{day.day}/{day.month}/{day.year}", ["date"])


def test_preserves_card_network_prefix(replaced):
    cards = [value for value, pii_type in VALUES.items() if pii_type == "card"]
    assert [replaced[card][0][:2] for card in cards] == [card[:2] for card in cards]


def test_invalid_candidates_are_unchanged(replaced):
    assert replaced[NON_PII_TEXT] == (NON_PII_TEXT, [])


def test_feistel_network_permutes_domain_and_depends_on_key_and_tweak(spark):
    radices = F.lit([7, 10, 3])
    domain_df = spark.range(210).selectExpr(
        "array(int(id % 7), int(id % 10), int(id % 3)) AS number"
    )
    number, tweak = F.col("number"), F.lit("t")
    encrypted = permute(number, radices, KEY, tweak)
    variants = permute(number, radices, "other", tweak), permute(
        number, radices, KEY, F.lit("u")
    )
    decrypted = permute(encrypted, radices, KEY, tweak, inverse=True)
    rows = collect_rows(domain_df.select(number, encrypted, decrypted, *variants))
    plaintexts, ciphertexts, restored, *variant_ciphertexts = zip(*rows)
    assert sorted(ciphertexts) == sorted(plaintexts) and restored == plaintexts
    for other in (plaintexts, *variant_ciphertexts):
        assert sum(a == b for a, b in zip(ciphertexts, other)) < 8


def test_handles_edge_case_rows_and_long_text(spark, replaced):
    filler = "word 7 " * 200_000 + "9" * 100_000 + " " + "a" * 100_000
    rows = [
        (1, None),
        (None, ""),
        (3, "plain"),
        (3, "plain"),
        (4, f"{filler} 192.0.2.41"),
    ]
    result_df = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    last_row = 4, f"{filler} {replaced['192.0.2.41'][0]}", ["ip_address"]
    expected = [(*row, []) for row in rows[:-1]] + [last_row]
    assert_same_rows(result_df.select("doc_id", "text", "replaced"), expected)
    assert collect_rows(pseudonymize(documents(spark, []), KEY)) == []


def test_query_uses_no_python_udfs_and_is_reversible_with_key(spark, sample_data):
    session = spark.newSession()
    data_dir = sample_data / "sf0.01"
    session.conf.set("spark.tillflow.pseudonyms.secret", KEY)
    result_df = queries.pseudonymized_documents(session, str(data_dir))
    assert "Python" not in get_physical_plan(result_df)
    restored = replace_values(F.col("text"), KEY, inverse=True)["text"]
    rows = collect_rows(
        result_df.select("doc_id", "text", "n_replaced", restored.alias("restored"))
    )
    originals = dict(
        collect_rows(
            session.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert {doc_id: restored for doc_id, _, _, restored in rows} == originals
    assert all(
        (text != originals[doc_id]) == (count > 0) for doc_id, text, count, _ in rows
    )
    pii_pattern = re.compile(r"\S+@\S+|\d{16}|555-\d{4}|\d+\.\d+\.\d+\.\d+")
    matches = [
        (value, row[1])
        for row in rows
        for value in pii_pattern.findall(originals[row[0]])
    ]
    assert matches
    for value, text in matches:
        assert (value in text) == (value.isdigit() and not passes_luhn(value))
