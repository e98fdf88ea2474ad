"""Pseudonymization preserves format and validity, is consistent and is reversible.

All numbers, addresses and credentials here are synthetic test data.
"""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from modelcensus.llm.feistel import FeistelCipher
from modelcensus.llm.pseudonyms import pseudonymize, pseudonymize_text
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tests.support.compare import assert_same_rows, collect, physical_plan, values

KEY = "made up for the test"
PII_SAMPLES = {
    "jane.doe42@mail.example.com": "email",
    "JANE.DOE42@MAIL.EXAMPLE.COM": "email",
    "élodie_ç@example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9807915762804490": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "social_security",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8:85a3:0:0:8a2e:370:7334": "ipv6",
    "2001:db8:85a3::8a2e:370:7334": "ipv6",
    "2001:0DB8:85A3:0000:0000:8A2E:0370:7334": "ipv6",
    "fe80::1ff:fe23:4567:890a": "ipv6",
    "1984-02-29": "date",
    "1984/02/29": "date",
    "29/02/1984": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
}
NON_PII_SAMPLES = [
    "1700000000001",
    "DE00370400440532013000",
    "666-05-1120",
    "078-00-1120",
    "256.1.1.1",
    "1.2.3.4.5",
    "2019 2020 2021 2022",
    "face::add(a::b)",
    "2001:1:2:3:4::5:6:7",
    "12:30:45",
    "31/02/1984",
    "2023-02-29",
    "1899-12-31",
    "Version 2.0.",
    "x4111111111111111",
    "commit " + "ab12" * 10,
    "@handle",
    "7" * 50_000,
    "a." * 20_000 + "@",
]
SENTENCES = [
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"',
    "+1 (017) 555-7713 97.51.17.173 7536784127813050 4845168114407329!! a.1@b.example###",
    "at 2020-05-17T10:00:00Z",
]


def luhn_checksum(number: str) -> int:
    digits = [
        int(d) * (1 + i % 2) for i, d in enumerate(re.sub(r"\D", "", number)[::-1])
    ]
    return sum(d // 10 + d % 10 for d in digits) % 10


@pytest.fixture(scope="module")
def results(spark) -> dict[str, dict]:
    docs = documents(
        spark, make_document_rows([*PII_SAMPLES, *NON_PII_SAMPLES, *SENTENCES])
    )
    result_df = docs.select("text", pseudonymize_text(col("text"), KEY).alias("found"))
    return {row["text"]: row["found"] for row in collect(result_df)}


@pytest.mark.parametrize("radices", [[10, 10, 10], [17, 97], [1, 90, 3, 4]])
def test_feistel_cipher_is_a_permutation(spark, radices):
    digits, place_value = [], 1
    for radix in radices:
        digits = [*digits, floor(col("id") / place_value) % radix]
        place_value = place_value * radix
    encrypted = FeistelCipher(KEY).digits(array(*digits), lit(radices), lit("tweak"))
    pairs = spark.range(place_value).select(array(*digits), encrypted).collect()
    assert sorted(after for _, after in pairs) == sorted(before for before, _ in pairs)
    assert sum(before == after for before, after in pairs) < 8


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_preserves_format(results, value):
    pseudonym = results[value]["text"]
    assert results[value]["kinds"] == [PII_SAMPLES[value]]
    assert pseudonym != value
    assert re.sub(r"\w", "x", pseudonym) == re.sub(r"\w", "x", value)
    if PII_SAMPLES[value] == "card":
        assert luhn_checksum(pseudonym) == luhn_checksum(value)
    if PII_SAMPLES[value] == "iban":
        compact = pseudonym.replace(" ", "")
        assert (
            int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
        )
    if PII_SAMPLES[value].startswith("ip"):
        ipaddress.ip_address(pseudonym)


def test_pseudonyms_are_consistent_across_formats(results):
    pseudonyms = {value: results[value]["text"] for value in PII_SAMPLES}
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert pseudonyms["+1 (017) 555-7713"] == "+1 (" + pseudonyms[
        "017-555-7713"
    ].replace("-", ") ", 1)
    assert (
        pseudonyms["JANE.DOE42@MAIL.EXAMPLE.COM"].lower()
        == pseudonyms["jane.doe42@mail.example.com"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["1984/02/29"], "%Y/%m/%d").date() == expected_date
    )
    assert (
        len(
            {
                ipaddress.ip_address(pseudonyms[value])
                for value in PII_SAMPLES
                if "7334" in value
            }
        )
        == 1
    )


def test_slash_dates_preserve_day_month_order(spark):
    days = [date(1984, 1, 1) + timedelta(days=offset) for offset in range(366)]
    dates = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    ((pseudonymized,),) = values(
        pseudonymize(documents(spark, make_document_rows([" ".join(dates)])), KEY),
        "text",
    )
    assert [int(d[:2]) > 12 for d in pseudonymized.split()] == [
        int(d[:2]) > 12 for d in dates
    ]
    assert sum(map(str.__eq__, pseudonymized.split(), dates)) < 3
    restored_df = pseudonymize(
        documents(spark, make_document_rows([pseudonymized])), KEY, inverse=True
    )
    assert values(restored_df, "text") == [(" ".join(dates),)]


def test_non_pii_is_unchanged(results):
    assert all(results[text] == {"text": text, "kinds": []} for text in NON_PII_SAMPLES)


def test_detects_adjacent_and_embedded_pii(results):
    pii_types = [results[sentence]["kinds"] for sentence in SENTENCES]
    assert pii_types == [
        ["credential"],
        ["phone", "ipv4", "card", "card", "email"],
        ["date"],
    ]


def test_pseudonyms_are_reversible_only_with_same_key(spark):
    long_text = ", and ".join([*PII_SAMPLES, *SENTENCES] * 40)
    docs = documents(
        spark, make_document_rows([*PII_SAMPLES, long_text, long_text]) + EDGE_CASE_ROWS
    )
    pseudonymized_df = spark.createDataFrame(pseudonymize(docs, KEY).toArrow())
    assert values(pseudonymized_df, "text") != values(docs, "text")
    assert_same_rows(pseudonymize(pseudonymized_df, KEY, inverse=True), collect(docs))
    assert values(
        pseudonymize(pseudonymized_df, "another", inverse=True), "text"
    ) != values(docs, "text")


def test_plan_has_no_python_udfs_or_shuffles(spark, samples):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(pseudonymize(docs, KEY))
    )
    assert collect(pseudonymize(documents(spark, []), KEY)) == []
