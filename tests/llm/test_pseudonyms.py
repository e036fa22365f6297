"""Tests for format-preserving pseudonymization. All numbers, dates and addresses are synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinetrace.llm import jobs
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.feistel import FeistelCipher
from kinetrace.llm.personal_formats import ALPHABETS
from kinetrace.llm.pseudonyms import derive_corpus_secret, restore, rewrite_text
from tests.llm.samples import generate_text

FORWARD = FeistelCipher.from_secret("made up")
BACK = FeistelCipher.from_secret("made up", -1)
PII_SAMPLES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789"],
    "phone": ["+1 (476) 555-0129", "476-555-0129", "+14765550129", "+44 20 7946 0958"],
    "ipv4": ["192.0.2.17", "1.2.3.4"],
    "ipv6": [
        "2001:db8::8a2e:370:7334",
        "FE80::1",
        "2001:0db8:0000:0000:0000:0000:0000:0042",
    ],
    "mac": ["00:00:5e:00:53:af", "00-00-5E-00-53-01", "00:11:22:33:44:55"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "29/02/2020",
        "3/5/1999",
        "1900/01/01",
    ],
    "email": ["Jane.Doe42@mail.example.com", "ü@example.org"],
}


def masked(text: str) -> str:
    return rewrite_text(text, FORWARD)[0]


def format_mask(text: str) -> str:
    return re.sub(
        r"[^\W\d]", lambda match: "aA"[match[0].isupper()], re.sub(r"\d", "9", text)
    )


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_permutes_domain_without_fixed_points(size):
    permuted = [FORWARD.number(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(encrypted != value for value, encrypted in enumerate(permuted))
    assert [BACK.number(encrypted, size, "test") for encrypted in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"), [(k, v) for k in PII_SAMPLES for v in PII_SAMPLES[k]]
)
def test_pseudonyms_preserve_format_and_round_trip(kind, value):
    text = f"😀\nSee {value}, OK."
    masked_text, replacements = rewrite_text(text, FORWARD)
    assert replacements == [(kind, 6, 6 + len(value))]
    assert value not in masked_text and format_mask(masked_text) == format_mask(text)
    assert rewrite_text(masked_text, BACK) == (text, replacements)
    assert masked_text != rewrite_text(text, FeistelCipher.from_secret("another"))[0]


@pytest.mark.parametrize(
    "name", ["Иван.Петров", "Νίκη", "Łšż", "王小明", "さくら", "민준", "דוד", "علي"]
)
def test_non_ascii_emails_preserve_format_and_round_trip(name):
    address = f"{name}@example.org"
    masked_address = masked(address)
    assert masked_address != address and format_mask(masked_address) == format_mask(
        address
    )
    assert rewrite_text(masked_address, BACK)[0] == address


def test_alphabets_are_disjoint_and_round_trip_through_case_conversion():
    letters = "".join(ALPHABETS)
    assert len(set(letters)) == len(letters) and re.fullmatch(r"\w+", letters)
    assert all(letter.upper().lower() == letter for letter in letters)
    assert all(
        len({letter.islower() for letter in alphabet}) == 1 for alphabet in ALPHABETS
    )


def test_network_address_pseudonyms_are_consistent_across_formats():
    address = ipaddress.IPv6Address("2001:db8::a2e:70:7334")
    variants = (address.compressed, address.exploded, address.exploded.upper())
    (masked_address,) = {ipaddress.IPv6Address(masked(variant)) for variant in variants}
    assert masked_address != address
    assert masked("00-00-5E-00-53-AF") == masked("00:00:5e:00:53:af").upper().replace(
        ":", "-"
    )


@pytest.mark.parametrize(
    "text",
    [
        "1 add::face",
        "2020:10:30",
        "2001::1::2",
        "20-01-05-12-30-45",
        "de:ad:be:ef:00:1a:2b:cc",
    ],
)
def test_network_address_lookalikes_are_unchanged(text):
    assert masked(text) == text


@pytest.mark.parametrize("form", ["%b %d, %Y", "%b. %d %Y", "%d-%b-%Y", "%d %b %Y"])
def test_dates_with_abbreviated_months_stay_valid_and_round_trip(form):
    for day_offset in range(366):
        text = (date(2020, 1, 1) + timedelta(day_offset)).strftime(form)
        masked_text = masked(text)
        assert masked_text != text and rewrite_text(masked_text, BACK)[0] == text
        assert datetime.strptime(
            masked_text, form.replace("%b", "%B") if "May" in text else form
        )


def test_pseudonyms_pass_independent_validation():
    digits = [int(digit) for digit in masked(PII_SAMPLES["card"][0])]
    assert (sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) % 10 == 0
    iban = masked(PII_SAMPLES["iban"][0])
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert ipaddress.ip_address(masked("255.255.255.255"))


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonyms_are_consistent_across_formats(day):
    masked_day = date.fromisoformat(masked(day.isoformat()))
    for fmt in ("%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y", "%Y-%m-%dT10:00"):
        assert (
            masked(day.strftime(fmt)) == masked_day.strftime(fmt) != day.strftime(fmt)
        )


def test_card_and_phone_pseudonyms_are_consistent_across_formats():
    for variants in (PII_SAMPLES["card"][:2], PII_SAMPLES["phone"][:3]):
        assert len({re.sub(r"\D", "", masked(value))[-10:] for value in variants}) == 1


def test_adjacent_values_are_masked_independently():
    values = [samples[0] for samples in PII_SAMPLES.values()]
    for sequence in (values, values[::-1], ["+1 (017) 555-0129", "27.65.93.188"]):
        assert masked(" ".join(sequence)) == " ".join(map(masked, sequence))


def test_invalid_values_and_prose_are_unchanged():
    invalid = (
        "4111111111111112, DE00370400440532013000, 666-45-6789, 256.1.1.1, 2021-02-29"
    )
    text = f"{invalid}, 1.2.3.4.5, version 2.0, 1700000000004, 12345, a@b {generate_text(300, 0)}"
    assert rewrite_text(text, FORWARD) == (text, [])


def test_job_is_reversible_with_corpus_secret(spark, corpus, texts):
    result_df = jobs.pii_pseudonyms(spark, corpus)
    actual = result_df.collect()
    assert all(
        ((row.doc_id, row.text) in texts) == (row.n_replaced == 0) for row in actual
    )
    assert any(row.n_replaced for row in actual)
    secret = derive_corpus_secret(read_documents(spark, corpus).repartition(5))
    restored = restore(result_df, secret).select("doc_id", "text").collect()
    assert Counter(map(tuple, restored)) == Counter(texts)


def test_configured_secret_gives_consistent_pseudonyms_across_corpora(
    spark, make_corpus, setting
):
    setting(jobs.SECRET_CONFIG_KEY, "made up")
    corpus_dir = make_corpus([(1, "at 192.0.2.17"), (2, "192.0.2.17 again")])
    actual = jobs.pii_pseudonyms(spark, corpus_dir).collect()
    assert all(masked("192.0.2.17") in row.text for row in actual)
