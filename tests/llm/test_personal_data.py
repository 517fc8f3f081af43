"""All addresses, numbers and keys in this module are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

from staywise.llm.personal_data import find_personal_data
from staywise.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    uses_python_udf,
    read_parquet_rows,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_text(spark, texts: list[str | None]) -> dict:
    return {
        row.text: row.spans
        for row in find_personal_data(
            create_df(spark, [(None, text) for text in texts])
        ).collect()
    }


def test_query_matches_regex_reference(spark, medium):
    texts = dict(read_parquet_rows(medium, "documents", "doc_id", "text"))
    result_df = personal_data_spans(spark, medium)
    for row in result_df.collect():
        expected = reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == [span[0] for span in expected].count(kind)
            for kind in REFERENCE_RULES
        )
    assert not texts and not uses_python_udf(result_df)


def test_randomly_concatenated_fragments_match_regex_reference(spark):
    fragments = [
        *[
            "ann@mail.test",
            "a@b.c_d@e.f",
            "@",
            "x",
            ".",
            "-",
            " ",
            "+",
            "_",
            "😀",
            "é",
            "\n",
            "7",
            "(",
            ")",
            ", ",
        ],
        *[
            "10.0.0.255",
            "1.2.3.256",
            "0001.2.3.4",
            "4111 1111-1111 1111",
            "4111111111111112",
            "30569309025904",
        ],
        *["+1 (202) 555-0100", "+123456789", "99999999999.1.1.1", "٣"],
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)),
    ]
    for text, spans in collect_spans_by_text(spark, texts).items():
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text


def test_checksums_and_context_determine_matches_and_scores(spark):
    key = "9f2c4e6a8b0d1f3a5c7e9b2d4f6a8c0e"
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000": [],
        "SSN: 078-05-1120": [("ssn", 5, 16, 0.7)],
        "part 078-05-1120": [],
        "SSN: 000-05-1120": [],
        f'api_key = "{key}"': [("secret", 11, 43, 0.6)],
        f"monkey {key}": [],
        f"key checksum {key}": [],
        "server 1.2.3.4": [("ip", 7, 14, 0.9)],
        "version 1.2.3.4": [("ip", 8, 15, 0.3)],
    }
    assert {
        text: list(map(tuple, spans))
        for text, spans in collect_spans_by_text(spark, list(cases)).items()
    } == cases


def test_context_window_spans_other_matches_and_ibans_end_at_country_length(spark):
    key = "9f2c4e6a8b0d1f3a5c7e9b2d4f6a8c0e"
    malta_iban = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"
    belgium_iban = "BE68 5390 0754 7034"
    cases = {
        f"AWS_SECRET_ACCESS_KEY={key}": [key],
        f"database_admin_password = {key}": [key],
        "SSN: 078-05-1120, 219-09-9999": ["078-05-1120", "219-09-9999"],
        "078-05-1120, 219-09-9999 (SSN)": ["078-05-1120", "219-09-9999"],
        malta_iban: [malta_iban],
        f"{belgium_iban} 100 EUR": [belgium_iban],
        f"{belgium_iban} {malta_iban}": [belgium_iban, malta_iban],
    }
    for padding in ("😀\n" * count for count in range(100, 135)):
        cases |= {
            f"{padding}key{' ' * 37}{key}": [key],
            f"{padding}key{' ' * 38}{key}": [],
        }
        cases |= {
            f"{padding}{key}{' ' * 17}key": [key],
            f"{padding}{key}{' ' * 18}key": [],
        }
    for text, spans in collect_spans_by_text(spark, list(cases)).items():
        assert [
            text[span.start : span.end]
            for span in spans
            if span.kind not in REFERENCE_RULES
        ] == cases[text], text


def test_handles_very_long_runs_and_many_matches(spark):
    many_ips = "é 1.2.3.4, " * 20_000
    long_word = "a" * 10**6 + " @"
    long_number = "1 " * 10**6
    long_email = "a@b" + ".c" * 200_000
    spans_by_text = collect_spans_by_text(
        spark, [many_ips, long_word, long_number, long_email]
    )
    assert [span[:3] for span in spans_by_text[many_ips]] == reference_spans(many_ips)
    assert spans_by_text[long_word] == spans_by_text[long_number] == []
    assert [span[:3] for span in spans_by_text[long_email]] == [
        ("email", 0, len(long_email))
    ]
