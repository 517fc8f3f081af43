"""Finding personal data with Spark's own functions: patterns propose, checksums confirm, context words score.

Everything is one projection, with no shuffle. The patterns use possessive quantifiers and start only where a
run of their characters starts, so a very long word or number costs linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import struct_of
from staywise.llm.columns import let, cumulative_sums, text_or_empty

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_SCORE_POINTS = 30
CHUNK_CHARS = 256
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "isbn",
    "invoice",
    "order",
    "serial",
    "checksum",
    "commit",
)
# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex: try the country's length first to avoid consuming trailing text, then any length."""
    country_patterns = [
        f"(?<={'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    fallback_pattern = (
        "[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    )
    return f"(?<![A-Za-z0-9])[A-Z]{{2}}(?=[0-9])(?:{'|'.join([*country_patterns, fallback_pattern])})(?![A-Za-z0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN's mod-97 checksum, mapping the letters A to Z to 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_digit = remainder * 10 + code - ord("0")
        with_letter = remainder * 100 + code - ord("A") + 10
        return F.when(code <= ord("9"), with_digit).otherwise(with_letter) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class PiiDetector:
    """One kind of personal data.

    A text is searched only if it holds `hint`, a cheap pattern that every match contains. A match that
    `confirm` accepts starts at `points` out of 100, gains for one of `context_words` nearby and loses for one
    of `DOUBT_WORDS`. A `certain` kind is reported whatever its score.
    """

    kind: str
    pattern: str
    hint: str
    points: int
    context_words: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    certain: bool = False


PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        points=80,
        context_words=(
            "email",
            "e-mail",
            "mail",
            "mailto",
            "contact",
            "courriel",
            "correo",
        ),
        certain=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        points=60,
        context_words=("ip", "address", "host", "server", "client", "login"),
        confirm=_is_ipv4_address,
        certain=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        hint="[0-9]",
        points=70,
        context_words=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        confirm=_is_card_number,
        certain=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        points=70,
        context_words=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        confirm=lambda match: F.length(_extract_digits(match)).between(10, 15),
        certain=True,
    ),
    PiiDetector(
        "iban",
        _iban_pattern(),
        hint="[A-Z][0-9]{2}",
        points=80,
        context_words=(
            "iban",
            "account",
            "bank",
            "transfer",
            "konto",
            "compte",
            "cuenta",
        ),
        confirm=passes_mod_97,
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]{2}-",
        points=40,
        context_words=("ssn", "social security", "taxpayer"),
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    PiiDetector(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        hint="[0-9]",
        points=30,
        context_words=(
            "token",
            "secret",
            "password",
            "passwd",
            "key",
            "apikey",
            "bearer",
        ),
        confirm=lambda match: match.rlike("[0-9][A-Za-z]")
        & match.rlike("[A-Za-z][0-9]"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = PII_DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans` with the kind, start, end and score of each match, sorted by start and then by `detectors` order.

    Offsets are zero-based code point positions with an exclusive end. Each detector finds the leftmost
    non-overlapping matches, and a match that fails validation is dropped without retrying its substrings. Spans of
    different kinds may overlap. A null or empty text has no spans. Rows are processed independently, so ids and
    duplicates have no effect.
    """

    def build_spans(text: Column) -> Column:
        all_spans = F.concat(
            *(
                _detect_spans(text, detector, rank, min_score)
                for rank, detector in enumerate(detectors)
            )
        )
        fields = ("kind", "start", "end", "score")
        return F.transform(
            F.sort_array(all_spans),
            lambda span: struct_of({name: span[name] for name in fields}),
        )

    return docs.withColumn("spans", let(text_or_empty(), build_spans))


def _detect_spans(
    text: Column, detector: PiiDetector, rank: int, min_score: float
) -> Column:
    """Return the scored spans for one detector.

    Spark scans a string from the start to locate an offset, so context is extracted from short chunks of the text.
    """

    def score_span(chunks: Column, span: Column) -> Column:
        left_context = _substring_from_chunks(
            chunks, F.greatest(span.start - CONTEXT_BEFORE, F.lit(0)), span.start
        )
        score = _score_context(
            F.concat_ws(
                " ",
                left_context,
                _substring_from_chunks(chunks, span.end, span.end + CONTEXT_AFTER),
            ),
            detector,
        )
        return struct_of(
            {
                "start": span.start,
                "rank": rank,
                "kind": detector.kind,
                "end": span.end,
                "score": score,
            }
        )

    def score_spans(spans: Column) -> Column:
        text_chunks = F.when(
            F.size(spans) > 0,
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0),
        )
        return let(
            text_chunks,
            lambda chunks: F.transform(spans, lambda span: score_span(chunks, span)),
        )

    scored_spans = let(_find_validated_matches(text, detector), score_spans)
    accepted_spans = F.filter(
        scored_spans, lambda span: span.score >= (0 if detector.certain else min_score)
    )
    return F.when(text.rlike(detector.hint), accepted_spans).otherwise(F.array())


def _find_validated_matches(text: Column, detector: PiiDetector) -> Column:
    """Return the start and end offsets of the matches that pass validation.

    The matches and the gaps between them cover the text, so offsets are cumulative sums of their lengths.
    """

    def to_span_if_valid(match: Column, end: Column) -> Column:
        return F.when(
            detector.confirm(match),
            struct_of({"start": end - F.length(match), "end": end}),
        )

    def locate_matches(parts: Column) -> Column:
        segment_lengths = F.transform(
            parts.matches,
            lambda match, index: F.length(parts.gaps[index]) + F.length(match),
        )
        return F.filter(
            F.zip_with(
                parts.matches, cumulative_sums(segment_lengths), to_span_if_valid
            ),
            F.isnotnull,
        )

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return let(
        struct_of({"matches": matches, "gaps": F.split(text, detector.pattern)}),
        locate_matches,
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the text from `start` to `end`, which must be at most `CHUNK_CHARS` apart."""
    joined_chunks = F.array_join(
        F.slice(chunks, (start / CHUNK_CHARS).cast("int") + 1, 2), ""
    )
    return F.substr(
        joined_chunks, (start % CHUNK_CHARS + 1).cast("int"), (end - start).cast("int")
    )


def _score_context(context: Column, detector: PiiDetector) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
            if words
            else F.lit(0)
        )

    points = detector.points + CONTEXT_SCORE_POINTS * (
        contains_any(detector.context_words) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.greatest(F.least(points, F.lit(100)), F.lit(0)) / 100
