"""Patterns for candidate PII spans, and the weak supervision labeling functions that vote on them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from msgledger.functions.columns import bind_once

# Gazetteers: common given names, family names, and nouns that indicate a non-person entity.
GIVEN_NAMES = (
    "Ahmed Alice Amit Ana Anna Carlos Carmen Daniel David Elena Elizabeth Emma Fatima Hans James "
    "Jane Jean Jennifer John Jose Juan Julia Laura Linda Luis Maria Marie Mary Michael Mohammed "
    "Olga Paul Peter Pierre Priya Rahul Robert Sarah Sofia Sophie Stefan Susan Thomas Wei William"
)
FAMILY_NAMES = (
    "Bernard Brown Chen Davis Dubois Fernandez Fischer Garcia Gonzalez Johnson Jones Khan Kim "
    "Kumar Lee Lopez Martin Martinez Miller Moreau Müller Nguyen Patel Rodriguez Schmidt Schneider "
    "Sharma Singh Smith Taylor Wang Weber Williams Wilson"
)
NON_PERSON_NOUNS = "Airport Avenue Bank College Company Foundation Hospital License Road Street University"

# Context keywords indicating that the following number or code is not PII.
NON_PERSONAL_CUES = (
    "build checksum commit digest hash invoice isbn order release serial sha version"
)

CONTEXT_CHARS = 40
LABELERS = ("form", "isolation", "gazetteer", "cue", "field")
TRAITS = ("quoted", "opens_line", "long", "has_space")


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            weighted = digit.cast("int") * (1 + index % 2)
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        terms = transform(split(reverse(digits), ""), weight_digit)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), passes_luhn)


@dataclass(frozen=True)
class SpanKind:
    """A PII entity type, defined by a candidate span regex and its labeling rules.

    ``well_formed`` validates the format and returns true, false, or null to abstain. ``listed`` and
    ``unlisted`` are positive and negative gazetteer patterns, and ``cues`` are context keywords that
    precede a span. If ``certain`` is set, well-formed matches are PII regardless of the votes.
    ``needs`` is a cheap prefilter regex that every text containing a candidate must match.
    """

    name: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str | None = None
    unlisted: str | None = None
    certain: bool = False


_EMAIL_CUES = "contact e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telephone"
_EMAIL_TLD_PATTERN = (
    rf"(?i)\b{_regex_alternation('com de edu es fr gov in io net org uk')}$"
)
_STREET_TYPES = _regex_alternation(
    "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St"
)

# Lookbehinds and possessive quantifiers do not change what the ``certain`` kinds match. They keep
# matching linear and avoid stack overflows on very long runs of letters or digits.
SPAN_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        well_formed=lambda value: lit(True),
        cues=_EMAIL_CUES,
        listed=_EMAIL_TLD_PATTERN,
        certain=True,
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        well_formed=_is_ip_address,
        cues="address client host ip login server",
        unlisted=r"^(?:0|127|255)\.",
        certain=True,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        well_formed=_is_card_number,
        cues="amex card credit debit mastercard visa",
        listed=r"^(?:4\d|5[1-5]|3[47]|6[05])(?:[\x20-]?\d){13,14}$",
        unlisted=r"^(?:\d[\x20-]?){1,12}$",
        certain=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        well_formed=lambda value: length(_extract_digits(value)).between(10, 15),
        cues=_PHONE_CUES,
        listed=rf"^\+{_regex_alternation('1 7 33 34 39 44 49 52 55 61 81 86 91')}\D.{{6}}",
        certain=True,
    ),
    SpanKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(]at",
        well_formed=lambda value: lit(True),
        cues=_EMAIL_CUES,
        listed=_EMAIL_TLD_PATTERN,
    ),
    SpanKind(
        "local_phone",
        r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        needs="[0-9]",
        well_formed=lambda value: value.rlike(r"^\(?[2-9]\d\d\D+[2-9]"),
        cues=_PHONE_CUES,
        unlisted=rf"^\(?{_regex_alternation('800 833 844 855 866 877 888')}",
    ),
    SpanKind(
        "national_id",
        r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
        needs="[0-9]",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="identity security social ssn taxpayer",
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        needs="[0-9]",
        well_formed=lambda value: when(regexp_count(value, lit(r"\d\D")) < 2, False),
        cues="api_key apikey bearer key passwd password secret token",
        listed=f"^{_regex_alternation('AIza AKIA ghp_ glpat- sk- xoxb-')}",
    ),
    SpanKind(
        "street_address",
        rf"(?<!\d)\d{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_STREET_TYPES}\b",
        needs="[0-9]",
        well_formed=lambda value: ~value.startswith("0"),
        cues="address deliver home live lives resides",
    ),
    SpanKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
        needs="",
        well_formed=lambda value: when(
            value.rlike(rf" {_regex_alternation(FAMILY_NAMES)}$"), True
        ).when(value.rlike(rf"\b{_regex_alternation(NON_PERSON_NOUNS)}\b"), False),
        cues="dear dr mr mrs ms name named patient regards signed",
        listed=rf"\b{_regex_alternation(GIVEN_NAMES)} (?!.*\b{_regex_alternation(NON_PERSON_NOUNS)}\b)",
        unlisted="",
    ),
)


def votes(
    kind: SpanKind, value: Column, left_context: Column, right_context: Column
) -> Column:
    """Return one vote per labeler in ``LABELERS``: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_positive, 1).when(is_negative, -1).otherwise(0)

    def matches(pattern: str | None) -> Column:
        return lit(False) if pattern is None else value.rlike(pattern)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?i)\b{_regex_alternation(cues)}\b(?:\W+\w+){{0,2}}\W*$"
        )

    is_non_pii_field = left_context.rlike(
        rf"(?i)\b{_regex_alternation(NON_PERSONAL_CUES)}\W+$"
    )
    return array(
        coalesce(2 * kind.well_formed(value).cast("int") - 1, lit(0)),
        vote(
            lit(False),
            left_context.rlike(r"[\w/#-]\z")
            | right_context.rlike(r"^(?:[\w/]|[.-]\d)"),
        ),
        vote(matches(kind.listed), matches(kind.unlisted)),
        vote(is_preceded_by(kind.cues), is_preceded_by(NON_PERSONAL_CUES)),
        vote(
            left_context.rlike(r"\w ?[:=] ?[\x22']?\z") & ~is_non_pii_field,
            is_non_pii_field,
        ),
    )


def traits(value: Column, left_context: Column) -> Column:
    """Return the ``TRAITS`` as 0/1 features for the classifier. The labelers do not use them."""
    flags = (
        left_context.rlike(r"[\x22']\z"),
        left_context.endswith("\n"),
        length(value) >= 16,
        value.contains(" "),
    )
    return array(*(flag.cast("int") for flag in flags))
