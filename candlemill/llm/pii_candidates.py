"""Candidate PII span detection and feature extraction as Spark SQL expressions.

The patterns use possessive quantifiers and lookbehinds so that Java's regex engine runs in linear
time and without deep recursion, even on a million consecutive digits.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.columns import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret", "name", "address")

_CONTEXT_CHARS = 32

# Context words before a span: cues for each PII kind, then negative cues that suggest non-PII.
_CUES = {
    "email": r"mail|\b(contact|write|reach)",
    "ip": r"\b(ip|ipv6|host|server|client|address)\b",
    "card": r"\b(card|mastercard|visa|amex|credit|debit|charged?)\b",
    "phone": (
        r"phone\b|\b(tel|call|called|ring|text|sms|whatsapp|mobile|cell|landline|fax|dial|contact"
        r"|reach|reached|(my|your|her|his|our|their)( new| direct| home| work)? number)\b"
    ),
    "national_id": r"\b(ssn|social security|national (id|insurance)|tax id|passport)\b",
    "iban": r"\b(iban|bank|account|transfer)",
    "birth_date": r"\b(born|birth|birthday|birthdate|dob)\b",
    "secret": r"pass(word|wd|code|phrase)|pwd|token|secret|key\b|bearer|\b(auth|pin|pass)\b",
    "name": (
        r"\b((mrs?|ms|mx|dr|prof)\.?|(my|her|his|their|full|patient|customer) name( is|:)|dear"
        r"|hello|hi|hey|(signed|regards|sincerely|thanks|cheers),)\s$"
    ),
    "address": r"\b(address|live|resid|home|ship|deliver|send|moved)",
}
_NEGATIVE_CUES = (
    r"\b(order|invoice|isbn|serial|track|version|release|commit|checksum|sha\d|md5|ticket|item|sku"
    r"|total|population|timestamp|publish|updat|part\b|ref\b|reference|score|model|batch|flight)"
)

# Prefixes that introduce a person's name, and generic addressees that are not names.
_NAME_PREFIXES = (
    r"(?:Mrs?|Ms|Mx|Dr|Prof)\.?|[Nn]ame is|[Nn]ame:|Dear|Hello|Hey|Hi"
    r"|(?:Cheers|[Rr]egards|Signed|[Ss]incerely|[Tt]hanks),"
)
_GENERIC_ADDRESSEES = (
    "All|Colleagues?|Customers?|Diary|Everybody|Everyone|Friends?|Guests?|Madam|Members?|Readers?"
    "|Sirs?|Team|The|There|Users?|World"
)

# Street types: suffixes in English and German, prefixes in French and Spanish.
_STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Close|Court|Crescent|Drive|Lane|Place|Rd|Road|Square|St|Street"
    "|Terrace|Way"
)
_STREET_SUFFIXES = "allee|gasse|platz|strasse|straße|weg"
_FRENCH_STREETS = "avenue|boulevard|place|rue"
_SPANISH_STREETS = "Avenida|Calle|Paseo|Plaza"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+\.?"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_NAME_TAIL = r"[\p{L}'’-]{1,30}+"
_NAME_WORD = rf"\p{{Lu}}{_NAME_TAIL}"
_PLACE_NAME = rf"(?:\p{{Ll}}{{2,3}} ){{0,2}}{_NAME_WORD}(?: {_NAME_WORD})?+"


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(char: Column, i: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return F.when(i % 2 == 0, digit).otherwise(
            digit * 2 % 10 + (digit >= 5).cast("int")
        )

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda num: F.length(num).between(13, 19) & passes_luhn(num),
    )


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex that finds candidate spans. Matches that pass the `proof` validator are always PII.

    The regex runs only on texts containing one of the `hints`, where "0" matches any digit.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("0",)
    proof: Callable[[Column], Column] | None = None


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        proof=lambda value: F.lit(True),
    ),
    Recognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", proof=_has_valid_octets
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", proof=_is_card_number),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        proof=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    Recognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        ("[at]", "(at)"),
    ),
    Recognizer(
        "ip",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        (":",),
    ),
    Recognizer(
        "card",
        r"\d(?<!\d\d)\d{3}(?:\d{9,15}|(?:[ .-]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
    Recognizer(
        "phone",
        r"(?=[\d+(])(?<![\w+])(?:\+\d{1,3}[ .-]?)?"
        r"(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{3,4}){2}(?!\w)",
    ),
    Recognizer("national_id", r"\d(?<![\w-]\d)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    Recognizer(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    Recognizer(
        "birth_date", r"\d(?<!\w\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)"
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=AKIA|[A-Za-z_-]*+\d)[\w-]++",
        ("0", "AKIA"),
    ),
    Recognizer(
        "secret",
        r"""[^\s"'](?<=[=: "'].)(?<=(?:assword|ASSWORD|asswd|pwd) ?[=:] ?["']?.)[^\s"']{3,}+""",
        ("assw", "ASSW", "pwd"),
    ),
    Recognizer(
        "secret",
        r"""[^\s"'](?<=[ "'].)(?<=(?:assword|asscode|assphrase|PIN) (?:is|was|to) ["']?.)"""
        r"""[^\s"'.,;]*+(?:[.,;][^\s"'.,;]++)*+""",
        ("assword ", "asscode ", "assphrase ", "PIN "),
    ),
    Recognizer(
        "name",
        rf"\p{{Lu}}(?<=\s.)(?<=\b(?:{_NAME_PREFIXES})\s.){_NAME_TAIL}(?: {_NAME_WORD}){{0,2}}+",
        ("Mr", "Ms", "Mx", "Dr", "Prof", "ame is", "ame:", "Dear", "Hello", "Hey", "Hi")
        + ("Cheers,", "egards,", "Signed,", "incerely,", "hanks,"),
    ),
    Recognizer(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}}+[a-z]?(?: (?:{_NAME_WORD} ){{1,3}}(?:{_STREET_TYPES})\b"
        rf"|,? (?:{_FRENCH_STREETS}) {_PLACE_NAME})",
    ),
    Recognizer(
        "address",
        rf"(?=\p{{Lu}})(?:\p{{Lu}}\p{{Ll}}{{2,24}}(?:{_STREET_SUFFIXES})"
        rf"|(?:{_SPANISH_STREETS}) {_PLACE_NAME},?) \d{{1,4}}+[a-z]?\b",
    ),
    Recognizer(
        "email", r"(?<![\w.+-])[\w.+-]++ at [\w-]++(?: dot [\w-]++)++", (" dot ",)
    ),
    Recognizer(
        "phone",
        r"\d(?<![\w+.-]\d)"
        r"(?:(?<=0)\d{1,4}[ /.-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d\d-\d{4})(?![\w-])",
    ),
    Recognizer(
        "national_id", r"[A-Z](?<!\w.)[A-Z]?(?: ?\d\d){3}\d{0,2}(?: ?[A-D])?(?!\w)"
    ),
    Recognizer(
        "birth_date",
        rf"(?=[\dA-S])(?<!\w)(?:{_DAY} (?:of )?{_MONTH}|{_MONTH} {_DAY}),? \d{{4}}(?!\w)",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return an array of candidate PII spans, which may overlap.

    Each has a `kind`, `start` and `end` offsets in code points, a `proven` flag and `features`.
    """

    def run_recognizers(has_digit: Column) -> Column:
        matches = (_find_matches(text, i, has_digit) for i in range(len(RECOGNIZERS)))
        return F.flatten(
            F.transform(F.array_compact(F.array(*matches)), _matches_to_spans)
        )

    def is_plausible(span: Column) -> Column:
        return (span["end"] - span["start"] > 3) | span["value"].rlike(r"^\p{Lu}")

    return F.transform(
        F.filter(let(text.rlike("[0-9]"), run_recognizers), is_plausible),
        _featurize_span,
    )


def _find_matches(text: Column, recognizer_idx: int, has_digit: Column) -> Column:
    """Return a recognizer's matches and the text around them, or null if nothing matches."""
    recognizer = RECOGNIZERS[recognizer_idx]
    hint_checks = (
        has_digit if hint == "0" else text.contains(hint) for hint in recognizer.hints
    )

    def with_gaps(values: Column) -> Column:
        gaps = F.split(text, recognizer.pattern).alias("gaps")
        matches = F.struct(
            F.lit(recognizer_idx).alias("generator"), values.alias("values"), gaps
        )
        return F.when(F.size(values) > 0, matches)

    values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(reduce(operator.or_, hint_checks), let(values, with_gaps))


def _matches_to_spans(matches: Column) -> Column:
    values, gaps = matches["values"], matches["gaps"]

    def build_span(end: Column, i: Column) -> Column:
        return F.struct(
            matches["generator"].alias("generator"),
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARS))).alias("before"),
            F.left(gaps[i + 1], F.lit(2)).alias("after"),
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(prefix_scan(offset_deltas, operator.add), build_span)


def _featurize_span(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def get_for_recognizer(values: list) -> Column:
        return F.lit(values)[span["generator"]]

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    validations = [
        (span["generator"] == i) & recognizer.proof(value)
        for i, recognizer in enumerate(RECOGNIZERS)
        if recognizer.proof
    ]
    is_validated = reduce(operator.or_, validations)
    # Only consider cues in the same sentence and after the last negative cue.
    cue_context = F.regexp_replace(
        before, rf"(?s)^.*({_NEGATIVE_CUES}|\w{{5}}[.!?] )", ""
    )
    features = [
        span["generator"],
        is_validated,
        F.length(value),
        count_matches("[0-9]"),
        count_matches("[A-Z]"),
        count_matches("[a-z]"),
        count_matches("[ -]"),
        count_matches("[.:/]"),
        _is_card_number(value),
        value.rlike(r"^[+(]"),
        value.rlike(r"^\p{XDigit}+$"),
        value.rlike(r"^\d{3}([.-])\d{2,3}\1\d{4}$"),
        value.rlike(r"^(AKIA|gh[pos]_|sk[-_]|xox[bp]-|AIza)"),
        value.rlike(rf"^(({_GENERIC_ADDRESSEES})\b|[a-z-]++$)"),
        F.regexp_like(
            cue_context, get_for_recognizer([_CUES[r.kind] for r in RECOGNIZERS])
        ),
        before.rlike(_NEGATIVE_CUES),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"(\w|\d[.,-]|[/#$])$") | after.rlike(r"^([\w/]|[.,-]\d)"),
    ]
    return F.struct(
        get_for_recognizer([r.kind for r in RECOGNIZERS]).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        is_validated.alias("proven"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )
