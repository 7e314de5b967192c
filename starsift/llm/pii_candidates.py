"""Generate candidate PII spans and extract their format and context features.

All logic is expressed as per-row column expressions that run in near-linear time in the text
length. Patterns start only at token boundaries and use possessive quantifiers, so long runs of
letters or digits cause neither quadratic backtracking nor a stack overflow in Java's regex engine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from starsift.llm.arrays import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_BEFORE = 32
_CONTEXT_AFTER = 12
_MAX_MEASURED_LENGTH = 128

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_CUES = {
    "email": "e?-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|server|address|login|adresse|dirección",
    "card": "card|visa|mastercard|amex|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "tel|phone|call|mobile|cell|fax|telefon|handy|téléphone|appelez|teléfono|llame",
    "national_id": "ssn|social security|tax id|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|secret|password|bearer|passwort|clé|contraseña",
}

# Keywords that precede non-PII numbers and codes, and units that follow quantities.
_NON_PII_CUES = (
    "order|invoice|isbn|sku|part|serial|tracking|ref|version|build|commit|checksum|sha1|sha256|md5"
    "|total|population|timestamp|bestellung|rechnung|commande|facture|pedido|factura"
)
_UNITS = "%|€|usd|eur|km|kg|ms|bytes|people|units|views"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind, applied only to texts that match the cheaper ``hint`` prefilter.

    Strict generators also define a ``check`` validator. Matches that pass are marked ``certain``.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?)"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number
    ),
    CandidateGenerator(
        "email",
        r"[@\[(]",
        rf"(?i)(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++(?:@|{_OBFUSCATED_AT})"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\w)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+(.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+={0,2}"
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with ``start``, ``kind``, ``end``, ``certain`` and ``features``.

    Candidates may overlap. Offsets are zero-based code point indices, and ``end`` is exclusive.
    ``kind`` is an index into ``PII_KINDS``.
    """
    hints = dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS)
    match_groups = []
    for hint in hints:
        matches = [
            _find_matches(text, i)
            for i, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.hint == hint
        ]
        match_groups.append(when(text.rlike(hint), concat(*matches)).otherwise(array()))
    return transform(concat(*match_groups), lambda match: _featurize_match(match))


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's leftmost non-overlapping matches with their surrounding context."""
    generator = CANDIDATE_GENERATORS[generator_index]

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda current, previous: current + previous),
            lambda end, i: struct(
                lit(generator_index).alias("generator"),
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                end.alias("end"),
                values[i].alias("value"),
                (generator.check(values[i]) if generator.check else lit(False)).alias(
                    "certain"
                ),
                right(gaps[i], lit(_CONTEXT_BEFORE)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_AFTER)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            split(text, generator.pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(generator.pattern), 0), build_matches_or_empty
    )


def _featurize_match(match: Column) -> Column:
    value = left(match.value, lit(_MAX_MEASURED_LENGTH))
    left_context = lower(match.before)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(rf"(?<!\p{{L}})(?:{cues})(?!\p{{L}})")

    kind_cue_checks = [
        when(match.kind == i, is_preceded_by(_CONTEXT_CUES[kind]))
        for i, kind in enumerate(PII_KINDS)
    ]
    format_features = [
        match.generator,
        length(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]", "[0-9]+", "[A-Z]", "[g-zG-Z]")
        ),
        *(regexp_count(value, lit(separator)) for separator in (" ", "-", r"\.", ":")),
        value.rlike(r"^[+(0]"),
        value.rlike(r"^(?:19|20)\d\d[./-]\d\d|\d\d[./-](?:19|20)\d\d$"),
        value.rlike(r"(?i)\.(?:png|jpg|gif|svg|js|\d+)$"),
        _is_card_number(value),
    ]
    context_features = [
        coalesce(*kind_cue_checks),
        is_preceded_by(_NON_PII_CUES),
        left_context.rlike("[=:] ?[\"']?$"),
        left_context.rlike("[$€£#/] ?$"),
        lower(match.after).rlike(rf"^ ?(?:{_UNITS})(?!\p{{L}})"),
    ]
    features = array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
    return struct(
        (match.end - length(match.value)).alias("start"),
        match.kind.alias("kind"),
        match.end.alias("end"),
        match.certain.alias("certain"),
        features.alias("features"),
    )
