"""Detection and masking of personally identifiable information (PII).

For each PII type, a regex finds candidate spans, a validator checks them, and context words raise or
lower their score. Everything runs as one projection, without a shuffle. Patterns use possessive
quantifiers and match only at the start of a run of their characters, which prevents catastrophic
backtracking and stack overflows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.llm.columns import extract_substrings, let, or_empty, prefix_scan, span

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build invoice isbn order pedido release serial sku tracking version"
)

# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. `score` is the base score of a validated match, before context adjustments."""

    kind: str
    pattern: str
    score: float
    support_words: str
    confirms: Callable[[Column], Column] = F.isnotnull


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(digit, pos)` over the digits, where `pos` is zero-based from the right."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, pos: term_fn(digit.cast("int"), pos),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        _digit_sum(_extract_digits(match), luhn_term) % 10 == 0,
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    """Validate the mod-97 checksum: move the first four characters to the end, map letters to 10-35, expect remainder 1."""
    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def _is_cpf(match: Column) -> Column:
    """Validate a Brazilian taxpayer number (CPF): both mod-11 check digits match and the digits are not all equal."""
    digits = _extract_digits(match)

    def is_check_digit_valid(length: int) -> Column:
        total = _digit_sum(
            F.substring(digits, 1, length), lambda digit, pos: digit * (pos + 2)
        )
        return total * 10 % 11 % 10 == F.substring(digits, length + 1, 1).cast("int")

    return (
        is_check_digit_valid(9) & is_check_digit_valid(10) & ~digits.rlike(r"^(.)\1*$")
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _with_boundaries(pattern: str) -> str:
    return (
        rf"(?=[0-9(])(?<![\w+]|[0-9)][ .-]|[0-9][ .-]\()(?:{pattern})(?!\w|[.-][0-9])"
    )


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# These base scores meet the default threshold even after the context penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact contato correo courriel email kontakt mail",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "address client host ip login server",
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.8,
        "amex card carte cartão credit karte kreditkarte mastercard tarjeta visa",
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        "call celular fax mobile phone tel telefon telefone teléfono téléphone whatsapp",
        _is_phone_number,
    ),
)

# Additional recognizers without a checksum need a supporting context word to reach the default threshold.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_PATTERN})(?!\w)",
        0.8,
        "account bank iban konto",
        _is_iban,
    ),
    Recognizer(
        "cpf",
        _with_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        0.6,
        "cpf titular",
        _is_cpf,
    ),
    Recognizer(
        "ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.35,
        "security ssn",
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(
            r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}"
        ),
        0.3,
        BASE_RECOGNIZERS[-1].support_words,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the PII found in `text` and a `masked` column with the redacted text.

    A span is `(kind, start, end, score)`, with code point offsets and an exclusive end. Spans are sorted
    by start, then by recognizer order. Matches of one kind are leftmost and non-overlapping; a match
    that fails validation is dropped, and its substrings are not rescanned.

    Null text is treated as empty. Rows are processed independently, so duplicates, null ids and empty
    input need no special handling. Other columns pass through; existing `spans` and `masked` are overwritten.
    """
    text = F.make_valid_utf8(or_empty("text"))

    def find_all_spans(text_col: Column) -> Column:
        return F.concat(
            *(
                _find_spans(text_col, recognizer, order)
                for order, recognizer in enumerate(recognizers)
            )
        )

    detections = F.sort_array(
        F.filter(let(text, find_all_spans), lambda s: s["score"] >= min_score)
    )
    spans = F.transform(
        detections,
        lambda s: F.struct(*(s[f].alias(f) for f in ("kind", "start", "end", "score"))),
    )
    return docs.withColumn("spans", spans).withColumn(
        "masked", mask(text, F.col("spans"))
    )


def mask(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with `[KIND]`. Overlapping spans share the first span's placeholder."""

    def replace_spans(ends: Column) -> Column:
        starts = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            ends, starts, lambda end, start: span(end, F.greatest(end, start))
        )
        labels = F.transform(
            spans,
            lambda s, i: F.when(s["start"] >= ends[i], _mask_placeholder(s["kind"])),
        )
        segments = F.zip_with(
            extract_substrings(text, gaps),
            labels,
            lambda gap, label: F.concat_ws("", gap, label),
        )
        return F.array_join(segments, "")

    running_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return F.when(F.size(spans) == 0, text).otherwise(
        let(running_max_ends, replace_spans)
    )


def _mask_placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _find_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return a span for each regex match, with a null score if it fails validation.

    The matches and the gaps between them cover the whole text, so their cumulative lengths give the
    offsets. The adjacent gaps provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(lengths),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(order).alias("order"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                F.when(
                    recognizer.confirms(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, recognizer.pattern))
        return let(gaps, lambda gaps_col: build_spans(matches, gaps_col))

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words.replace(' ', '|')})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.support_words)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)
