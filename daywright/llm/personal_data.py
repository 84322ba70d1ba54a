"""Detect personal data (PII) using regex matching, checksum validation and context word scoring.

All logic is a per-row Spark SQL expression, so it needs no shuffle or Python worker. The patterns
use possessive quantifiers and start only at the beginning of a run of matching characters. They
match the same text as their plain forms, but in linear time and without recursion on any input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.3
# Context words that suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "sample",
)
_PREFIX_SUM_CHUNK_SIZE = 128


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of personal data.

    ``pattern`` finds leftmost, non-overlapping matches in texts that pass the cheaper ``trigger``
    prefilter. A match that fails ``confirm`` is dropped, and no part of it is rescanned. Valid
    matches get the base ``score``, which is boosted near any of the ``context`` words. If
    ``always`` is set, spans are reported regardless of their score.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    always: bool = False


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(match: Column) -> Column:
    octet_pattern = "^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_iban(match: Column) -> Column:
    return passes_mod_97(F.replace(match, F.lit(" ")))


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "mobile",
    "cell",
    "call",
    "fax",
)

RECOGNISERS = (
    Recogniser(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=F.isnotnull,
        score=0.8,
        context=("email", "mail", "contact", "write", "courriel", "correo"),
        always=True,
    ),
    Recogniser(
        kind="ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=0.6,
        context=("ip", "address", "host", "client", "login"),
        always=True,
    ),
    Recogniser(
        kind="card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=_is_card_number,
        score=0.7,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        always=True,
    ),
    Recogniser(
        kind="phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        always=True,
    ),
    Recogniser(
        kind="iban",
        trigger="[0-9]",
        pattern=rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        confirm=_is_iban,
        score=0.85,
        context=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recogniser(
        kind="ssn",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
    ),
    Recogniser(
        kind="local_phone",
        trigger="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Appending to an array copies it, so the sums are computed in small chunks.
    """

    def scan_chunk(initial: Column, chunk: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + value)

        return F.aggregate(chunk, F.array(initial), append_sum)

    def combine_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), operator.add)
        )
        offsets = F.slice(scan_chunk(F.lit(0), totals), 1, F.size(chunks))
        sums = F.zip_with(offsets, chunks, scan_chunk)
        return F.flatten(
            F.transform(
                sums, lambda chunk_sums: F.slice(chunk_sums, 2, _PREFIX_SUM_CHUNK_SIZE)
            )
        )

    chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_CHUNK_SIZE))

    def get_chunk(start: Column) -> Column:
        indices = F.sequence(
            start, F.least(start + _PREFIX_SUM_CHUNK_SIZE - 1, F.size(values))
        )
        return F.transform(indices, lambda i: F.element_at(values, i))

    return _let(F.transform(chunk_starts, get_chunk), combine_chunks)


def _score_match(
    recogniser: Recogniser, text_before: Column, text_after: Column
) -> Column:
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(_CHARACTERS_BEFORE)),
        F.left(text_after, F.lit(_CHARACTERS_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = _SUPPORT * contains_any(recogniser.context) - _DOUBT * contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), recogniser.score + adjustment)), 2
    )


def _find_spans(recogniser: Recogniser, text: Column, min_score: float) -> Column:
    """Find one recogniser's spans, deriving offsets from the lengths of alternating gaps and matches."""

    def build_valid_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                F.lit(recogniser.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recogniser, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recogniser.confirm(matches[i]), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        threshold = 0.0 if recogniser.always else min_score
        ends = _let(segment_lengths, _prefix_sums)
        return F.filter(
            F.transform(ends, build_span), lambda span: span.score >= threshold
        )

    def locate_matches(matches: Column) -> Column:
        spans = _let(
            F.split(text, recogniser.pattern),
            lambda gaps: build_valid_spans(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans)

    return _let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_matches
    )


def personal_data_spans(
    text: Column,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """Return an array of ``(kind, start, end, score)``, ordered by ``recognisers``, then by start.

    Offsets are 0-based and count code points, and the end is exclusive. Spans of different kinds
    may overlap. A null or empty text gives an empty array.
    """
    triggers = list(dict.fromkeys(recogniser.trigger for recogniser in recognisers))

    def run_recognisers(trigger_flags: Column) -> Column:
        spans_by_kind = (
            F.when(
                trigger_flags[triggers.index(recogniser.trigger)],
                _find_spans(recogniser, text, min_score),
            )
            for recogniser in recognisers
        )
        return F.flatten(
            F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
        )

    return _let(
        F.array(*(text.rlike(trigger) for trigger in triggers)), run_recognisers
    ).cast(SPANS_SCHEMA)


def with_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a ``personal_data`` column with the :func:`personal_data_spans` of the full ``text``.

    Rows are processed independently, so duplicate rows are kept and get identical results, and
    empty input gives an empty result. Other columns pass through unchanged, including nulls. An
    existing ``personal_data`` column is replaced.
    """
    spans = personal_data_spans(F.col("text"), min_score, recognisers)
    return docs.withColumn("personal_data", spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in the text with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the earliest, or the longest on a tie.
    With starts and ends sorted independently, a span begins a new interval if and only if it starts
    at or after the previous end. A text without spans, including null, is returned unchanged.
    """

    def to_sort_key(span: Column) -> Column:
        return F.struct(span.start.alias("start"), -span.end, span.kind.alias("kind"))

    def build_masked_text(characters: Column, ends: Column) -> Column:
        # Index into the array, as substring would rescan code points from the start for every span.
        def slice_text(start: Column, end: Column) -> Column:
            sliced = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(sliced, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            segment = F.concat(slice_text(ends[i], span.start), placeholder)
            return F.when(span.start >= ends[i], segment)

        segments = F.transform(
            F.sort_array(F.transform(spans, to_sort_key)), build_segment
        )
        return F.concat(
            F.array_join(segments, ""), F.substr(text, F.element_at(ends, -1) + 1)
        )

    def mask_characters(characters: Column) -> Column:
        ends = F.array_prepend(F.sort_array(spans["end"]), 0)
        return _let(ends, lambda bound_ends: build_masked_text(characters, bound_ends))

    return F.when(
        F.size(spans) > 0, _let(F.split(text, ""), mask_characters)
    ).otherwise(text)


def mask_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Apply :func:`with_personal_data`, then mask the detected spans in ``text`` with :func:`mask_spans`.

    The offsets in ``personal_data`` refer to the original text.
    """
    annotated_docs = with_personal_data(docs, min_score, recognisers)
    return annotated_docs.withColumn(
        "text", mask_spans(F.col("text"), F.col("personal_data"))
    )
