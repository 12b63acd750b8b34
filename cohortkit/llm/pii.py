"""PII detection and redaction using regex matching, checksum validation and context scoring.

Everything here is a built-in column expression, so the job is a single scan with no Python UDFs and
no shuffle. Patterns are possessive and anchored at the start of a run, and offsets come from prefix
sums, so run time is close to linear in text length regardless of the number of matches.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    floor,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from cohortkit.llm.frames import bind_once

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "dummy",
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers with a Hillis-Steele scan."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0))),
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(numbers) + 1)).cast("int"))
        return aggregate(steps, numbers, apply_step)

    return bind_once(values, scan)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum (ISO/IEC 7812)."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Return whether an IBAN of 15 to 34 uppercase letters and digits passes ISO 13616 mod-97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `pattern` is a Java regular expression that must not match the empty string, and every match
    must contain a character from the character class `needs`. Matches that fail the `confirms`
    validator are dropped, and their characters are not rescanned for this kind.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = "0-9"


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "expires",
    "cvv",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "whatsapp",
)
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

# Reported regardless of context: these still score at least 0.5 after the context penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "server", "client"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        0.8,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda match: length(_extract_digits(match)).between(10, 15),
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.85,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
    ),
    # Card or phone numbers adjacent to other digits, which the base patterns treat as one number.
    Recognizer(
        "adjoining_card",
        r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{15,16}+(?![0-9])|[0-9]{15,16}+(?=[ -][0-9]))",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?=[ ().-]++[0-9])",
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    # The remaining kinds look like ordinary numbers, so they need a context word to be reported.
    Recognizer(
        "national_id",
        r"(?<![0-9])[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])[0-9]{7}(?![0-9])",
        0.4,
        ("id", "identity", "citizen"),
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `pii_spans`, a non-null array with the `kind`, `start`, `end` and `score` of each match.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    recognizer order. Spans of the same kind are leftmost, non-overlapping matches; spans of
    different kinds may overlap. A null or empty text produces an empty array.

    Texts are never truncated. All rows are preserved, including duplicates and rows with a null id,
    and empty input produces empty output. Input columns pass through unless an output column of the
    same name overwrites them.
    """
    text = col("text")
    candidate_spans = concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    sorted_spans = sort_array(
        F.filter(candidate_spans, lambda span: span.score >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    spans = transform(
        sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
    )
    may_match = text.rlike(
        f"[{''.join(sorted({recognizer.needs for recognizer in recognizers}))}]"
    )
    return docs.withColumn("pii_spans", when(may_match, spans).otherwise(array()))


def redact_pii(docs: DataFrame, **options) -> DataFrame:
    """Run `detect_pii` and add `redacted_text`, replacing each span with a tag such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. Texts with no spans, including null
    texts, are returned unchanged.
    """
    text, spans = col("text"), col("pii_spans")

    def replace_spans(utf32_text: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            segment = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def build_tagged_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), tag),
            )

        suffix = slice_text(
            element_at(running_max_ends, -1), (length(utf32_text) / 4).cast("int")
        )
        return concat(array_join(transform(spans, build_tagged_segment), ""), suffix)

    # UTF-32 is fixed-width, so any code point can be indexed without scanning the preceding text.
    redacted = bind_once(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda utf32_text: bind_once(
            _prefix_scan(spans["end"], greatest),
            lambda running_max_ends: replace_spans(utf32_text, running_max_ends),
        ),
    )
    return detect_pii(docs, **options).withColumn(
        "redacted_text", when(size(spans) > 0, redacted).otherwise(text)
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, using the text between matches for offsets and context."""

    def contains_any(context: Column, words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return context.rlike(pattern).cast("int") if words else lit(0)

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_length = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_length), left(gaps[i + 1], context_length)
            )
            boost = CONTEXT_BOOST * contains_any(context, recognizer.context)
            score = (
                recognizer.score
                + boost
                - CONTEXT_PENALTY * contains_any(context, NEGATIVE_CONTEXT_WORDS)
            )
            span = struct(
                (ends[i] - length(match)).alias("start"),
                lit(rank).alias("rank"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                F.round(least(score, lit(1.0)), 4).alias("score"),
            )
            return when(recognizer.confirms(match), span)

        return array_compact(transform(matches, build_span))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return bind_once(
            _prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
