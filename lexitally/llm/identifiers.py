"""Detect direct identifiers (PII) and replace text spans using built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class Detector:
    """Detector for one identifier type: the leftmost, non-overlapping matches of ``pattern`` that pass ``valid``.

    ``hint`` is a cheap prefilter regex that must match every text containing a match. Matches with the
    same ``canonical`` form are the same entity. ``pattern`` must not match the empty string.
    """

    kind: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def find(self, text: Column) -> Column:
        """Return the valid matches in ``find_matches`` format, or null if the text does not match ``hint``."""
        matches = find_matches(text, self.pattern)
        return F.when(
            text.rlike(self.hint),
            F.filter(matches, lambda match: self.valid(match["value"])),
        )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` as an array of ``start, end, value`` structs."""

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )
        return F.transform(
            ends,
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        add_offsets,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``, ignoring spans nested inside another span."""

    def to_sort_key(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("end", "replacement")]
        return F.struct(
            span["start"].alias("start"), (-span["end"]).alias("longest_first"), *fields
        )

    def apply_replacements(
        sorted_spans: Column, max_ends: Column, chars: Column
    ) -> Column:
        def get_gap_before(index: Column, limit: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(limit - start, F.lit(0))), ""
            )

        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                get_gap_before(index, span["start"]), span["replacement"]
            )
            return F.when(span["end"] <= F.get(max_ends, index - 1), "").otherwise(
                segment
            )

        suffix = get_gap_before(F.size(sorted_spans), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # Character arrays offer constant-time access, whereas a UTF-8 string must be scanned from the start.
        max_ends = prefix_scan(sorted_spans["end"], lambda a, b: F.greatest(a, b))
        return let(
            max_ends,
            lambda ends: let(
                F.split(text, ""),
                lambda chars: apply_replacements(sorted_spans, ends, chars),
            ),
        )

    return F.when(
        F.size(spans) > 0,
        let(F.sort_array(F.transform(spans, to_sort_key)), replace_sorted_spans),
    ).otherwise(text)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    return F.length(_extract_digits(value)).between(16, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear
# and avoid stack overflows on very long words and numbers.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9][ -]?[0-9][ -]?[0-9]",
        _is_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)
