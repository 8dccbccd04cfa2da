"""Pattern- and entropy-based secret detection using only Spark SQL functions.

Three regexes match known secret formats. Other secrets are detected by entropy: every long run of
one character class is a candidate, and is reported if any sliding window has high Shannon entropy
and the run is not allow-listed. Each row is processed independently, so there is no shuffle.
"""

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.functions.evaluation import let, prefix_scan
from verandah.llm.inputs import null_to_empty


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex whose trailing capture `group` must match at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its sliding window size and entropy threshold."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# About 95% of random windows meet these thresholds; longer keys have more windows that can match.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.55),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
# Known high-entropy false positives. A pattern must match the whole candidate.
ALLOW_LIST = (
    # Words, numbers, identifiers and paths made of them.
    r"[-_/+]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+\d*+|[A-Z]++\d*+|\d++)(?:[-_/+]++|$))++",
    # UUIDs.
    r"(?:.*[/_-])?\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}/?",
    # Published checksums.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and sequential characters.
    r"(?i:.*(?:example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678).*)",
)

_SPANS_SCHEMA = "array<struct<start:int,rank:int,kind:string,end:int,secret_start:int,entropy:double>>"
_UNITS_PER_BIT = 1 << 32
# Windows per chunk. Long candidates are scanned in overlapping chunks to bound memory use.
_CHUNK_SIZE = 16_384


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secret spans in non-null text, sorted by `start`, then kind in definition order.

    Each span has `kind`, `start` and exclusive `end` (zero-based code point offsets),
    `secret_start` (after any keyword) and, for entropy matches, the peak `entropy`. Only spans of
    different kinds can overlap. The allow-list contains Java regexes and never suppresses a
    `SECRET_PATTERNS` match.
    """
    span_arrays = [
        _find_pattern_spans(text, rule, rank)
        for rank, rule in enumerate(SECRET_PATTERNS)
    ]
    for rank, char_class in enumerate(classes, len(span_arrays)):
        span_arrays.append(_find_high_entropy_spans(text, char_class, rank, allow_list))
    return F.transform(
        F.sort_array(F.concat(*span_arrays)), lambda span: span.dropFields("rank")
    )


def scan(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and `spans` per row, regardless of id. Null or empty text has no spans."""
    spans = find_secret_spans(null_to_empty("text"), classes, allow_list)
    return documents.select("doc_id", spans.alias("spans"))


def redact(
    documents: DataFrame,
    marker: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each contiguous run of secrets with `marker`. Other text and nulls are unchanged."""
    text = F.col("text")
    masked = let(
        find_secret_spans(null_to_empty("text"), classes, allow_list),
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(text, spans, marker)
        ).otherwise(text),
    )
    return documents.withColumn("text", masked)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum window entropy in bits per character, or null if no full window fits.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Each step
    changes two counts, so the sum is updated incrementally with one table lookup for each.
    """
    terms = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(window + 1)]
    deltas = F.expr(
        f"array({', '.join(f'{b - a}L' for a, b in zip([0, *terms], terms))})"
    )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            counts = state["counts"]
            increment = deltas[counts[incoming] + (incoming != outgoing).cast("int")]
            total = (
                state["mass"]
                + increment
                - deltas[F.coalesce(F.get(counts, outgoing), F.lit(0))]
            )
            return _window_state(
                F.transform(
                    counts,
                    lambda c, s: c
                    + (s == incoming).cast("int")
                    - (s == outgoing).cast("int"),
                ),
                total,
                F.when(i >= window - 1, F.least(state["least"], total)),
            )

        initial_state = _window_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)
        )
        indices = F.transform(symbols, lambda _, i: i)
        return F.aggregate(
            indices, initial_state, slide_window, lambda state: state["least"]
        )

    def scan_chunk(start: Column) -> Column:
        characters = F.split(F.substring(value, start, _CHUNK_SIZE + window - 1), "")
        return let(
            F.transform(characters, lambda c: F.instr(F.lit(alphabet), c) - 1),
            find_min_sum,
        )

    chunk_starts = F.sequence(F.lit(1), F.length(value), F.lit(_CHUNK_SIZE))
    min_sum = F.when(
        F.length(value) >= window, F.array_min(F.transform(chunk_starts, scan_chunk))
    )
    return math.log2(window) - min_sum / (window * _UNITS_PER_BIT)


def _window_state(counts: Column, window_sum: Column, min_sum: Column) -> Column:
    return F.struct(
        counts.alias("counts"),
        window_sum.cast("long").alias("mass"),
        min_sum.cast("long").alias("least"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def match_to_span(value: Column, end: Column) -> Column:
        length = F.length(F.regexp_extract(value, rule.pattern, rule.group))
        return F.when(
            length >= rule.shortest, _build_span(rule.kind, rank, value, end, length)
        )

    return _extract_match_spans(text, rule.pattern, match_to_span)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def match_to_span(value: Column, end: Column) -> Column:
        is_allowed = value.rlike(f"^(?:{'|'.join(allow_list)})$")
        return let(
            F.when(
                ~is_allowed, peak_entropy(value, char_class.alphabet, char_class.window)
            ),
            lambda entropy: F.when(
                entropy >= char_class.min_bits,
                _build_span(
                    char_class.kind, rank, value, end, F.length(value), entropy
                ),
            ),
        )

    char_regex = f"[{_to_regex_ranges(char_class.alphabet)}]"
    return _extract_match_spans(
        text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}", match_to_span
    )


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to regex character class ranges, without the enclosing brackets."""
    codes = set(map(ord, alphabet))
    starts = (chr(code) for code in sorted(codes) if code - 1 not in codes)
    ends = (chr(code) for code in sorted(codes) if code + 1 not in codes)
    return "".join(
        f"{re.escape(start)}-{re.escape(end)}" for start, end in zip(starts, ends)
    )


def _build_span(
    kind: str,
    rank: int,
    value: Column,
    end: Column,
    secret_length: Column,
    entropy: Column | None = None,
) -> Column:
    return F.struct(
        end - F.length(value),
        F.lit(rank),
        F.lit(kind),
        end,
        end - secret_length,
        F.lit(entropy),
    )


def _extract_match_spans(
    text: Column, pattern: str, match_to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply `match_to_span` to each regex match and its end offset, dropping null results.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(lengths, lambda a, b: a + b), match_to_span
        )
        valid_spans = F.when(
            F.size(matches) > 0, F.array_compact(spans.cast(_SPANS_SCHEMA))
        )
        return valid_spans.otherwise(F.array().cast(_SPANS_SCHEMA))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, marker: str) -> Column:
    secrets = F.sort_array(
        F.transform(
            spans, lambda s: F.struct(s["secret_start"].alias("start"), s["end"])
        )
    )
    # Fixed-width UTF-32 allows constant-time indexing; UTF-8 needs a scan from the start per slice.
    context = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        secrets["start"].alias("starts"),
        prefix_scan(secrets["end"], lambda a, b: F.greatest(a, b)).alias("ends"),
    )

    def apply_mask(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(context["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def extract_gap(start: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(context["ends"], i - 1), F.lit(0))
            return F.when(
                (i == 0) | (start > previous_end), slice_text(previous_end, start)
            )

        tail = slice_text(F.element_at(context["ends"], -1), F.length(text))
        return F.array_join(
            F.array_append(F.transform(context["starts"], extract_gap), tail), marker
        )

    return let(context, apply_mask)
