"""Secret detection and redaction in a single pass of built-in Spark functions, with no shuffle.

Three regexes match secrets with a known format. Other long tokens are classified by the
log-likelihood ratio of two character-level Markov models; see `randomness`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.expressions import let, prefix_scan
from tillstream.llm.randomness import RandomnessModel


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Candidate tokens for the randomness model. Shorter tokens cannot be classified reliably.
CANDIDATE_RULE = SecretRule("random", "[A-Za-z0-9+/_-]{20,}")
MIN_LOG_RATIO = 0.25


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points, and the end is exclusive. Matches of the same kind are leftmost and
    non-overlapping, but different kinds may overlap. Spans are sorted by start, then by rule order.
    A token has the kind 'random' if its log-likelihood ratio per character exceeds
    ``min_log_ratio``. Null and empty texts have no secrets, and there is no limit on text length.
    All rows and other columns are kept.

    An assignment's span covers only its value. With ``whole_matches``, it starts at the keyword.
    """
    spans = _find_secret_spans(
        F.col("text"), model, min_log_ratio, F.length, whole_matches
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in ``text`` with ``placeholder``.

    Overlapping secrets share one placeholder. Everything else is unchanged, including null texts,
    except that invalid UTF-8 bytes become replacement characters in texts that contain a secret.
    """

    def replace_spans(
        text_bytes: Column, spans: Column, running_max_ends: Column
    ) -> Column:
        def get_preceding_gap(start: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            gap = F.substring(text_bytes, prev_end + 1, start - prev_end).cast("string")
            return F.when(start >= prev_end, gap)

        gap_ends = F.array_append(spans["start"], F.length(text_bytes))
        return F.array_join(F.transform(gap_ends, get_preceding_gap), placeholder)

    def redact_text(spans: Column) -> Column:
        # Binary offsets are resolved in constant time, whereas a string is scanned from its start.
        text_bytes = F.make_valid_utf8("text").cast("binary")
        running_max_ends = prefix_scan(spans["end"], F.greatest)
        redacted = let(
            text_bytes,
            lambda data: let(
                running_max_ends, lambda ends: replace_spans(data, spans, ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    spans = _find_secret_spans(
        F.col("text"), model, min_log_ratio, F.octet_length, whole_matches=False
    )
    return docs.withColumn("text", let(spans, redact_text))


def _find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    length_fn: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    def make_length_check(rule: SecretRule) -> Callable[[Column], Column]:
        return lambda secret: F.length(secret) >= rule.min_length

    rule_predicates = [(rule, make_length_check(rule)) for rule in KNOWN_SECRET_RULES]
    rule_predicates.append(
        (CANDIDATE_RULE, lambda token: model.score(token) > min_log_ratio)
    )
    spans_per_rule = (
        _spans(text, rule, rule_index, is_secret, length_fn, whole_matches)
        for rule_index, (rule, is_secret) in enumerate(rule_predicates)
    )
    return F.transform(
        F.sort_array(F.concat(*spans_per_rule)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _spans(
    text: Column,
    rule: SecretRule,
    rule_index: int,
    is_secret: Callable[[Column], Column],
    length_fn: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Return one rule's spans. End offsets are the prefix sums of the gap and match lengths."""

    def get_span_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(is_secret(secret), length_fn(match if whole_matches else secret))

    def build_span(length: Column, end: Column) -> Column:
        sort_keys = (end - length).alias("start"), F.lit(rule_index).alias("rank")
        return F.struct(*sort_keys, end.alias("end"), F.lit(rule.kind).alias("kind"))

    def locate_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.zip_with(
            lengths, prefix_scan(offset_deltas, lambda acc, x: acc + x), build_span
        )
        accepted = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), accepted).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda matches: let(
            F.transform(matches, get_span_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )
