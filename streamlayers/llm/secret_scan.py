"""Detect credentials in text using only column expressions, without a shuffle.

Three regex rules detect secrets in known formats. A character model also flags random-looking
tokens, regardless of their format or context.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    concat,
    exists,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from streamlayers.llm.character_model import CharacterModel
from streamlayers.llm.expressions import bind, running_totals
from streamlayers.llm.tables import text_or_empty


class Rule(NamedTuple):
    """A regex detection rule, applied to leftmost non-overlapping matches.

    Capture group ``group`` holds the secret and must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Candidate tokens to score with the character model.
RANDOM_TOKEN = Rule("random", r"(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w+/=-]))?")
MIN_LOG_LIKELIHOOD_RATIO = 10.0

_END_BITS = 32


def _match_spans(
    text: Column, rule: Rule, predicate=lambda secret: lit(True)
) -> Column:
    """Return the span of each ``secret`` found by a rule, and of its enclosing ``match``.

    Start and end offsets are packed into one integer so that Spark can compare spans quickly.

    Spark does not expose match offsets, so they are computed as a running total of the match and
    gap lengths. This second scan only runs on texts that contain a secret.
    """
    pattern = lit(rule.pattern)

    def get_lengths(match: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        is_secret = (length(secret) >= rule.least_length) & predicate(secret)
        secret_length = when(is_secret, length(secret))
        return struct(length(match).alias("match"), secret_length.alias("secret"))

    def build_spans(lengths: Column, end: Column) -> Column:
        def pack_span(field: str) -> Column:
            return (
                shiftleft((end - lengths[field]).cast("long"), _END_BITS) + end
            ).alias(field)

        return when(
            lengths["secret"].isNotNull(),
            struct(pack_span("match"), pack_span("secret")),
        )

    def locate_secrets(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_lengths))
        deltas = zip_with(
            gaps, match_lengths, lambda gap, lengths: length(gap) + lengths["match"]
        )
        spans = array_compact(
            zip_with(match_lengths, running_totals(deltas), build_spans)
        )
        has_secret = exists(
            match_lengths, lambda lengths: lengths["secret"].isNotNull()
        )
        return when(has_secret, spans).otherwise(array())

    return bind(
        transform(regexp_extract_all(text, pattern, 0), get_lengths), locate_secrets
    )


def secret_spans(
    text: Column,
    model: CharacterModel,
    min_ratio: float = MIN_LOG_LIKELIHOOD_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return the detected secrets as an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by kind in ``RULES`` order, with ``random`` last. A token is ``random`` if its
    log-likelihood ratio is at least ``min_ratio`` and no rule already reports it as a secret.
    Spans of different kinds may overlap. An assignment's span covers only the value, unless
    ``whole_matches`` is set, in which case it starts at the name.
    """
    kinds = lit([rule.kind for rule in (*RULES, RANDOM_TOKEN)])
    random_spans = _match_spans(
        text, RANDOM_TOKEN, lambda token: model.log_likelihood_ratio(token) >= min_ratio
    )

    def append_random_spans(rule_spans: Column) -> Column:
        reported = transform(
            rule_spans, lambda spans: spans["match" if whole_matches else "secret"]
        )
        random_only = array_except(
            random_spans["secret"], flatten(rule_spans)["secret"]
        )
        return concat(reported, array(random_only))

    spans_by_kind = bind(
        array(*(_match_spans(text, rule) for rule in RULES)), append_random_spans
    )

    def unpack_spans(packed_spans: Column, kind_index: Column) -> Column:
        return transform(
            packed_spans,
            lambda packed_span: struct(
                shiftright(packed_span, _END_BITS).alias("start"),
                kind_index.alias("kind"),
                (packed_span % (1 << _END_BITS)).alias("end"),
            ),
        )

    return transform(
        sort_array(flatten(transform(spans_by_kind, unpack_spans))),
        lambda span: struct(
            get(kinds, span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def scan_secrets(
    docs: DataFrame,
    model: CharacterModel,
    min_ratio: float = MIN_LOG_LIKELIHOOD_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of the spans in each full text (empty for null or empty text)."""
    spans = secret_spans(text_or_empty(), model, min_ratio, whole_matches)
    return docs.withColumn("secrets", spans)
