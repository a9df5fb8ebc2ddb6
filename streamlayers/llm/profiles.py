"""Lightweight text features for data mixing, for corpora that have no such metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, when

GENERAL_TOPIC = "general"

# Substrings that indicate a text's topic. The first matching topic takes precedence.
TOPIC_MARKERS = {
    "legal": ("Copyright", "License", "license", "rights reserved"),
    "software": (" = ", "();", "import ", "function("),
    "science": ("et al.", "Theorem", "doi.org"),
    "commerce": ("Add to cart", "Price", "shipping"),
    "directory": (" | ", "@", "Phone"),
}


def keyword_topic(
    text: Column, markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker anywhere in the text, or ``general`` if none match."""
    topic = when(text.isNull(), GENERAL_TOPIC)
    for topic_name, topic_markers in markers.items():
        for marker in topic_markers:
            topic = topic.when(text.contains(marker), topic_name)
    return topic.otherwise(GENERAL_TOPIC)


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")
