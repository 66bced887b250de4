"""Rating text to verdict, and the placeholder body text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALSE, TRUE, UNVERIFIABLE = "false", "true", "unverifiable"

# Sentence that stands in for a headline's body when nothing else is found
# (Italian: "No content available for '<title>'.").
PLACEHOLDER_PREFIX = "⚠ Nessun contenuto disponibile per '"
PLACEHOLDER_SUFFIX = "'."


def verdict(rating: Column, false_word: str = "false", true_word: str = "true") -> Column:
    """Three-way verdict of a free-text rating.

    The lower-cased rating is tested for ``false_word`` first, then for
    ``true_word``; anything else, null and '' included, is unverifiable.  So
    'True or false' is false and 'Untrue' is true.
    """
    r = F.lower(rating)
    return (
        F.when(r.contains(false_word), F.lit(FALSE))
        .when(r.contains(true_word), F.lit(TRUE))
        .otherwise(F.lit(UNVERIFIABLE))
    )


def placeholder(title: Column) -> Column:
    """The no-content sentence around the untouched title."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), title, F.lit(PLACEHOLDER_SUFFIX))
