"""Column expressions shared by several corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import floor, translate


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def max_candidate_size(size: Column, position: Column, threshold_pct: int) -> Column:
    """Return the largest candidate size that can meet the Jaccard threshold without a set's first ``position`` elements.

    Two sorted sets can match only if, at their first shared element, each set's size is within the other's bound.
    This is the length filter of a set-similarity join at position 0, and the positional filter at later positions.
    """
    return (
        floor((size - position).cast("long") * (100 + threshold_pct) / threshold_pct)
        - size
    ).cast("int")


def prefix_length(size: Column, threshold_pct: int) -> Column:
    """Return the length of the prefix of a sorted set that must overlap any set meeting the Jaccard threshold."""
    return (floor(size.cast("long") * (100 - threshold_pct) / 100) + 1).cast("int")
