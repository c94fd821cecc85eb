"""Case-insensitive substring patterns with SQL wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_literal(pattern: Column) -> Column:
    """Make a backslash in a user pattern match itself under LIKE.

    '%' and '_' keep their wildcard meaning; the default LIKE escape
    character is doubled so that it stands for itself.
    """
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def contains_pattern(text: Column, pattern: Column) -> Column:
    """True when lower(text) matches '%' + lower(pattern) + '%'."""
    return F.like(F.lower(text), F.concat(F.lit("%"), like_literal(F.lower(pattern)), F.lit("%")))
