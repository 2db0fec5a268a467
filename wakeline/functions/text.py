"""Validation and normalisation functions for manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: str) -> Column:
    """Return whether text is empty or only Unicode whitespace, including characters that `trim` does not remove."""
    return F.col(text).rlike(r"(?U)\A\s*\z")


def normalise_identifier(text: str) -> Column:
    """Trim an identifier and uppercase its ASCII letters, returning null if the result is empty.

    Non-ASCII letters keep their case because Unicode case mapping would merge distinct names. The much faster
    `upper` is therefore used only for pure ASCII text.
    """
    translate_sql = (
        f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    uppercase_sql = (
        f"if(length({text}) = octet_length({text}), upper({text}), {translate_sql})"
    )
    return F.expr(f"if(trim({text}) = '', NULL, trim({uppercase_sql}))")


def quote_value(value: Column) -> Column:
    """Wrap a value in single quotes to make whitespace visible. Nulls become the unquoted string `nan`."""
    return F.coalesce(
        F.concat(F.lit("'"), value.cast("string"), F.lit("'")), F.lit("nan")
    )
