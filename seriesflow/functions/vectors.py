"""Text forms of scenario keys and MTM vectors, built from Spark expressions only.

Rendering casts each double to text inside the JVM, so values print exactly as
Java prints them (``0.5``, ``1.0E-4``, ``1.0E7``, ``-0.0``, ``NaN``,
``Infinity``) and the work stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token the parser accepts: a signed decimal with an optional exponent, or a
# non-finite value as the JVM prints it.
NUMBER_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?Infinity\z|^NaN\z"


def render_vector(mtms: Column) -> Column:
    """Doubles joined by single spaces; '' for an empty vector.

    Null when the vector is null or holds a null element.
    """
    text = F.array_join(F.transform(mtms, lambda x: x.cast("string")), " ")
    return F.when(F.exists(mtms, lambda x: x.isNull()), F.lit(None).cast("string")).otherwise(text)


def render_key(sc: Column) -> Column:
    """Signed decimal text of a 64-bit scenario key."""
    return sc.cast("string")


def parse_vector(text: Column) -> Column:
    """Array of doubles from space-separated text; [] for ''.

    Null when the text is null or any token is not a number, so a doubled or
    trailing space (an empty token) makes the whole value null.
    """
    tokens = F.split(text, " ", -1)
    numbers = F.transform(tokens, lambda t: F.when(t.rlike(NUMBER_TOKEN), t.cast("double")))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array().cast("array<double>"))
        .when(F.exists(numbers, lambda x: x.isNull()), F.lit(None))
        .otherwise(numbers)
    )


def count_nan(mtms: Column) -> Column:
    return F.size(F.filter(mtms, lambda x: F.isnan(x)))


def count_infinite(mtms: Column) -> Column:
    return F.size(F.filter(mtms, lambda x: (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))))
