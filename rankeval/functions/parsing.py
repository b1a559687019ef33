"""Column expressions that split and type the fields of TREC text lines.

Run lines read ``topic Q0 doc_id rank score system`` and judgment lines
``topic iteration doc_id grade``.  Fields are separated by any run of blanks
or tabs; a line may end in one carriage return.  All parsing stays inside
Spark's JVM expressions so it is part of whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field is a maximal run of characters other than blank and tab.
FIELD_PATTERN = "[^ \t]+"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Text such as nan, inf, 1d, 1,5, - or x is not a number here,
# and neither is one that a line end follows.
PLAIN_NUMBER_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"

# Default topic pattern: a decimal number with no leading zero.
DEFAULT_TOPIC_PATTERN = "[1-9][0-9]*"


def strip_carriage_return(line: Column) -> Column:
    """Drop exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of the blank- or tab-separated fields of a line (empty when blank)."""
    return F.regexp_extract_all(strip_carriage_return(line), F.lit(FIELD_PATTERN), 0)


def split_once(line: Column) -> Column:
    """:func:`split_fields` behind a generator, so it runs once per line.

    Without the generator the optimizer pushes filters on parsed fields below
    the projection that splits the line and repeats the split inside every
    predicate; a filter cannot move below a generator's output.
    """
    return F.explode(F.array(split_fields(line)))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so computed columns are evaluated once.

    Later filters on these columns stay above the generator instead of being
    rewritten into (and re-evaluating) the expressions that compute them.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or NULL when the line is shorter."""
    return F.get(fields, position - 1)


def plain_double(text: Column) -> Column:
    """``text`` as a finite double when it is a plain decimal, else NULL."""
    value = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def plain_integer(text: Column, type_name: str = "bigint") -> Column:
    """``text`` truncated toward zero when it is a plain decimal, else NULL."""
    # Without an exponent the digits before the point are the result; a double would round large ones.
    whole = text.rlike("^[+-]?[0-9]+([.][0-9]+)?\\z")
    return F.when(whole, F.regexp_extract(text, "^[+-]?[0-9]+", 0).try_cast(type_name)).otherwise(
        plain_double(text).try_cast(type_name))


def full_match(text: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole of ``text`` (NULL stays NULL)."""
    return text.rlike(f"\\A(?:{pattern})\\z")
