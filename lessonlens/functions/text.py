"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property, which includes the no-break spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: str | Column) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def to_comma_separated(array_col: str) -> Column:
    """Format an array as a string like ``4, 17``; an empty or null array gives an empty string."""
    return F.concat_ws(", ", F.col(array_col).cast("array<string>"))


def to_json_array(array_col: str) -> Column:
    """Format a numeric array as JSON like ``[4, 17]``; an empty or null array gives ``[]``."""
    return F.concat(F.lit("["), to_comma_separated(array_col), F.lit("]"))
