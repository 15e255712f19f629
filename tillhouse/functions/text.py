"""Cleaning and normalisation of ids and other string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Unicode whitespace characters, including tabs and non-breaking spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_not_blank(text: ColumnOrName) -> Column:
    """Return false for blank text (null, empty or only spaces) and true otherwise. The result is never null."""
    return F.isnotnull(text) & (F.rtrim(text) != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null. Other values are unchanged, including any padding."""
    return F.when(is_not_blank(text), as_column(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def _is_ascii(text: ColumnOrName) -> Column:
    """Check for ASCII-only text, which can use Spark's case functions instead of the much slower ``translate``."""
    return F.length(text) == F.octet_length(text)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(translated)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(_is_ascii(text), F.lower(text)).otherwise(translated)


def normalise_key(key: ColumnOrName) -> Column:
    """Normalise an id to match a database collation that ignores ASCII case and trailing spaces."""
    return ascii_upper(F.rtrim(key))
