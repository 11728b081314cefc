"""Text rules: display masking of names and comparison keys for e-mails, names and
merchant categories."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Python key functions below run inside Spark's Python workers. Shipping them
# by value means the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space that separates name tokens: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def mask_name(name: Column) -> Column:
    """First token plus the first code point of the second token and a dot.

    NULL gives ``''``; a name without tokens (empty or only white space) is
    returned unchanged; one token gives that token. Later tokens are ignored.
    """
    tokens = F.split(F.regexp_replace(name, f"^{ASCII_SPACE_CLASS}+", ""),
                     f"{ASCII_SPACE_CLASS}+")
    tokens = F.filter(tokens, lambda t: t != "")
    first = F.get(tokens, 0)
    second = F.get(tokens, 1)
    return (F.when(name.isNull(), F.lit(""))
            .when(F.size(tokens) == 0, name)
            .when(F.size(tokens) == 1, first)
            .otherwise(F.concat(first, F.lit(" "), F.substring(second, 1, 1), F.lit("."))))


def email_key(email: Column) -> Column:
    """E-mail trimmed of surrounding white space and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.strip())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


@F.pandas_udf(T.StringType())
def category_key(category: pd.Series) -> pd.Series:
    """Comparison key of a merchant category: trimmed, accents removed, lower case.

    The text is decomposed (Unicode NFD) and combining marks are dropped, so
    precomposed and decomposed spellings share a key. NULL stays NULL.
    """
    return category.map(lambda v: None if v is None else _strip_marks(v))


def _name_key(text: str, min_tokens: int) -> str | None:
    tokens = unicodedata.normalize("NFC", text).split()
    if len(tokens) < min_tokens:
        return None
    return " ".join(tokens).lower()


@F.pandas_udf(T.StringType())
def long_name_key(name: pd.Series) -> pd.Series:
    """Identity key of a person's name with at least three tokens, else NULL.

    Unicode NFC, surrounding white space removed, inner runs collapsed to one
    space, lower case.
    """
    return name.map(lambda v: None if v is None else _name_key(v, 3))
