"""Re-encode JSON detail text the way the monitoring view prints it.

Object keys are ordered by byte length and then bytewise (the order a
binary-JSON column keeps), with ', ' and ': ' separators, non-ASCII escaped as
\\uXXXX and numbers kept as written.  Arbitrary nesting needs recursion, which
SQL expressions lack, so this is a small vectorised pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class _Number(str):
    """A JSON number kept as its source text."""


def _encode(value) -> str:
    if isinstance(value, dict):
        keys = sorted(value, key=lambda k: (len(k.encode("utf-8")), k.encode("utf-8")))
        return "{" + ", ".join(f"{json.dumps(k)}: {_encode(value[k])}" for k in keys) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(_encode(v) for v in value) + "]"
    if isinstance(value, _Number):
        return str.__str__(value)
    return json.dumps(value)


def reencode_details(text: str | None) -> str:
    """Display text of one details value; 'None' when it is NULL."""
    if text is None:
        return "None"
    try:
        value = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)
    except ValueError:
        return text
    return _encode(value)


@F.pandas_udf(StringType())
def _reencode_udf(details: pd.Series) -> pd.Series:
    return details.map(lambda v: reencode_details(None if v is None or v is pd.NA else v))


def details_text(details: Column | str) -> Column:
    """Column of display text for a JSON details column."""
    return _reencode_udf(F.col(details) if isinstance(details, str) else details)


def parse_whole_json(text: Column) -> Column:
    """The value of a text that is JSON from end to end; NULL if it is invalid or anything follows.

    Spark's parser stops after the first value.  Text after it breaks the text in brackets or as a member.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(member.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
