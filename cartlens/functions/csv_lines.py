"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs unclosed and stray quotes. Incoming files are audited
line by line, so this module returns no fields for a line with malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# In a well-formed line, a quote just before a field's content is always its opening quote.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes, or return null for malformed quoting."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN), extracted_fields
    )


def field_value(field: Column) -> Column:
    """Unescape the quotes in a field from ``split_fields``, or return null if it is empty."""
    return F.replace(F.nullif(field, F.lit("")), F.lit('""'), F.lit('"'))
