"""Cleaning of raw lines before JSON parsing.

Transport wraps some lines in a quoted JSON string with escaped quotes, and
spool files separate objects with commas and array brackets. Cleaning deletes
every backslash and keeps the span from the first ``{`` to the last ``}``.
The cleaning is lossy on purpose: real escapes inside values are lost too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The span from the first opening brace to the last closing brace, across lines.
OBJECT_SPAN = r"(?s)\{.*\}"


def strip_escapes(text: Column) -> Column:
    """Delete every backslash character."""
    return F.translate(text, "\\", "")


def extract_object(text: Column) -> Column:
    """The text from the first ``{`` to the last ``}`` after it; ``""`` when there is none."""
    return F.regexp_extract(text, OBJECT_SPAN, 0)


def clean_payload(text: Column) -> Column:
    """``strip_escapes`` then ``extract_object``; null stays null."""
    return extract_object(strip_escapes(text))
