"""Extract UTM campaign parameters from a visitor's landing page URI."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from millrace.functions.json_text import json_field

# Standard UTM parameters, the regex template to extract one, and the default for untagged traffic.
UTM_TAGS = ("source", "medium", "campaign", "content", "term")
UTM_PATTERN = "utm_{tag}=([^&|$]+)"
DEFAULT_UTM_VALUE = "direct"


def entrance_uri(user_properties: Column) -> Column:
    """Extract the landing page URI from the user properties JSON."""
    return json_field(user_properties, "entrance_uri")


def utm_tag(uri: Column, tag: str) -> Column:
    """Return the first non-empty ``utm_<tag>`` in ``uri``, not URL-decoded, or ``'direct'``."""
    value = regexp_extract(uri, UTM_PATTERN.format(tag=tag), 1)
    return coalesce(nullif(value, lit("")), lit(DEFAULT_UTM_VALUE))


def utm_columns(uri: Column) -> dict[str, Column]:
    """Return all UTM parameters of ``uri``, keyed by clean column name."""
    return {f"up_utm_{tag}": utm_tag(uri, tag) for tag in UTM_TAGS}
