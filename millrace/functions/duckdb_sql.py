"""DuckDB SQL equivalents of the string parsers, for the reference queries that verify results."""

_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|([+-])(\d{2}):?(\d{2})?)?)?"
)


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) AND starts_with(ltrim({text}), '{{') THEN {text} END"


def json_text(text: str, path: str) -> str:
    """Build SQL that extracts the value at ``path`` (e.g. ``a.b``) as a string."""
    return f"json_extract_string({json_object(text)}, '$.{path}')"


def whole_number(text: str) -> str:
    is_integer = f"regexp_full_match(trim({text}), '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(trim({text}) AS BIGINT) END"


def number(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def flag(text: str) -> str:
    return f"""CASE
        WHEN lower(trim({text})) IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN lower(trim({text})) IN ('f', 'false', 'n', 'no', '0') THEN false END"""


def utc_time(text: str) -> str:
    date, time, sign, hours, minutes = (
        f"regexp_extract(trim({text}), '^{_TIMESTAMP_PATTERN}$', {group})"
        for group in range(1, 6)
    )
    offset = (
        f"({sign} || '1')::INT * (('0' || {hours})::INT * 60 + ('0' || {minutes})::INT)"
    )
    return (
        f"(TRY_CAST(trim({date} || ' ' || {time}) AS TIMESTAMP) - to_minutes({offset}))"
    )


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def utm_tag(uri: str, tag: str) -> str:
    value = f"regexp_extract({uri}, 'utm_{tag}=([^&|$]+)', 1)"
    return f"CASE WHEN {value} <> '' THEN {value} ELSE 'direct' END"
