"""Quoting for column names derived from data."""


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
