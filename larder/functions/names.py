"""Identifier quoting for column names that come from file headers or configuration."""


def quoted(name: str) -> str:
    """Quote `name` with backticks so that Spark treats dots and hyphens literally."""
    return "`" + name.replace("`", "``") + "`"
