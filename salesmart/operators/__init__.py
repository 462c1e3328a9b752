"""General-purpose DataFrame operators that are robust to key skew."""

from collections.abc import Sequence

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)
