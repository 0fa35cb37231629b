"""Header normalization for raw exports.

A raw header is trimmed, each inner space becomes ``_``, and the result is
lower-cased; ``%`` survives, except that ``tax_5%`` is then renamed ``tax_5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Renames applied after normalization: the tax column of the till export.
RENAMES = {"tax_5%": "tax_5"}


def normalize_header(name: str) -> str:
    normalized = name.strip().replace(" ", "_").lower()
    return RENAMES.get(normalized, normalized)


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """(position, raw name, normalized name) per column, rejecting collisions."""
    mapping = [(i + 1, raw, normalize_header(raw)) for i, raw in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, raw, norm in mapping:
        if norm in seen:
            raise ValueError(
                f"headers {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return mapping


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized form (a metadata-only projection)."""
    mapping = header_mapping(df.columns)
    if all(raw == norm for _, raw, norm in mapping):
        return df
    return df.toDF(*[norm for _, _, norm in mapping])
