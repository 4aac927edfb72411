"""Conform feeds with different headers to a common schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from feedloom.operators.columns import (
    with_null_columns,
    project_columns,
    rename_columns,
    require_columns,
)


@dataclass(frozen=True)
class SourceSpec:
    """A source's required and optional headers, and the renames that map them to the common schema."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> dict[str, str]:
        """Map each common column the source provides to its source header."""
        return {
            self.renames.get(header, header): header
            for header in self.required + self.optional
        }

    def lower_cased(self) -> SourceSpec:
        """Return a copy with lowercase headers, for sources stored in tables with lowercase column names."""
        return SourceSpec(
            self.name,
            tuple(header.lower() for header in self.required),
            tuple(header.lower() for header in self.optional),
            {
                header.lower(): common_name
                for header, common_name in self.renames.items()
            },
        )


def conform_source(
    df: DataFrame,
    spec: SourceSpec,
    common_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename a feed's columns to the common schema and select ``keep`` followed by ``common_cols``.

    A missing required header raises an error. A common column is null if the source declares no
    header for it, even if the feed contains a column with that name.
    """
    require_columns(df, [*keep, *spec.required], owner=f"the feed {spec.name}")
    source_cols = [header for header in spec.headers.values() if header in df.columns]
    renamed_df = rename_columns(
        project_columns(df, [*keep, *source_cols]), spec.renames
    )
    padded_df = with_null_columns(
        renamed_df, [name for name in common_cols if name not in renamed_df.columns]
    )
    return project_columns(padded_df, [*keep, *common_cols])
