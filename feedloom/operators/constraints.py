"""Type coercion and constraint validation for a relational table, as Column expressions.

Values are passed as a mapping of column name to string expression, so the same constraints can validate
both DataFrame rows and records nested in an array.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.numbers import integer_value


@dataclass(frozen=True)
class Integer:
    """A nullable 32-bit integer."""

    def coerce(self, text: Column) -> Column:
        return integer_value(text)

    def breaches(self, text: Column) -> dict[str, Column]:
        return {"not_integer": text.isNotNull() & integer_value(text).isNull()}


@dataclass(frozen=True)
class Varchar:
    """A string of at most ``length`` characters. As in SQL, excess trailing spaces are truncated, not rejected."""

    length: int
    required: bool = False

    def coerce(self, text: Column) -> Column:
        return F.substring(text, 1, self.length)

    def breaches(self, text: Column) -> dict[str, Column]:
        length_check = {
            "too_long": text.isNotNull() & (F.length(F.rtrim(text)) > self.length)
        }
        return (
            {"required": text.isNull(), **length_check}
            if self.required
            else length_check
        )


@dataclass(frozen=True)
class Constraints:
    """The data type and constraints of each column in a table."""

    columns: Mapping[str, Integer | Varchar]

    def coerce(self, values: Mapping[str, Column]) -> dict[str, Column]:
        """Cast each value to its column's type. Unparseable integers become null."""
        return {
            name: col_type.coerce(values[name])
            for name, col_type in self.columns.items()
        }

    def refuses(self, values: Mapping[str, Column]) -> Column:
        """Return whether any constraint is violated. The result is never null."""
        return functools.reduce(
            operator.or_, (is_violated for _, _, is_violated in self._checks(values))
        )

    def violations(self, values: Mapping[str, Column]) -> Column:
        """Return the constraint violations as an array of ``(column_name, rule, bad_value)`` structs."""
        violation_exprs = [
            F.when(
                is_violated,
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    values[name].alias("bad_value"),
                ),
            )
            for name, rule, is_violated in self._checks(values)
        ]
        return F.array_compact(F.array(*violation_exprs))

    def _checks(self, values: Mapping[str, Column]) -> list[tuple[str, str, Column]]:
        return [
            (name, rule, is_violated)
            for name, col_type in self.columns.items()
            for rule, is_violated in col_type.breaches(values[name]).items()
        ]
