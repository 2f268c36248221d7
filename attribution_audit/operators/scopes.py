"""Aggregate several overlapping subsets of a DataFrame in a single pass.

Report variants are filters over the same input, and most rows match more than one.
Duplicating each row per variant would multiply the shuffle size. Instead, each variant is
computed as a conditional aggregate over the original rows, and only the results are exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.operators.firsts import first_value_where

Label = str | int


@dataclass(frozen=True)
class Scope:
    """A subset of rows defined by the predicate ``holds`` and identified in the output by ``labels``."""

    labels: Mapping[str, Label]
    holds: Column

    def agrees_with(self, other: Scope) -> bool:
        """Return whether the two scopes have the same value for every label they share."""
        return all(
            other.labels.get(name, value) == value
            for name, value in self.labels.items()
        )


def label_columns(labels: Mapping[str, Label]) -> list[Column]:
    """Convert labels to literal columns of type string or bigint."""
    return [
        F.lit(value).cast("string" if isinstance(value, str) else "bigint").alias(name)
        for name, value in labels.items()
    ]


@dataclass(frozen=True)
class ScopedRows:
    """A DataFrame and the scopes to aggregate it over."""

    rows: DataFrame
    scopes: Sequence[Scope]

    @classmethod
    def whole(cls, df: DataFrame) -> ScopedRows:
        return cls(df, [Scope({}, F.lit(True))])

    def split(self, label: str, conditions: Mapping[Label, Column]) -> ScopedRows:
        """Split each scope by ``conditions``, which may overlap, using their keys as values of column ``label``."""
        scopes = [
            Scope({**scope.labels, label: value}, scope.holds & condition)
            for scope in self.scopes
            for value, condition in conditions.items()
        ]
        return ScopedRows(self.rows, scopes)

    @property
    def label_names(self) -> list[str]:
        return list(self.scopes[0].labels)

    def in_any_scope(self) -> DataFrame:
        return self.rows.filter(reduce(or_, (scope.holds for scope in self.scopes)))

    def labelled(self) -> DataFrame:
        """Return each row once per matching scope, with the label columns first."""
        memberships = (
            F.struct(*label_columns(s.labels), s.holds.alias("_held"))
            for s in self.scopes
        )
        exploded = self.in_any_scope().select(F.inline(F.array(*memberships)), "*")
        return exploded.filter("_held").drop("_held")

    def aggregate(
        self, keys: Sequence[str], measures: Callable[[Column], Sequence[Column]]
    ) -> DataFrame:
        """Group each scope's rows by ``keys`` and return the labels, keys and measures.

        ``measures`` takes a scope's predicate and returns aliased aggregates over the matching rows.
        """
        scope_aggregates = (
            F.struct(
                *label_columns(s.labels),
                *measures(s.holds),
                F.bool_or(s.holds).alias("_held"),
            )
            for s in self.scopes
        )
        grouped = (
            self.in_any_scope()
            .groupBy(*keys)
            .agg(F.array(*scope_aggregates).alias("_scopes"))
        )
        exploded = (
            grouped.select(*keys, F.inline("_scopes")).filter("_held").drop("_held")
        )
        leading_columns = [*self.label_names, *keys]
        return exploded.select(
            *leading_columns,
            *(name for name in exploded.columns if name not in leading_columns),
        )

    def distinct(self, keys: Sequence[str]) -> DataFrame:
        """Return the distinct keys in each scope."""
        return self.aggregate(keys, lambda _: [])

    def first(self, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` of the first ingested row per scope and key, with the row count as ``candidates``."""
        first_rows = self.aggregate(
            keys,
            lambda in_scope: [
                first_value_where(F.struct(*columns), in_scope).alias("_first"),
                F.count_if(in_scope).alias("candidates"),
            ],
        )
        return first_rows.select(*self.label_names, *keys, "_first.*", "candidates")
