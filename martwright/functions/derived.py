"""Reduce shuffle and sort size by dropping derived values and recomputing them afterwards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each derived column to its default expression, which may only use non-derived columns.
Formulas = Mapping[str, Column]


def strip_derived_values(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Drop values that match their formula and keep the rest, including nulls, as overrides."""
    overrides = {
        _override_column_name(name): F.when(
            ~F.col(name).eqNullSafe(formula), F.struct(name)
        )
        for name, formula in formulas.items()
    }
    return df.withColumns(overrides).drop(*formulas) if formulas else df


def restore_derived_values(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Reverse :func:`strip_derived_values`, appending the restored columns to the schema."""
    restored_columns = {
        name: F.when(F.isnull(_override_column_name(name)), formula).otherwise(
            F.col(_override_column_name(name))[name]
        )
        for name, formula in formulas.items()
    }
    return (
        df.withColumns(restored_columns).drop(*map(_override_column_name, formulas))
        if formulas
        else df
    )


def _override_column_name(name: str) -> str:
    return f"_own_{name}"
