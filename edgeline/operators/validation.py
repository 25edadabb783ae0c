"""Contract checks on a table: structure, ranges, nulls, row count and uniqueness.

All data checks of one table are evaluated in a single aggregation; the
results are turned into one row per check with ``inline``, followed by a
verdict row.  Structural checks read only ``df.schema``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeline.functions.columns import INTEGRAL_TYPES, NUMERIC_TYPES


@dataclass
class Contract:
    required_columns: list[str] = field(default_factory=list)
    column_types: dict[str, str] = field(default_factory=dict)
    value_ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    max_null_percentage: float = 100.0
    min_rows: int = 0
    unique_columns: list[str] = field(default_factory=list)


# The contracts shipped with the platform for its three reference tables.
CONTRACTS: dict[str, Contract] = {
    "players": Contract(
        required_columns=["player_id", "name", "team", "position", "fantasy_points"],
        column_types={"player_id": "integer", "fantasy_points": "numeric", "salary": "numeric"},
        unique_columns=["player_id"],
        min_rows=10,
        max_null_percentage=20.0,
    ),
    "user_profiles": Contract(
        required_columns=["user_id", "username", "total_entries", "win_rate"],
        column_types={"user_id": "integer", "win_rate": "numeric"},
        value_ranges={"win_rate": (0.0, 1.0)},
        unique_columns=["user_id"],
        min_rows=10,
    ),
    "contests": Contract(
        required_columns=["contest_id", "contest_type", "entry_fee", "prize_pool"],
        column_types={"contest_id": "integer", "entry_fee": "numeric", "prize_pool": "numeric"},
        value_ranges={"entry_fee": (0.0, None), "prize_pool": (0.0, None)},
        unique_columns=["contest_id"],
        min_rows=10,
    ),
}

RESULT_SCHEMA = "table_name string, check_name string, column_name string, passed boolean, severity string, bad_count bigint"


def type_matches(dtype: T.DataType, expected: str) -> bool:
    """Whether a column type satisfies a contract type; unknown contract types pass."""
    if expected == "numeric":
        return isinstance(dtype, (*NUMERIC_TYPES, T.BooleanType))
    if expected == "integer":
        return isinstance(dtype, INTEGRAL_TYPES)
    if expected == "float":
        return isinstance(dtype, (T.FloatType, T.DoubleType))
    if expected == "string":
        return isinstance(dtype, T.StringType)
    if expected == "datetime":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))
    if expected == "boolean":
        return isinstance(dtype, T.BooleanType)
    return True


def _check(table: str, name: str, column: str | None, passed, severity: str, bad):
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        (passed if not isinstance(passed, bool) else F.lit(passed)).alias("passed"),
        F.lit(severity).alias("severity"),
        (bad if not isinstance(bad, int) else F.lit(bad)).cast("bigint").alias("bad_count"),
    )


def validate(df: DataFrame, contract: Contract, table: str = "table") -> DataFrame:
    """One row per check plus ``('verdict', null)``: passed when no error check failed."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
    ranged = [(c, lo, hi) for c, (lo, hi) in contract.value_ranges.items() if c in types]
    for j, (c, lo, hi) in enumerate(ranged):
        x = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (x < lo)
        if hi is not None:
            bad = bad | (x > hi)
        aggs.append(F.count_if(x.isNotNull() & bad).alias(f"_range{j}"))
    uniq = [c for c in contract.unique_columns if c in types]
    for j, c in enumerate(uniq):
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(c)))).alias(f"_dup{j}"))
    stats = df.agg(*aggs)

    checks = []
    missing = [c for c in contract.required_columns if c not in types]
    checks.append(_check(table, "required", None, not missing, "error", len(missing)))
    for c, expected in contract.column_types.items():
        if c in types:
            ok = type_matches(types[c], expected)
            checks.append(_check(table, "type", c, ok, "error", 0 if ok else 1))
    for j, (c, _, _) in enumerate(ranged):
        bad = F.col(f"_range{j}")
        checks.append(_check(table, "range", c, bad == 0, "warning", bad))
    limit = contract.max_null_percentage
    for i, c in enumerate(df.columns):
        nulls = F.col(f"_null{i}")
        pct = F.when(F.col("_rows") > 0, nulls * 100.0 / F.col("_rows")).otherwise(F.lit(0.0))
        checks.append(_check(table, "nulls", c, ~(pct > limit), "warning", nulls))
    rows = F.col("_rows")
    checks.append(
        _check(table, "min_rows", None, rows >= contract.min_rows, "error",
               F.greatest(F.lit(contract.min_rows) - rows, F.lit(0)))
    )
    for j, c in enumerate(uniq):
        dup = F.col(f"_dup{j}")
        checks.append(_check(table, "unique", c, dup == 0, "error", dup))
    arr = F.array(*checks)
    verdict = F.struct(
        F.lit(table).alias("table_name"),
        F.lit("verdict").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        (~F.exists(arr, lambda r: ~r["passed"] & (r["severity"] == "error"))).alias("passed"),
        F.lit("error").alias("severity"),
        F.size(F.filter(arr, lambda r: ~r["passed"])).cast("bigint").alias("bad_count"),
    )
    return stats.select(F.inline(F.concat(arr, F.array(verdict))))
