"""Infer the entities in a denormalised table from functional dependencies between its columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from lading.functions.columns import quoted
from lading.operators.frames import union_all
from lading.operators.profiling import column_name
from lading.operators.sketches import estimate_distinct
from lading.session import session_defaults

# Each batch aggregates at most max(GROUPS_PER_ROW * row count, LEAST_GROUPS) groups.
GROUPS_PER_ROW, LEAST_GROUPS = 5, 4_000_000

# Up to this many groups, the exact aggregation costs no more than the upper-bound pruning check.
FEW_GROUPS = 50_000

# With more columns than this, the generated code is too large to JIT-compile.
_COLUMNS_PER_SCAN = 12

_ROUNDING = 1e-6

# Without this setting, shuffle files stay on disk until JVM garbage collection runs.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_STRENGTHS = pa.schema(
    {"key_column": pa.string(), "column_name": pa.string(), "strength": pa.float64()}
)

_PROPOSAL = pa.schema(
    {
        "entity_key": pa.string(),
        "entity_kind": pa.string(),
        "column_name": pa.string(),
        "role": pa.string(),
        "strength": pa.float64(),
        "distinct_estimate": pa.int64(),
    }
)


@dataclass(frozen=True)
class Baseline:
    """A table's row count, with each column's distinct count and chance agreement rate."""

    rows: int
    distinct: dict[str, int]
    chance: dict[str, float | None]

    def strength(self, column: str, share: float | None) -> float | None:
        """Rescale the agreement rate ``share`` so that 0 is chance and 1 is full agreement."""
        chance = self.chance.get(column)
        return None if share is None or chance == 1 else (share - chance) / (1 - chance)


def measure_baseline(frame: DataFrame) -> Baseline:
    """Compute the baseline statistics used to score every candidate key of ``frame``."""
    counts = estimate_distinct(frame).collect()
    row_count = max(row.filled_count for row in counts)
    cardinality = {row.column_name: row.distinct_estimate for row in counts}
    # Grouping by a constant key gives the chance agreement rate.
    return Baseline(
        row_count,
        cardinality,
        _compute_agreement_in_batches(frame, "0L", cardinality, row_count),
    )


def measure_dependencies(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    baseline: Baseline | None = None,
    min_strength: float | None = None,
) -> DataFrame:
    """Score each column's functional dependency on each key: 1 if exact, about 0 if independent.

    Grouped counts over all rows give, for each key value, the fraction of row pairs that agree on
    the column. ``strength`` is the mean of these fractions, corrected for chance (Cohen's kappa).
    As a result, a few bad values lower it only slightly, hot keys carry no extra weight, and a
    near-constant column does not appear to depend on every key. Missing values are ignored.

    The counts for all column pairs are many times larger than the table, so they are computed
    eagerly for one key and one batch of ``columns`` at a time, deleting shuffle files in between.
    ``baseline`` can be reused across calls on the same table. If ``min_strength`` is set, pairs
    proven to fall below it may be pruned.
    """
    baseline = baseline or measure_baseline(frame)
    columns, cardinality = (
        frame.columns if columns is None else columns
    ), baseline.distinct
    records = []
    for key in keys:
        key_sql = _encode_value_sql(frame.schema[key])
        group_counts = {
            name: min(cardinality[key] * cardinality[name], baseline.rows)
            for name in columns
        }
        expensive_cols = [
            name for name in group_counts if group_counts[name] > FEW_GROUPS
        ]
        if expensive_cols and min_strength is not None:
            for name, upper_bound in _agreement_upper_bound(
                frame, key_sql, expensive_cols
            ).items():
                if (
                    baseline.strength(name, upper_bound) or 0
                ) < min_strength - _ROUNDING:
                    del group_counts[name]
        for name, rate in _compute_agreement_in_batches(
            frame, key_sql, group_counts, baseline.rows
        ).items():
            values = (key, name, baseline.strength(name, rate))
            records.append(dict(zip(_STRENGTHS.names, values)))
    return frame.sparkSession.createDataFrame(pa.Table.from_pylist(records, _STRENGTHS))


def propose_entities(
    frame: DataFrame,
    candidate_keys: Sequence[str],
    row_id: str,
    min_strength: float = 0.7,
    min_fact_ratio: float = 0.2,
) -> DataFrame:
    """Propose a star schema for ``frame``, returning one row per proposed table and column.

    Each column is assigned to the lowest-cardinality candidate key that determines it, falling
    back to the finest-grained key. Its ``role`` is ``key``, ``key_copy``, ``foreign_key`` or
    ``attribute``; columns with fewer than two distinct values are ``unused``. A table is a ``fact``
    if the ratio of its key's cardinality to the input row count is at least ``min_fact_ratio``,
    and a ``dimension`` otherwise. Only per-column statistics are collected to the driver.
    """
    baseline = measure_baseline(frame)
    row_count = baseline.rows
    cardinality = {
        name: count for name, count in baseline.distinct.items() if name != row_id
    }
    non_constant = [name for name in cardinality if cardinality[name] > 1]
    keys = [name for name in candidate_keys if cardinality[name] > 1]
    keys.sort(key=lambda name: (cardinality[name], name))
    strengths: dict[tuple[str, str], float | None] = {}

    def score_key(
        key: str, columns: Sequence[str], threshold: float | None = min_strength
    ) -> None:
        if unscored := [name for name in columns if (key, name) not in strengths]:
            scores = measure_dependencies(
                frame, [key], unscored, baseline, threshold
            ).collect()
            strengths.update({(key, column): value for _, column, value in scores})

    def determines(key: str, column: str) -> bool:
        return key != column and (strengths.get((key, column)) or 0) >= min_strength

    # Visit keys by ascending cardinality. If keys determine each other, keep only the first.
    selected_keys: list[str] = []
    for position, key in enumerate(keys):
        determinants = [other for other in selected_keys if determines(other, key)]
        score_key(key, determinants)
        if not any(determines(key, other) for other in determinants):
            # Columns determined by a coarser key stay assigned to it, even if this key scores higher.
            unassigned = [
                name
                for name in non_constant
                if not any(determines(k, name) for k in selected_keys)
            ]
            score_key(key, [*unassigned, *keys[position:]])
            selected_keys.append(key)
    grain = selected_keys[-1] if selected_keys else row_id
    key_by_column = {
        column: next((key for key in selected_keys if determines(key, column)), grain)
        for column in cardinality
        if cardinality[column] > 1 and column != grain
    }
    entity_keys = {grain, *key_by_column.values()}
    if selected_keys:
        # The grain key also gets columns it doesn't determine; disable pruning to report their scores.
        score_key(
            grain,
            [grain, *[name for name in key_by_column if key_by_column[name] == grain]],
            threshold=None,
        )

    def get_role(column: str, entity_key: str) -> str:
        if column in entity_keys:
            return "foreign_key"
        return "key_copy" if determines(column, entity_key) else "attribute"

    def build_record(entity_key: str | None, column: str, role: str) -> dict:
        is_fact = cardinality.get(entity_key, row_count) >= min_fact_ratio * row_count
        kind = entity_key and ("fact" if is_fact else "dimension")
        stats = (
            strengths.get((entity_key, column)),
            cardinality.get(column, row_count),
        )
        return dict(zip(_PROPOSAL.names, (entity_key, kind, column, role, *stats)))

    proposal = [
        *[build_record(key, key, "key") for key in sorted(entity_keys)],
        *[
            build_record(key, column, get_role(column, key))
            for column, key in key_by_column.items()
        ],
        *[
            build_record(None, column, "unused")
            for column in cardinality
            if cardinality[column] <= 1
        ],
    ]
    return frame.sparkSession.createDataFrame(pa.Table.from_pylist(proposal, _PROPOSAL))


def _compute_agreement_in_batches(
    frame: DataFrame, key: str, group_counts: dict[str, int], row_count: int
) -> dict[str, float | None]:
    """Run :func:`_agreement` in batches sized by each column's estimate in ``group_counts``."""
    rates = {}
    for columns in _batch_columns(
        group_counts, max(GROUPS_PER_ROW * row_count, LEAST_GROUPS)
    ):
        with session_defaults(frame.sparkSession, _FREE_SHUFFLES):
            rates.update(_agreement(frame, key, columns).collect())
    return rates


def _batch_columns(
    group_counts: dict[str, int], max_groups: int
) -> Iterator[list[str]]:
    """Yield column batches, starting a new one when the total would exceed ``max_groups``."""
    batch, total_groups = [], 0
    for name, count in group_counts.items():
        if batch and total_groups + count > max_groups:
            yield batch
            batch, total_groups = [], 0
        batch.append(name)
        total_groups += count
    if batch:
        yield batch


def _agreement(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Average each column's pairwise agreement rate over groups of the SQL expression ``key``."""

    def unpivot(batch: Sequence[tuple[int, str]]) -> DataFrame:
        values = ", ".join(_encode_value_sql(frame.schema[name]) for _, name in batch)
        exploded = frame.selectExpr(
            f"{key} AS key", f"posexplode(array({values})) AS (_at, _value)"
        )
        return exploded.selectExpr(
            "key", f"_at + {batch[0][0]} AS column_no", "_value AS value"
        )

    unpivoted = union_all(
        map(unpivot, batched(enumerate(columns), _COLUMNS_PER_SCAN))
    ).dropna()
    agreement_sql = (
        "try_divide(sum(equal * (equal - 1)), sum(equal) * (sum(equal) - 1))"
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.expr("double(count(*)) AS equal"))
        .groupBy("column_no", "key")
        .agg(F.expr(f"{agreement_sql} AS share"))
        .groupBy("column_no")
        .agg(F.expr("avg(share) AS share"))
        .select(column_name(columns), "share")
    )


def _agreement_upper_bound(
    frame: DataFrame, key: str, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute an upper bound on :func:`_agreement` for each column, without sampling.

    Equal values have the same hash parity, as do about half of all unequal pairs. Counting
    parities needs only one group per key value, regardless of column cardinality.
    """

    def compute_bounds(batch: Sequence[tuple[int, str]]) -> DataFrame:
        parities, counts, rates = [], [], []
        for i, name in batch:
            value_sql = _encode_value_sql(frame.schema[name])
            n = f"double(n{i})"
            n_odd = f"double(odd{i})"
            parities.append(
                f"nvl2({value_sql}, xxhash64({value_sql}) & 1, null) AS _parity{i}"
            )
            counts += [f"count(_parity{i}) AS n{i}", f"sum(_parity{i}) AS odd{i}"]
            rates.append(
                f"{i}, avg(1 - try_divide(2 * {n_odd} * ({n} - {n_odd}), {n} * ({n} - 1)))"
            )
        return (
            frame.selectExpr(f"{key} AS _key", *parities)
            .groupBy("_key")
            .agg(*map(F.expr, counts))
            .selectExpr(f"map({', '.join(rates)}) AS shares")
        )

    with session_defaults(frame.sparkSession, _FREE_SHUFFLES):
        bounds = union_all(
            map(compute_bounds, batched(enumerate(columns), _COLUMNS_PER_SCAN))
        ).collect()
    return {columns[i]: rate for row in bounds for i, rate in row.shares.items()}


def _encode_value_sql(field: StructField) -> str:
    """Return SQL that encodes the column as a bigint, or as null for null and NaN values."""
    value = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        # Integers compress better than their hashes.
        return f"bigint({value})"
    if isinstance(field.dataType, DoubleType | FloatType):
        value = f"nanvl({value}, null)"
    return f"nvl2({value}, xxhash64({value}), null)"
