"""Test the distributed operators against plain Python reference implementations."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from lading.operators import joins
from lading.operators.components import connected_components, group_by_shared_tokens
from lading.operators.conform import conform_to_schema
from lading.operators.dedup import first_per_key
from lading.operators.describe import describe_numeric_columns
from lading.operators.joins import join_next_event, lookup, with_group_aggregates
from lading.operators.keys import (
    ForeignKey,
    KeyViolationError,
    PrimaryKey,
    audit_keys,
    find_invalid_key_values,
    validate_keys,
)
from lading.operators.ordered import (
    SLICE,
    number_rows,
    add_window_columns,
    sort_into_partitions,
)
from lading.operators.outliers import trim_outliers
from lading.operators.profiling import (
    find_duplicate_columns,
    find_missing_drift,
    profile_columns,
)
from lading.operators.spelling import cluster_spellings
from lading.schema import warehouse_schema
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("several_partitions")


def compute_connected_components(edges):
    """Map each node to the smallest node in its component using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_first_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, "later"), (1, 1, None)], "key int, seq int, name string"
    )
    assert first_per_key(df, "key", "seq").collect() == [(1, 1, None)]


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_keys_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    stored_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (4,), (None,)], "key int"
    )
    keys_df = spark.createDataFrame([(2,), (2,), (4,), (9,), (None,)], "key int")
    assert_same_rows(
        joins.filter_by_keys(stored_df, keys_df).collect(), [(2,), (2,), (4,), (None,)]
    )
    assert joins.filter_by_keys(stored_df, keys_df.limit(0)).isEmpty()


def test_lookup_preserves_grain_and_does_not_match_null_keys(spark):
    fact_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "fk int")
    dim_df = spark.createDataFrame([(1, "one"), (None, "none")], "pk int, name string")
    actual = lookup(fact_df, dim_df, {"fk": "pk"}).collect()
    assert_same_rows(actual, [(1, "one"), (1, "one"), (2, None), (None, None)])


def test_group_aggregates_match_window_functions(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    actual_df = with_group_aggregates(
        df, "key", "id", low=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    over_clause = "OVER (PARTITION BY key)"
    expected_df = df.selectExpr(
        "*", f"min(id) {over_clause}", f"count(*) {over_clause}"
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame([(value,) for value in values], "v long").repartition(5)
    numbered = number_rows(df, "v", "n", start=2**40).collect()
    assert sorted(numbered) == [
        (value, n) for n, value in enumerate(sorted(values), 2**40)
    ]


@pytest.mark.parametrize("kept", ["true", "seq < 40 OR seq > 260"])
def test_window_columns_handle_skewed_group_spanning_partitions(spark, configure, kept):
    configure({"spark.sql.shuffle.partitions": "9"})
    rng = random.Random(2)
    groups = [None, 1, 1, 1, 1, 2]
    rows = [
        (rng.choice(groups), seq, rng.choice([None] * 9 + [seq])) for seq in range(300)
    ]
    partitioned_df = sort_into_partitions(
        spark.createDataFrame(rows, "g int, seq int, v int"), "g", "seq"
    )
    assert partitioned_df.filter("g = 1").select(SLICE).distinct().count() > 3

    value = F.col("v")
    filtered_df = partitioned_df.filter(kept)
    actual_df = add_window_columns(
        filtered_df,
        ["g"],
        running_sum={"s": value},
        previous={"p": value},
        following={"f": value},
    )
    rows, expected = sorted(filtered_df.select("seq", "g", "v").collect()), []
    for seq, group, current in rows:
        before = [v for s, g, v in rows if g == group and s < seq and v is not None]
        after = [v for s, g, v in rows if g == group and s > seq and v is not None]
        expected.append(
            (seq, sum(before) + (current or 0), [None, *before][-1], [*after, None][0])
        )
    assert_same_rows(actual_df.select("seq", "s", "p", "f").collect(), expected)


def test_join_next_event_matches_reference(spark):
    rng = random.Random(3)

    def generate_rows(count):
        keys, times = [None, 1, 1, 2], [None, *range(30)]
        return [(i, rng.choice(keys), rng.choice(times)) for i in range(count)]

    rows = generate_rows(150)
    events = generate_rows(40)
    actual_df = join_next_event(
        spark.createDataFrame(rows, "id int, key int, since int"),
        spark.createDataFrame(events + events, "event int, key int, at int"),
        "key",
        "since",
        "at",
    )
    expected = []
    for row_id, key, since in rows:
        key_events = [
            (at, event)
            for event, k, at in events
            if k == key and None not in (key, since, at)
        ]
        candidates = [(at, event) for at, event in key_events if at >= since]
        expected.append((row_id, *min(candidates, default=(None, None))))
    assert_same_rows(actual_df.select("id", "at", "event").collect(), expected)


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(-50, 150), rng.randrange(150)) for _ in range(120)]
    edges += zip(chain, chain[1:])
    actual_df = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    expected = [
        (node, label)
        for node, label in compute_connected_components(edges).items()
        if node != label
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_group_by_shared_tokens_handles_skewed_token(spark):
    nodes_df = spark.range(90_000)
    tokens_df = nodes_df.withColumn(
        "token", F.when(F.col("id") >= 60_000, -1).otherwise(F.col("id"))
    )
    group_sizes_df = (
        group_by_shared_tokens(nodes_df, tokens_df, "id").groupBy("group_id").count()
    )
    assert group_sizes_df.filter("count > 1").collect() == [(60_000, 30_000)]


def test_cluster_spellings_links_single_edits_transitively(spark):
    def is_within_one_edit(a, b):
        a, b = sorted((a.strip().lower(), b.strip().lower()), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rng = random.Random(5)
    random_names = {
        "".join(rng.choices("abcdeÉé 😀", k=rng.choice([0, 1, 4, 4, 5])))
        for _ in range(250)
    }
    names = sorted(
        {*random_names, "z" * 2000 + "a", "z" * 2000 + "b", "z" * 2000 + "ccc"}
    )
    df = spark.createDataFrame([("s", name, 1) for name in names], ["s", "name", "w"])
    labels = compute_connected_components(
        [(a, b) for a in names for b in names if is_within_one_edit(a, b)]
    )
    expected = [
        (name, labels[name], list(labels.values()).count(labels[name]))
        for name in names
    ]
    actual_df = cluster_spellings(df, ["s"], "name", "w").select(
        "name", "canonical", "group_size"
    )
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_trim_outliers_keeps_boundary_values_regardless_of_partitioning(
    spark, partitions
):
    # With one row at p, 17 at 2p and one at 3p, both extremes have an absolute z-score of exactly 3.
    prices = [round(0.37 * group, 2) for group in range(1, 301)]
    rows = [(price, factor * price) for price in prices for factor in [1, *[2] * 17, 3]]
    df = spark.createDataFrame([*rows, (0.37, 0.74)], "g double, v double")
    outliers = trim_outliers(df.repartition(partitions), "g", "v").collect()
    assert_same_rows(outliers, [(0.37, 0.37, 1), (0.37, 1.11, 1)])


def test_trim_outliers_iterates_until_convergence(spark):
    rng = random.Random(6)
    groups = {
        1: [
            *(round(rng.gauss(0, 1), 1) for _ in range(200)),
            9.0,
            -80.0,
            700.0,
            700.0,
            6e4,
        ],
        2: [0.1] * 30,
        3: [*[5.0] * 20, 6.0, 50.0, math.nan, math.inf, None],
        4: [*[0.0] * 9, 1.0, 10.0],
        5: [7.0],
        None: [*[1.0] * 20, 99.0],
    }
    expected = []
    for group, values in groups.items():
        remaining = [v for v in values if group and v is not None and math.isfinite(v)]
        for trim_pass in range(1, len(remaining)):
            mean, threshold = statistics.mean(remaining), 3 * statistics.stdev(
                remaining
            )
            expected += [
                (group, v, trim_pass) for v in remaining if abs(v - mean) > threshold
            ]
            remaining = [v for v in remaining if abs(v - mean) <= threshold]
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g int, v double")
    assert max(trim_pass for *_, trim_pass in expected) >= 4
    assert_same_rows(trim_outliers(df, "g", "v").collect(), expected)


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(v, None, 0.1) for v in (1, 2, 3, 4)], "a int, b int, c double"
    )
    assert_same_rows(
        describe_numeric_columns(df).collect(),
        [
            ("a", 4, 2.5, statistics.stdev([1, 2, 3, 4]), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("b", 0, *[None] * 7),
            ("c", 4, 0.1, 0.0, *[0.1] * 5),
        ],
    )


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(4).selectExpr(
        "id `a.b`", "id `c (d)`", "id > 9 e", "date'2021-01-01' f"
    )
    profile_df = profile_columns(df).select(
        "column_name", "distinct_count", "is_constant"
    )
    assert sorted(profile_df.collect()) == [
        ("a.b", 4, False),
        ("c (d)", 4, False),
        ("e", 1, True),
        ("f", 1, True),
    ]
    assert find_duplicate_columns(df).collect() == [("a.b", "c (d)", 0, True)]


def test_drift_equal_to_threshold_is_not_reported(spark):
    # 0.55 - 0.3 is slightly greater than 0.25 in floating point.
    null_counts = [("on margin", 11), ("rest", 1)]
    rows = [
        (batch, None if i < count else 1)
        for batch, count in null_counts
        for i in range(20)
    ]
    df = spark.createDataFrame(rows, "batch string, v int")
    assert find_missing_drift(df, "batch", 0.25).isEmpty()
    assert find_missing_drift(df, "batch", 0.24).count() == 1


def test_conform_to_schema_is_idempotent(spark):
    schema = warehouse_schema(["geography_key", "order_zipcode", "market"])
    df = spark.createDataFrame([(" M", 725.0, 1)], ["market", "order_zipcode", "x"])
    conformed_df = conform_to_schema(df, schema)
    assert (
        conformed_df.collect()
        == conform_to_schema(conformed_df, schema).collect()
        == [(None, "725", " M")]
    )


def test_key_validation_supports_composite_and_string_keys(spark):
    parent_key = PrimaryKey("parent", ["code", "no"])
    keys = [parent_key, ForeignKey("child", ["p_code", "p_no"], parent_key)]
    tables = {
        "parent": spark.createDataFrame([("a", 1), ("a", 2)], "code string, no int"),
        "child": spark.createDataFrame(
            [("a", 1), ("a", 1), (None, 9)], "p_code string, p_no long"
        ),
    }
    assert validate_keys(tables, keys) == {"parent": 2, "child": 3}

    tables["parent"] = tables["parent"].filter("no = 2")
    orphans = find_invalid_key_values(tables, keys).collect()
    assert orphans == [("child", "foreign", "p_code,p_no", ["a", "1"], 2)]
    with pytest.raises(KeyViolationError, match=r"child\(p_code,p_no\) has 2 bad rows"):
        validate_keys(tables, keys)


def test_keys_sharing_a_scan_are_audited_independently(spark):
    parent_key = PrimaryKey("parent", ["id"])
    keys = [
        ForeignKey("child", ["a"], parent_key),
        parent_key,
        ForeignKey("child", ["b"], parent_key),
    ]
    tables = {
        "parent": spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id int"),
        "child": spark.createDataFrame(
            [(2, 7), (2, 7), (None, 8), (9, 1)], "a int, b int"
        ),
    }
    audit_df = audit_keys(tables, keys)
    assert (
        audit_df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")
        == 2
    )
    assert sorted(audit_df.collect()) == [
        ("child", "foreign", "a", 4, 1, 1, 1),
        ("child", "foreign", "b", 4, 0, 2, 3),
        ("parent", "primary", "id", 5, 2, 1, 2),
    ]
