import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit

from loanloom.frames import create_small_dataframe
from loanloom.operators.ordering import (
    SLICE,
    compute_exact_medians,
    with_running_totals,
    range_partition,
    get_values_at_ranks,
    with_rank,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_medians_are_exact_for_edge_case_distributions(spark):
    rng = random.Random(1)
    size = 2_000
    columns = {
        "even_count": [1.0, 2.0, 3.0, 10.0],
        "single": [-7.5],
        "nothing": [],
        "around_zero": [-0.0, 0.0, -5e-324, 5e-324, 1.0, -1.0],
        "heavy_tie": [rng.choice([4.0, rng.uniform(0, 9)]) for _ in range(size)],
        "narrow": [1e9 + rng.random() * 1e-3 for _ in range(size)],
        "nested_clusters": [
            1 + rng.random() * 10.0 ** -rng.randrange(2, 16) for _ in range(size - 1)
        ],
        "all_magnitudes": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300) for _ in range(size)
        ],
        "infinite_ends": [-math.inf, 1.0, 4.0, math.inf],
    }
    rows = list(
        zip(*(values + [None] * (size - len(values)) for values in columns.values()))
    )
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    expected = [
        statistics.median(values) if values else None for values in columns.values()
    ]
    assert compute_exact_medians(df, list(columns)) == expected


def test_values_at_ranks_preserve_bigint_precision(spark):
    values = [2**62 + offset for offset in range(50)] + [-(2**63), 2**63 - 1, 0]
    df = create_small_dataframe(
        spark, [(0, value) for value in values], "position int, value bigint"
    )
    actual = get_values_at_ranks(df, array(lit(1), lit(20), col("n_values"), lit(999)))
    assert actual == {0: {rank: sorted(values)[rank - 1] for rank in (1, 20, 53)}}


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(2)
    sizes = {"large": 3_000, "small": 5, "single": 1}
    counts = {
        group: [rng.randrange(4) for _ in range(size)] for group, size in sizes.items()
    }
    rows = [
        (group, index, n) for group in sizes for index, n in enumerate(counts[group])
    ]
    rng.shuffle(rows)
    partitioned_df = range_partition(
        create_small_dataframe(spark, rows, "name string, place int, n int"),
        ["name", "place"],
    )
    assert partitioned_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] == 16
    totals_df = with_running_totals(partitioned_df, ["name"], ["place"], ["n"]).select(
        "name", "place", "n_so_far", "n_total"
    )
    assert sorted(totals_df.collect()) == sorted(
        (group, index, total, sum(counts[group]))
        for group in sizes
        for index, total in enumerate(accumulate(counts[group]))
    )


def test_ranking_breaks_large_tie_by_next_sort_column(spark):
    df = spark.range(1_000).withColumn("score", (col("id") >= 990).cast("int"))
    ranked = with_rank(df, [desc("score"), "id"]).orderBy("rank").collect()
    assert [row.id for row in ranked] == [*range(990, 1_000), *range(990)]
    assert [(row.rank, row.n_rows) for row in ranked] == [
        (rank, 1_000) for rank in range(1, 1_001)
    ]
