"""Test generic operators against brute-force results on multi-partition data with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shopweave.operators.joins import (
    symmetrize_pairs,
    find_friends_within_groups,
    join_null_safe,
    skew_join,
)
from shopweave.operators.merged_lists import top_k_from_merged_lists
from shopweave.operators.ordered import (
    assign_keys_by_first_occurrence,
    add_row_numbers,
    add_row_numbers_per_key,
    running_max,
    running_sum,
)
from shopweave.operators.ranking import keep_first
from shopweave.operators.stacking import count_rows_per_frame
from shopweave.session import settings
from tests.support import create_df, sort_rows, get_physical_plan, rows


@pytest.fixture(scope="module")
def records():
    """Return (line_no, key, value) rows skewed to key 'hot', with sparse and negative line numbers."""
    rng = random.Random(1)
    line_numbers = {rng.randrange(-(2**62), 2**62) for _ in range(150)} | set(
        range(150)
    )
    keys = ["hot"] * 6 + [None, None, None, "", "a", "A"]
    return [
        (line_no, rng.choice(keys), rng.choice([None, *range(-20, 99)]))
        for line_no in line_numbers
    ]


@pytest.fixture
def table(spark, records, spread_out):
    return create_df(
        spark, "line_no bigint, key string, value bigint", records
    ).repartition(5)


def group_by_key(records):
    groups = defaultdict(list)
    for record in sorted(records):
        groups[record[1]].append(record)
    return groups.values()


def test_keep_first_returns_whole_rows_and_limits_before_shuffle(table, records):
    deduplicated_df = keep_first(table, ["key"])
    assert rows(deduplicated_df) == sort_rows(
        group[0] for group in group_by_key(records)
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_row_numbers_are_consecutive_across_partitions(table, records):
    numbered_df = add_row_numbers(table, ["line_no"], "n", start=0)
    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df) == [
        (n, *record) for n, record in enumerate(sorted(records))
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_add_row_numbers_handles_empty_input(table):
    assert rows(add_row_numbers(table.filter("value > 1000"), ["line_no"], "n")) == []


def test_assign_keys_by_first_occurrence_treats_null_as_a_value(table, records):
    keyed_df = assign_keys_by_first_occurrence(table, ["key"], "n")
    assert rows(keyed_df) == [
        (n, *group[0]) for n, group in enumerate(group_by_key(records), 1)
    ]


def test_row_numbers_per_key_continue_across_partitions(table, records):
    expected = [
        (*record, n)
        for group in group_by_key(records)
        for n, record in enumerate(group[::-1], 1)
    ]
    assert rows(
        add_row_numbers_per_key(table, ["key"], [F.desc("line_no")], "n")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("running", "combine"), [(running_sum, sum), (running_max, max)]
)
def test_running_aggregates_skip_nulls(table, records, running, combine):
    def combine_non_null(acc, value):
        non_null = [x for x in (acc, value) if x is not None]
        return combine(non_null) if non_null else None

    expected = [
        (*record, total)
        for group in group_by_key(records)
        for record, total in zip(
            group,
            accumulate((value for *_, value in group), combine_non_null),
            strict=True,
        )
    ]
    assert rows(
        running(table, ["key"], ["line_no"], F.col("value"), "total")
    ) == sort_rows(expected)


def test_running_sum_without_keys(table, records):
    totals_df = running_sum(table, [], ["line_no"], F.lit(2), "total")
    assert [total for *_, total in rows(totals_df)] == list(
        range(2, 2 * len(records) + 1, 2)
    )


def test_null_safe_join(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = create_df(spark, "key string, b int", [(None, 10), ("", 20)])
    assert rows(join_null_safe(left_df, right_df, ["key"], "left"), "a", "b") == [
        (1, 10),
        (2, 20),
        (3, None),
    ]


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id < 40000, 0, id) AS key", "id"
    )
    counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_conf):
        result_df = (
            skew_join(facts_df, counts_df, "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert min(result_df.collect()) == (0, 39_999, 40_000)
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_find_friends_within_groups(spark, spread_out):
    rng = random.Random(2)
    friends = {
        tuple(sorted((rng.choice([0, *range(20)]), rng.randrange(25))))
        for _ in range(90)
    } | {(0, 0)}
    members = {(rng.randrange(6), rng.randrange(20)) for _ in range(40)} | {
        (team, 0) for team in range(6)
    }
    pairs_df = find_friends_within_groups(
        create_df(spark, "friend1 bigint, friend2 bigint", list(friends)),
        create_df(spark, "team int, user_id bigint", list(members)),
        ["team"],
    )
    expected = [
        (team, user, other_user)
        for team, user in members
        for other_team, other_user in members
        if team == other_team
        and (min(user, other_user), max(user, other_user)) in friends
    ]
    assert rows(
        symmetrize_pairs(pairs_df), "team", "one.user_id", "other.user_id"
    ) == sorted(expected)


@pytest.mark.parametrize("long_list", [0, 4, 1000])
def test_top_k_from_merged_lists_is_independent_of_long_list_threshold(
    spark, long_list
):
    rng = random.Random(3)
    lengths = [120, 110, 100, *range(14, 0, -1), *[2] * 12]
    entries = [
        (list_id, item, rng.choice([1, 1, 1, 2, 5]))
        for list_id, length in enumerate(lengths)
        for item in rng.sample(range(130), length)
    ]
    subscriptions = [
        (owner, list_id)
        for owner in range(40)
        for list_id in rng.sample(range(31), owner // 2 + 1)
    ]
    subscriptions += [(99, list_id) for list_id in range(17, 29)]

    weights_by_owner = defaultdict(Counter)
    for owner, subscribed_list_id in subscriptions:
        weights_by_owner[owner].update(
            {
                item: weight
                for list_id, item, weight in entries
                if list_id == subscribed_list_id
            }
        )
    expected = [
        (owner, item, weight, rank)
        for owner, item_weights in weights_by_owner.items()
        for rank, (item, weight) in enumerate(
            sorted(item_weights.items(), key=lambda x: (-x[1], x[0]))[:3], 1
        )
    ]
    top_k_df = top_k_from_merged_lists(
        create_df(spark, "owner int, list int", subscriptions),
        create_df(spark, "list int, item int, weight int", entries),
        ["item"],
        [F.desc("weight"), "item"],
        k=3,
        long_list=long_list,
    )
    assert rows(top_k_df) == sorted(expected)


def test_row_counts_include_empty_dataframes(spark):
    assert rows(
        count_rows_per_frame({"none": spark.range(0), "some": spark.range(3)}, "name")
    ) == [
        ("none", 0),
        ("some", 3),
    ]


def test_skew_join_key_filter_is_pushed_down_to_both_scans(spark, tmp_path):
    for side in "ab":
        df = spark.range(9).selectExpr("id AS user_id", f"id AS {side}")
        df.write.parquet(f"{tmp_path}/{side}")
    joined_df = skew_join(
        *(spark.read.parquet(f"{tmp_path}/{side}") for side in "ab"), "user_id"
    )
    assert (
        get_physical_plan(joined_df.filter("user_id = 3")).count("EqualTo(user_id,3)")
        == 2
    )
