"""Tests for the generic operators against brute-force results on synthetic data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lessonlens.operators import running, sequences
from lessonlens.operators.components import connected_components
from lessonlens.operators.distribution import magnitude_bucket, medians
from lessonlens.operators.edit_distance import fuzzy_join
from lessonlens.operators.intervals import join_intervals
from lessonlens.operators.neighbours import find_nearest_sets, required_sample_size
from lessonlens.operators.skew import detect_skewed_keys, join_lookup
from tests.support import assert_same_rows, at, edit_distance, create_df, rows


def test_only_keys_above_threshold_are_skewed(spark, crowded):
    keys = create_df(spark, "key long", [(1,)] * 13 + [(2,)] * 12 + [(3,)] * 40)
    assert set(rows(keys.filter(detect_skewed_keys(keys, ["key"])))) == {(1,), (3,)}
    assert detect_skewed_keys(keys.filter("key = 2"), ["key"]) is None


def test_skew_detection_is_capped_at_two_largest_keys_per_task(spark, crowded):
    keys = create_df(
        spark, "key long", [(size,) for size in range(20, 60) for _ in range(size)]
    )
    skewed_keys = rows(keys.filter(detect_skewed_keys(keys, ["key"])).distinct())
    assert sorted(skewed_keys) == [(size,) for size in range(44, 60)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, crowded, no_broadcast, how):
    answers = create_df(
        spark, "key long", [(1,)] * 60 + [(2,)] * 30 + [(None,)] * 20 + [(3,), (4,)]
    )
    lookup = create_df(
        spark, "key long, value string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    salted_df = join_lookup(answers.repartition(11), lookup, ["key"], how)
    assert_same_rows(rows(salted_df), rows(answers.join(lookup, "key", how)))


def test_default_threshold_detects_key_with_one_third_of_large_log(spark):
    keys = spark.range(1_200_000).selectExpr("if(id < 400000, -1, id) AS key")
    assert rows(keys.filter(detect_skewed_keys(keys, ["key"])).distinct()) == [(-1,)]


@pytest.mark.parametrize(
    "cuts",
    [
        [],
        ["time div 7"],
        ["if(key = 0, time div 3, NULL)"],
        ["time div 10", "time % 10"],
    ],
)
def test_running_aggregates_are_independent_of_partitioning(spark, cuts):
    partition_columns = {
        f"part_{level}": F.expr(expr) for level, expr in enumerate(cuts)
    }
    rng = random.Random(3)
    values = [
        (n % 3, rng.randrange(40), rng.choice([None, -4, 1, n])) for n in range(150)
    ]
    events = create_df(spark, "key long, time long, value long", values)
    result_df = running.with_running_aggregates(
        events.withColumns(partition_columns),
        ["key"],
        ["time"],
        parts=list(partition_columns),
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
        skip_ties=True,
    )
    expected = []
    for key, time, value in values:
        preceding = [v for k, t, v in values if k == key and t < time and v is not None]
        expected.append(
            (key, time, value, sum(preceding), max(preceding, default=None))
        )
    assert_same_rows(rows(result_df.drop(*partition_columns)), expected)


def test_duplicate_answers_are_numbered_across_blocks(spark, crowded, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_LENGTH", 4)
    answers = [(1, at(0), True)] * 9 + [(1, at(5), False)] * 8 + [(1, at(9), False)]
    sequenced_df = sequences.with_sequence_history(
        create_df(spark, "key long, ts timestamp, is_correct boolean", answers), ["key"]
    )
    previous_times = [None, *(time for _, time, _ in answers)]
    assert rows(
        sequenced_df.orderBy("position"), "position", "streak", "previous_time"
    ) == list(zip(range(1, 19), [*range(1, 10)] * 2, previous_times))


def test_medians_are_exact_for_any_sign_and_magnitude(spark):
    rng = random.Random(5)
    pool = [-(2**63), -1000, -1, 0, 1, 999, 1000, 1001, 2**40, 2**63 - 1]
    groups = {key: rng.choices(pool, k=key) for key in range(1, 40)}
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    durations = create_df(spark, "key long, ms long", values)
    assert_same_rows(
        rows(medians(durations, ["key"], "ms", magnitude_bucket("ms"))),
        [
            (key, statistics.median(map(float, group)), statistics.median_low(group))
            for key, group in groups.items()
        ],
    )


def test_interval_join_matches_bounded_and_unbounded_intervals(spark):
    day = 1440
    intervals = [
        ("a", None, at(0), 1),
        ("a", at(0), at(3 * day), 2),
        ("a", at(4 * day), None, 3),
    ]
    interval_by_minute = {
        -99 * day: 1,
        0: 2,
        2 * day: 2,
        3 * day: None,
        4 * day: 3,
        99 * day: 3,
    }
    points = [("a", at(minute)) for minute in interval_by_minute] + [("b", at(0))]
    joined_df = join_intervals(
        create_df(spark, "key string, time timestamp", points),
        create_df(
            spark, "key string, start timestamp, end timestamp, number long", intervals
        ),
        *("key", F.col("time"), "start", "end", "left"),
    )
    expected = [
        (*point, number)
        for point, number in zip(points, [*interval_by_minute.values(), None])
    ]
    assert_same_rows(rows(joined_df, "key", "time", "number"), expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abя\N{SLIGHTLY SMILING FACE}"
    left, right = (
        {"".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(250)}
        for _ in range(2)
    )
    matches = fuzzy_join(
        create_df(spark, "text string", zip(left)),
        "text",
        create_df(spark, "other string", zip(right)),
        "other",
        max_edits,
    )
    pairs = ((a, b, edit_distance(a, b)) for a in left for b in right)
    assert_same_rows(rows(matches), [pair for pair in pairs if pair[2] <= max_edits])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = create_df(
        spark, "node long, other long", [*chain, *star, (-1, -2), (-2, -1), (-7, -7)]
    )
    members = defaultdict(set)
    for node, component in rows(connected_components(edges)):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        {*range(401)},
        {*range(1000, 1200)},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_nearest_sets_meet_quality_target_with_small_blocks_duplicates_and_oversized_sets(
    spark,
):
    rng = random.Random(11)
    sets = {n: set(rng.sample(range(150), rng.randrange(3, 14))) for n in range(300)}
    sets |= {n: {1, 2, 3, 4, 5} for n in range(300, 450)}
    sets |= {500: {*range(140), *range(200, 205)}, 501: set(range(10, 150))}
    sets |= {502: set(range(200, 205)), 503: set(range(900, 905))}
    members = create_df(
        spark, "id long, item long", [(n, item) for n in sets for item in sets[n]]
    )

    matches = rows(
        find_nearest_sets(members, k=5, min_size=5, block_size=16, largest_in_block=100)
    )

    similarity = defaultdict(dict)
    for a, b in combinations([n for n in sets if len(sets[n]) >= 5], 2):
        similarity[a][b] = similarity[b][a] = len(sets[a] & sets[b]) / len(
            sets[a] | sets[b]
        )
    assert all(0 < score == similarity[a][b] for a, b, score in matches)
    assert (
        len(set(matches)) == len(matches)
        and max(Counter(a for a, _, _ in matches).values()) == 5
    )
    assert [b for a, b, _ in matches if a in (502, 503)] == [500]
    optimal_total = sum(sum(sorted(row.values())[-5:]) for row in similarity.values())
    assert sum(score for _, _, score in matches) >= 0.93 * optimal_total


def test_nearest_sets_raise_when_quality_target_is_missed(spark):
    rng = random.Random(12)
    sets = [(n, item) for n in range(300) for item in rng.sample(range(150), 10)]
    with pytest.raises(RuntimeError, match="fall short of quality 0.9"):
        find_nearest_sets(
            create_df(spark, "id long, item long", sets),
            k=5,
            block_size=2,
            max_orderings=12,
        )


def test_lower_failure_probability_requires_larger_sample():
    assert [required_sample_size(0.9, 0.96, risk) for risk in (0.01, 0.0001)] == [
        182,
        364,
    ]
