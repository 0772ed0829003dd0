"""Property-based tests for invariants that hold for any answers and any write order."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lessonlens.functions.measures import (
    MEASURES,
    roll_up_totals,
    aggregate_answers,
    with_measures,
)
from lessonlens.sources.schemas import LONG, TableSpec, schema
from lessonlens.sources.store import create_scratch_store
from tests.support import assert_same_rows, at, create_df, rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def nullable(strategy):
    return st.none() | strategy


KEYS = nullable(st.integers(0, 2))
NUMBERS = nullable(st.integers(-(2**40), 2**40))
ANSWERS = st.tuples(
    KEYS, nullable(st.booleans()), NUMBERS, nullable(st.integers(0, 9).map(at)), KEYS
)
WRITES = st.tuples(st.booleans(), st.dictionaries(KEYS, st.tuples(NUMBERS, NUMBERS)))


def compute_expected_measures(answers):
    _, outcomes, durations, times, _ = zip(*answers)
    non_null_durations = [duration for duration in durations if duration is not None]
    incorrect_times = [
        time for outcome, time in zip(outcomes, times) if outcome is False
    ]
    accuracy = outcomes.count(True) / len(answers)
    return (
        len(answers),
        outcomes.count(False),
        accuracy,
        (
            sum(non_null_durations) / len(non_null_durations)
            if non_null_durations
            else None
        ),
        max(filter(None, times), default=None),
        max(filter(None, incorrect_times), default=None),
        0.3 + 0.4 * accuracy,
    )


@HYPOTHESIS_SETTINGS
@given(answers=st.lists(ANSWERS, min_size=5, max_size=40))
def test_measures_are_independent_of_batch_boundaries(spark, answers):
    columns = "key long, is_correct boolean, response_ms long, ts timestamp, batch long"
    totals = roll_up_totals(
        aggregate_answers(create_df(spark, columns, answers), ["key", "batch"]), ["key"]
    )
    expected = [
        (
            key,
            *compute_expected_measures(
                [answer for answer in answers if answer[0] == key]
            ),
        )
        for key in {answer[0] for answer in answers}
    ]
    assert_same_rows(rows(with_measures(totals), "key", *MEASURES), expected)


@HYPOTHESIS_SETTINGS
@given(writes=st.lists(WRITES, min_size=3, max_size=5), whole=st.booleans())
def test_updates_and_upserts_match_dict_reference_model(spark, writes, whole):
    columns = schema(key=LONG, first=LONG, latest=LONG)
    spec = TableSpec(
        "values", columns, ("key",), insert_only=("first",), upserted_whole=whole
    )
    table, expected = create_scratch_store(spark, "laws").table(spec), {}
    for is_update, changes in writes:
        changes_df = create_df(
            spark, columns, [(key, *values) for key, values in changes.items()]
        )
        if is_update:
            table.update(changes_df)
            expected |= {
                key: changes[key] for key in (changes.keys() & expected.keys()) - {None}
            }
        else:
            table.upsert(changes_df)
            expected |= {
                key: (expected.get(key, new)[0], new[1]) for key, new in changes.items()
            }
    assert_same_rows(
        rows(table.read()), [(key, *values) for key, values in expected.items()]
    )
