"""Tests that validate the models against exact solutions, ground truth and held-out answers."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlens.clocks import APRIL_1, APRIL_8, APRIL_15
from lessonlens.lanes import MATH, SYNONYM
from lessonlens.models import next_answer
from lessonlens.models.calibration import calibrate
from lessonlens.models.dropout import dropout_risk_model, predict_dropout_risk
from lessonlens.models.recommendations import weak_word_recommendations
from lessonlens.models.segments import learner_segments, segment_learners
from lessonlens.models.similar_learners import approx_similar_learners
from lessonlens.models.tracing import Rates, trace_knowledge
from lessonlens.models.tracing_fit import fit_rates
from lessonlens.operators import sequences
from lessonlens.operators.frames import filter_not_null
from lessonlens.operators.skew import SKEW_THRESHOLD_SETTING
from lessonlens.sources.inputs import read_inputs
from lessonlens.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, at, connect_duckdb, create_df, rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def create_math_log(spark, answers):
    """Build a math log from (learner, lesson, question, outcome) tuples, one minute apart."""
    records = [
        (*answer, 1, at(minute), at(minute)) for minute, answer in enumerate(answers)
    ]
    return create_df(spark, INPUT_SCHEMAS[MATH.log], records)


def trace_knowledge_reference(outcomes, rates):
    """Return the final mastery probability and the log-likelihood of a sequence of outcomes."""
    p_known, log_likelihood = rates.prior, 0.0
    for correct in outcomes:
        p_joint = p_known * (1 - rates.slip if correct else rates.slip)
        p_outcome = p_joint + (1 - p_known) * (
            rates.guess if correct else 1 - rates.guess
        )
        log_likelihood += np.log(p_outcome)
        p_known = (
            p_joint / p_outcome * (1 - rates.forget)
            + (1 - p_joint / p_outcome) * rates.learn
        )
    return p_known, log_likelihood


def exact_calibration(answers):
    """Jointly estimate all learner abilities and question difficulties with Newton's method."""
    attempts = Counter(
        e for u, q, _ in answers for e in (("learner", u), ("question", q))
    )
    index = {entity: n for n, entity in enumerate(attempts)}
    counts = Counter(answers)
    design = np.zeros((len(counts), len(index)))
    for row, (user_id, question_id, _) in zip(design, counts):
        row[index["learner", user_id]], row[index["question", question_id]] = 1, -1
    weight = np.array([*counts.values()])
    correct = np.array([answer[2] for answer in counts])
    params = np.zeros(len(index))
    for _ in range(30):
        p_correct = 1 / (1 + np.exp(-design @ params))
        hessian = design.T * (weight * p_correct * (1 - p_correct)) @ design + np.eye(
            len(index)
        )
        params += np.linalg.solve(
            hessian, design.T @ (weight * (correct - p_correct)) - params
        )
    return {entity: (attempts[entity], params[n]) for entity, n in index.items()}


def test_calibration_matches_exact_solution(spark, odd_dir, small_dir):
    all_correct = [(70, 1, 700, True)] * 3000
    all_incorrect = [(71, 1, 701, False)] * 50
    isolated_learner_answers = [(72, 1, 702 + n % 2, n % 7 > 0) for n in range(6000)]
    log_df = (
        create_math_log(spark, all_correct + all_incorrect + isolated_learner_answers)
        .union(read_inputs(spark, odd_dir).log(MATH))
        .union(read_inputs(spark, small_dir).log(MATH))
    )
    columns = ("user_id", "question_id", "is_correct")
    expected = exact_calibration(rows(filter_not_null(log_df, *columns), *columns))

    result = rows(calibrate(log_df))

    assert len(result) == len(expected)
    for entity_type, entity_id, attempts, estimate in result:
        assert (attempts, estimate) == pytest.approx(
            expected[entity_type, entity_id], abs=0.015
        )


def test_blockwise_tracing_matches_sequential_reference(spark, crowded, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_LENGTH", 16)
    rates = Rates(prior=0.5, learn=0.001, forget=0.0, guess=0.45, slip=0.45)
    outcomes = random.Random(4).choices([True, False], [45, 55], k=3000)
    traced_df = trace_knowledge(
        create_math_log(spark, [(1, 10, 7, correct) for correct in outcomes]), rates
    )
    assert_same_rows(
        rows(traced_df), [(1, 10, 3000, trace_knowledge_reference(outcomes, rates)[0])]
    )


@pytest.mark.parametrize("shard_size", [500_000, 15_000])
def test_fit_recovers_true_rates_from_simulated_answers(spark, shard_size):
    rates_by_lesson = {
        1: Rates(0.2, 0.25, 0.03, 0.15, 0.08),
        2: Rates(0.6, 0.08, 0.1, 0.3, 0.05),
    }
    rng, answers = random.Random(6), []
    for lesson_id, true_rates in rates_by_lesson.items():
        for user_id in range(4000):
            mastered = rng.random() < true_rates.prior
            for _ in range(5000 if user_id == 0 else rng.randrange(1, 25)):
                correct = rng.random() < (
                    1 - true_rates.slip if mastered else true_rates.guess
                )
                answers.append((user_id, lesson_id, 7, correct))
                mastered = rng.random() < (
                    1 - true_rates.forget if mastered else true_rates.learn
                )

    fitted = rows(fit_rates(create_math_log(spark, answers), shard_size))

    assert sum(row[7] for row in fitted) == len(answers)
    for (
        lesson_id,
        *rates,
        learners,
        _,
        fitted_loglik,
        default_loglik,
        converged,
    ) in fitted:
        assert rates == pytest.approx(list(rates_by_lesson[lesson_id]), abs=0.03)
        assert learners == 4000 and fitted_loglik > default_loglik and converged


def test_fit_reports_exact_log_likelihood_and_handles_small_lessons(spark):
    lessons = {1: [True], 2: [False] * 62, 3: [True, False, False, True, True]}
    lessons |= {
        n: random.Random(n).choices([True, False], [2, 1], k=n) for n in (63, 500, 5000)
    }
    answers = [
        (1, lesson_id, None, correct)
        for lesson_id in lessons
        for correct in lessons[lesson_id]
    ]
    invalid_answers = [(None, 1, 7, True), (1, None, 7, True), (1, 4, 7, None)]

    fitted = rows(fit_rates(create_math_log(spark, answers + invalid_answers)))

    assert len(fitted) == len(lessons)
    for lesson_id, *rates, _, _, fitted_loglik, default_loglik, _ in fitted:
        assert all(0 < rate < 1 for rate in rates)
        assert fitted_loglik == pytest.approx(
            trace_knowledge_reference(lessons[lesson_id], Rates(*rates))[1]
        )
        assert default_loglik == pytest.approx(
            trace_knowledge_reference(lessons[lesson_id], Rates())[1]
        )


def test_fit_is_independent_of_chunk_length_and_shard_size(spark):
    rng = random.Random(7)
    lengths = {(1, 1): 700, (2, 1): 63, (3, 1): 1, (1, 2): 40, (1, 3): 150}
    answers = [
        (*key, 7, rng.random() < (0.9 if n % 30 > 9 else 0.2))
        for key, length in lengths.items()
        for n in range(length)
    ]
    log_df = create_math_log(spark, answers)
    baseline = sorted(rows(fit_rates(log_df)))
    chunked = sorted(rows(fit_rates(log_df, shard_size=100, piece_length=12)))
    assert np.array(chunked) == pytest.approx(np.array(baseline), abs=1e-6)
    assert [row[-1] for row in baseline] == [True] * 3
    assert set(rows(fit_rates(log_df, max_cycles=1), "converged")) == {(False,)}


def test_next_answer_model_outperforms_past_accuracy_baseline(spark, medium_dir):
    log_df = filter_not_null(
        read_inputs(spark, medium_dir).log(MATH), "user_id", "question_id", "is_correct"
    )
    past_accuracy = np.mean(
        rows(log_df.filter(F.col("ts") < F.lit(APRIL_1)), "is_correct")
    )
    predicted_df = next_answer.next_answer_model(spark, medium_dir)
    attempts, correct, p_correct = np.array(
        rows(predicted_df, "attempts", "correct", "p_correct")
    ).T

    def log_loss(p):
        return -np.sum(correct * np.log(p) + (attempts - correct) * np.log(1 - p))

    assert attempts.sum() == log_df.filter(F.col("ts") >= F.lit(APRIL_1)).count()
    assert log_loss(p_correct) <= 0.94 * log_loss(past_accuracy)


def test_predictions_do_not_leak_current_or_future_outcomes(spark, odd_dir):
    log_df = read_inputs(spark, odd_dir).log(MATH)
    flipped_label = F.col("is_correct") != (F.col("ts") >= F.lit(APRIL_8))
    baseline, perturbed = (
        rows(
            next_answer.predict_answers(answers_df, APRIL_1).filter(
                F.col("ts") <= F.lit(APRIL_8)
            ),
            *("user_id", "question_id", "ts", F.round("p_correct", 6)),
        )
        for answers_df in (log_df, log_df.withColumn("is_correct", flipped_label))
    )
    assert any(row[2] == APRIL_8 for row in baseline)
    assert_same_rows(perturbed, baseline)


def test_splitting_skewed_learners_preserves_features(spark, odd_dir, crowded):
    log_df = read_inputs(spark, odd_dir).log(MATH)
    split_features = rows(next_answer.build_answer_features(log_df))
    spark.conf.unset(SKEW_THRESHOLD_SETTING)
    assert_same_rows(split_features, rows(next_answer.build_answer_features(log_df)))


def test_dropout_risk_ranks_churned_learners_above_retained(spark, medium_dir):
    answers = rows(
        filter_not_null(read_inputs(spark, medium_dir).answers(), "ts"), "user_id", "ts"
    )
    retained = {
        user_id for user_id, ts in answers if APRIL_15 <= ts < APRIL_15 + timedelta(14)
    }
    risks = rows(dropout_risk_model(spark, medium_dir), "user_id", "risk")
    churned_risks = np.array(
        [risk for user_id, risk in risks if user_id not in retained]
    )
    retained_risks = np.array([risk for user_id, risk in risks if user_id in retained])
    assert np.mean(churned_risks[:, None] > retained_risks) >= 0.75


def test_dropout_risk_covers_recent_learners_and_ignores_future_data(spark, odd_dir):
    answers_df = read_inputs(spark, odd_dir).answers()
    recent_activity = defaultdict(list)
    for user_id, ts in rows(
        filter_not_null(answers_df, "user_id", "ts"), "user_id", "ts"
    ):
        if APRIL_15 - timedelta(28) <= ts < APRIL_15:
            recent_activity[user_id].append(ts)

    risks = rows(predict_dropout_risk(answers_df, APRIL_15))

    expected = [
        (user_id, len(times), max(times)) for user_id, times in recent_activity.items()
    ]
    assert_same_rows([row[:3] for row in risks], expected)
    assert all(0 < row[3] < 1 for row in risks)
    history_df = answers_df.filter(F.col("ts") < F.lit(APRIL_15))
    assert_same_rows(rows(predict_dropout_risk(history_df, APRIL_15)), risks)


def test_segments_form_compact_converged_clusters(spark, folder):
    result = np.array(rows(learner_segments(spark, folder)))
    features = result[:, 1:4]
    labels = result[:, 4].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.5 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_each_learner_gets_own_segment_when_fewer_learners_than_segments(
    spark, example_dir
):
    segments_df = learner_segments(spark, example_dir).orderBy("accuracy_rate")
    assert rows(segments_df, "user_id", "segment") == [(1, 0), (3, 1), (2, 2)]
    assert_same_rows(
        rows(segments_df.filter("user_id = 2")), [(2, 1.0, np.log(2), np.log(400), 2)]
    )


def test_segmentation_warns_when_clusters_are_not_compact(spark, small_dir):
    with pytest.warns(UserWarning, match="All 6 starts"):
        segment_learners(read_inputs(spark, small_dir).answers(), segments=2)


def test_recommendations_are_complete_and_outperform_popularity_baseline(spark, folder):
    history = connect_duckdb(folder).sql(
        """SELECT user_id, word_id, ts, is_correct FROM attempts
           JOIN (SELECT lower(headword) AS entry, min(word_id) AS word_id FROM words GROUP BY 1)
               ON lower(headword) = entry
           WHERE course_id BETWEEN 2 AND 9 AND user_id IS NOT NULL AND ts IS NOT NULL"""
    )
    attempted = set()
    train_misses = set()
    holdout_misses = set()
    for user_id, word_id, ts, correct in history.fetchall():
        if ts < APRIL_1:
            attempted.add((user_id, word_id))
        if correct is False:
            (train_misses if ts < APRIL_1 else holdout_misses).add((user_id, word_id))
    miss_counts = Counter(word_id for _, word_id in train_misses)
    most_missed = sorted(
        miss_counts, key=lambda word_id: (-miss_counts[word_id], word_id)
    )
    learners = {user_id for user_id, _ in train_misses}

    recs_by_user = defaultdict(list)
    for user_id, *rec in sorted(rows(weak_word_recommendations(spark, folder))):
        recs_by_user[user_id].append(rec)

    assert set(recs_by_user) <= learners
    hits = baseline_hits = 0
    for user_id in learners:
        candidates = [
            word_id for word_id in most_missed if (user_id, word_id) not in attempted
        ]
        positions, words, scores = (
            [rec[n] for rec in recs_by_user[user_id]] for n in range(3)
        )
        assert positions == [1, 2, 3, 4, 5][: len(candidates)]
        assert len(set(words) & set(candidates)) == len(words)
        assert scores == sorted(scores, reverse=True)
        hits += sum((user_id, word_id) in holdout_misses for word_id in words)
        baseline_hits += sum(
            (user_id, word_id) in holdout_misses for word_id in candidates[:5]
        )
    assert len(learners) < 150 or hits > 2 * baseline_hits


def test_approx_similar_learners_score_close_to_exact_top_k(spark, folder):
    log_df = filter_not_null(
        read_inputs(spark, folder).log(SYNONYM), "user_id", "headword"
    )
    missed = defaultdict(set)
    for user_id, headword in rows(
        log_df.filter("NOT is_correct"), "user_id", "headword"
    ):
        missed[user_id].add(headword.lower())
    jaccard = defaultdict(dict)
    for a, b in permutations(
        [user_id for user_id in missed if len(missed[user_id]) >= 5], 2
    ):
        jaccard[a][b] = len(missed[a] & missed[b]) / len(missed[a] | missed[b])

    result = rows(approx_similar_learners(spark, folder))

    assert all(0 < score == jaccard[a][b] for a, b, score in result)
    optimal_total = sum(sum(sorted(row.values())[-5:]) for row in jaccard.values())
    assert (
        0.95 * optimal_total
        <= sum(score for _, _, score in result)
        <= optimal_total + 1e-9
    )
