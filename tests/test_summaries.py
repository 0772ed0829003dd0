"""Tests for prompts, model calls, stored summaries and rule checks. Replies and API keys are fake."""

import json
import subprocess
import sys
from urllib.error import HTTPError

import pytest

from lessonlens.lanes import SYNONYM
from lessonlens.sources.schemas import INPUT_SCHEMAS, SYNONYM_LESSON_INSIGHTS
from lessonlens.summaries import hosted
from lessonlens.summaries.grounding import find_ungrounded_words
from lessonlens.summaries.rules import check_replies
from tests.support import assert_same_rows, at, create_df, rows

URL = "https://model.invalid/chat"
REPLY = json.dumps({"choices": [{"message": {"content": "Fine."}}]}).encode()


def http_error(status_code):
    return HTTPError(URL, status_code, "made up", {}, None)


def model_with_responses(*responses):
    """Return a hosted model stubbed to replay ``responses`` in order, and its request log."""
    sent_requests = []

    def fake_send(request):
        sent_requests.append(request)
        response = responses[len(sent_requests) - 1]
        if isinstance(response, Exception):
            raise response
        return response

    return (
        hosted.HostedModel(URL, "small", "made-up-key", pauses=(0, 0), send=fake_send),
        sent_requests,
    )


def test_model_from_environment_returns_none_without_api_key():
    env = {hosted.URL_ENV_VAR: URL, hosted.MODEL_NAME_ENV_VAR: "small"}
    assert hosted.model_from_environment(env) is None
    assert (
        hosted.model_from_environment(
            {**env, hosted.API_KEY_ENV_VAR: "made-up-key"}
        ).url
        == URL
    )


def test_replies_with_rule_violations_are_withheld(spark):
    expected = {
        "The learner answered steadily.": (None, None, None, 1),
        "Accuracy was 62.5%.\nThe last try at mustard and willow went well.": (
            None,
            None,
            None,
            2,
        ),
        'The words were "urgent", “should” and "will."': (None, None, None, 1),
        "They SHOULD go over it.": ("SHOULD", None, None, 1),
        "It went well.\n  Try  harder words.": ("Try", None, None, 2),
        "They’ll master it.": (None, "They’ll", None, 1),
        "This is alarming! Act now!": ("Act", None, "alarming", 2),
        "It was fine. " * 2000
        + "More is likely\nto come.": (None, "likely to", None, 2001),
    }
    texts = [*expected, " ", None]
    replies = [
        (reply_id, 1, 10, at(0), text, None) for reply_id, text in enumerate(texts)
    ]
    checked_df = check_replies(
        create_df(spark, INPUT_SCHEMAS["summary_replies"], replies)
    )
    assert [row[3:] for row in rows(checked_df.orderBy("reply_id"))] == [
        (any(violations), *violations, sentences, sentences > 2)
        for *violations, sentences in expected.values()
    ]


def test_rules_use_mood_tense_and_negation_rather_than_keywords_alone(spark):
    expected = {
        "Practise these words daily.": True,
        "- Underline the hard words.": True,
        "Expect higher scores by June.": True,
        "Accuracy should improve.": True,
        "This is a serious problem!": True,
        "It is not a slip but a crisis.": True,
        "Work on this lesson was steady.": False,
        "There is no cause for concern, and no need to rush.": False,
        "They made a serious effort and showed a will to finish.": False,
        "As expected, the next lesson was opened soon after.": False,
    }
    replies = [
        (reply_id, 1, 10, at(0), text, None) for reply_id, text in enumerate(expected)
    ]
    checked_df = check_replies(
        create_df(spark, INPUT_SCHEMAS["summary_replies"], replies)
    )
    assert rows(checked_df.orderBy("reply_id"), "hold_back") == list(
        zip(expected.values())
    )


def test_rules_meet_precision_and_recall_targets_on_holdout_set(spark, small_dir):
    # The rules were developed on the other 75% of the labelled replies.
    holdout_df = spark.read.parquet(f"{small_dir}/reviewed_replies.parquet").filter(
        "review_id % 4 = 0"
    )
    replies = holdout_df.withColumnRenamed("review_id", "reply_id")
    checked_df = check_replies(replies).join(replies, "reply_id")
    label_columns = {
        "advice": "gives_advice",
        "forecast": "forecasts",
        "alarm": "alarms",
    }
    for rule, label_column in label_columns.items():
        outcomes = rows(
            checked_df.selectExpr(f"{rule}_wording IS NOT NULL", label_column)
        )
        true_positives = outcomes.count((True, True))
        assert (
            true_positives >= 0.9 * (true_positives + outcomes.count((False, True))) > 0
        )
        assert true_positives >= 0.9 * (true_positives + outcomes.count((True, False)))


def test_quoted_words_without_prior_attempt_in_lesson_are_ungrounded(spark):
    attempts = [(10, " Big", at(5)), (10, "calm", at(6)), (20, "tall", at(0))]
    log = [
        (1, 2, lesson_id, word, True, 1, None, time)
        for lesson_id, word, time in attempts
    ]
    text = 'They saw "BIG", “calm”, "tall" and "tall," in "a long phrase".'
    ungrounded_df = find_ungrounded_words(
        create_df(
            spark, INPUT_SCHEMAS["summary_replies"], [(1, 1, 10, at(5), text, None)]
        ),
        create_df(spark, INPUT_SCHEMAS[SYNONYM.log], log),
    )
    assert_same_rows(
        rows(ungrounded_df, "word", "first_received_at"),
        [("calm", at(6)), ("tall", None)],
    )
