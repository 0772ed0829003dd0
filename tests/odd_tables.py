"""Synthetic input tables with low-cardinality columns, so ties and duplicates are common.

The data includes nulls in every nullable column, a skewed learner with a third of the rows, and
timestamps on and around every time boundary used by a query.
"""

import random
from datetime import datetime, timedelta, timezone

from lessonlens.clocks import APRIL_1, APRIL_8, APRIL_15, MARCH_1, MAY_1

ONE_MICROSECOND = timedelta(microseconds=1)
PASTED_TEXT = "the quick brown fox " * 20

WORDS = [
    (1, "Happy"),
    (2, "big"),
    (3, "BIG"),
    (4, "calm"),
    (5, " calm"),
    (6, "caf\N{LATIN SMALL LETTER E WITH ACUTE}"),
    (7, "Слово"),
    (8, ""),
    (9, None),
    (10, "palm"),
    (11, "tall"),
    (12, "never asked"),
    (13, "Never Asked"),
    (100, PASTED_TEXT),
]
LOGGED_WORDS = [
    *(
        "happy",
        "HAPPY",
        "hapy",
        "ahppy",
        "big",
        "big",
        "big ",
        "bag",
        "calm",
        "balm",
        "palm",
    ),
    *(
        "tall",
        "\N{NO-BREAK SPACE}tall\n",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "СЛОВО",
        "слов",
    ),
    *(
        "\N{SLIGHTLY SMILING FACE}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
        "unheard of",
        "",
        None,
    ),
    *(PASTED_TEXT, PASTED_TEXT + "!", "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}"),
]
JOBS = [
    "synonym_ai_phase1",
    "spelling_ai_phase1",
    "math_ai_phase1",
    "retired_job",
    None,
]
REPLIES = [
    'Fine on "Big", “слово”, "tall" and "unheard."',
    " Padded.\n",
    "\N{IDEOGRAPHIC SPACE}Two\nlines.\N{NO-BREAK SPACE}",
    " \t",
    "",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    pick = rng.choice

    def random_ts():
        day = pick([MARCH_1, APRIL_1, APRIL_1, APRIL_8, APRIL_15, MAY_1])
        offset = timedelta(
            days=pick([-28, -7, -1, 0, 0, 0, 1]), minutes=pick([0, 0, 10, 30, 60])
        )
        return day + offset + pick([-1, 0, 0, 0, 1]) * ONE_MICROSECOND

    def random_event_ts():
        invalid_times = [
            None,
            None,
            datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
        ]
        return pick(invalid_times) if rng.random() < 0.08 else random_ts()

    def random_user():
        return pick([1, 1, 1, 1, 2, 3, 4, 5, 0, -6, 2**40, None])

    def random_lesson():
        return pick([10, 10, 10, 20, 20, 30, 0, None])

    def generate_log(size, make_key):
        answers = []
        for _ in range(size):
            is_correct = pick([True, True, True, True, False, False, False, None])
            response_ms = pick(
                [None, -5, 0, 199, 200, 1000, 1000, 1001, 1001, 2500, 2**33]
            )
            answer = (*make_key(), is_correct, response_ms, random_event_ts())
            arrival_ts = random_ts()
            copies = pick([1] * 30 + [2, 2, 3, 15])
            answers += [
                (*answer, pick([arrival_ts, arrival_ts, random_ts()]))
                for _ in range(copies)
            ]
        return answers

    def generate_run(run_id):
        started_at = random_ts()
        finished_at = pick(
            [None, started_at, started_at + timedelta(minutes=10), random_ts()]
        )
        status = pick(["SUCCESS", "SUCCESS", "FAILED", "STARTED"])
        run_info = (
            run_id,
            pick([None, f"run-{rng.randrange(20)}"]),
            pick(JOBS),
            status,
        )
        return (
            *run_info,
            started_at,
            finished_at,
            pick([None, "", "a\nb"]),
            0,
            0,
            pick([None, 5]),
            "v",
        )

    courses = [2, 2, 2, 2, 3, 3, 9, 1, 10, None]
    questions = [7, 7, 7, 9, 10, 11, 12, 100, -1, None]
    return {
        "attempts": generate_log(
            1500,
            lambda: (random_user(), pick(courses), random_lesson(), pick(LOGGED_WORDS)),
        ),
        "spelling_attempts": generate_log(
            600, lambda: (random_user(), random_lesson(), pick(LOGGED_WORDS))
        ),
        "math_attempts": generate_log(
            700, lambda: (random_user(), random_lesson(), pick(questions))
        ),
        "words": WORDS,
        "summary_replies": [
            (
                reply_id,
                random_user(),
                pick([random_lesson(), 99]),
                random_ts(),
                pick([*REPLIES, None]),
                None,
            )
            for reply_id in range(120)
        ],
        "job_checkpoints": [(JOBS[0], APRIL_1), (JOBS[1], None), (JOBS[3], MARCH_1)],
        "job_runs": [generate_run(run_id) for run_id in range(90)],
        "job_runs_legacy": [
            (1, JOBS[0], "FAILED", MARCH_1, ""),
            (500, JOBS[3], "STARTED", None, None),
        ],
    }
