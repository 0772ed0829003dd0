"""Sample synonym attempts, small enough to calculate expected results by hand."""

from tests.support import at

WORDS = [(1, "Happy"), (2, "big"), (3, "BIG"), (4, "calm")]

# Fields: learner ID, course ID, lesson ID, headword, outcome, response time, minute answered.
_ANSWERS = [
    (1, 2, 10, "happy", True, 1000, 1),
    (1, 2, 10, "HAPPY", False, 2001, 2),
    (1, 2, 10, "Happy", None, None, 3),
    (1, 2, 10, "big", False, 500, 4),
    (1, 2, 10, "ghost", False, 700, 5),
    (1, 2, 10, None, False, 900, 6),
    (1, 2, 10, " big", False, 1100, 7),
    (1, 2, 10, "calm", False, 1301, 8),
    (1, 1, 10, "happy", True, 100, 9),
    (2, 2, None, "calm", True, 400, 10),
    (3, 2, 20, "calm", False, 600, 11),
    (3, 3, 20, "calm", True, 800, 12),
    (4, 9, 30, "happy", True, None, None),
]
ATTEMPTS = [(*answer, minute and at(minute), at(20)) for *answer, minute in _ANSWERS]

TABLES = {
    "words": WORDS,
    "attempts": ATTEMPTS,
    "spelling_attempts": [(learner_id, *rest) for learner_id, _, *rest in ATTEMPTS],
    "math_attempts": [(1, 10, 7, True, 300, at(1), at(20))],
}
