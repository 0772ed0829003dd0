"""The three practice types (lanes), each with its own answer log and scheduled job."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lane:
    """Configuration for a lane: its answer log table and the column that identifies an item.

    ``courses`` filters the log when it is shared with other products.
    """

    name: str
    log: str
    item: str
    courses: tuple[int, ...] = ()
    ignores_case: bool = False

    @property
    def job_name(self) -> str:
        """The job name used to store the lane's watermark and run records."""
        return f"{self.name}_ai_phase1"

    @property
    def lesson_keys(self) -> list[str]:
        """The key columns that identify a learner and lesson in the log."""
        return (
            ["user_id", "course_id", "lesson_id"]
            if self.courses
            else ["user_id", "lesson_id"]
        )

    def item_key(self) -> Column:
        """Return the item grouping key, lowercased if the lane is case-insensitive."""
        return F.lower(self.item) if self.ignores_case else F.col(self.item)


# Courses 2 to 9 are the synonym courses.
SYNONYM = Lane(
    "synonym", "attempts", "headword", (2, 3, 4, 5, 6, 7, 8, 9), ignores_case=True
)
SPELLING = Lane("spelling", "spelling_attempts", "word")
MATH = Lane("math", "math_attempts", "question_id")

LANES = (SYNONYM, SPELLING, MATH)
