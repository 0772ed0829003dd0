"""Validation of replies against the prompt's rules before parents see them.

The checks are heuristics for English text: they flag imperatives, advice, predictions and
alarming words that are not negated. A human reviewer makes the final decision.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.frames import ensure_min_partitions
from lessonlens.sources.inputs import read_inputs
from lessonlens.summaries.replies import usable_replies

MAX_SENTENCES = 2


def _build_alternation(words: str) -> str:
    """Build a regex alternation from whitespace-separated words. Underscores become spaces."""
    return f"(?:{'|'.join(words.split()).replace('_', ' ')})"


# English word classes used to detect a sentence's grammatical mood and tense.
_DETERMINER = _build_alternation(
    "a an the this these those each every some any your his her their them him more"
)
_CLAUSE_OPENER = _build_alternation(
    "that which what who where when how if until as they he she it you and"
)
_PAST_OR_PRESENT = _build_alternation(
    "was were is are has had went took came fell rose held grew became varied stayed remained "
    "seemed improved dropped slowed continued lasted showed helped focused began ended"
)
_NOT_A_VERB = _build_alternation(
    r"\w+(?:ly|ing|ed|[^s]s) about above across after against all along also although among and "
    "around at before behind below beside between beyond both but by even for from given half here "
    "how however if in into later like maybe meanwhile near neither never next no nor not now of "
    "often on once only or other over overall since so still such than that then there though "
    "through throughout to today twice under unlike until were are had did what when where whether "
    "which while why with within without yesterday yet just almost quite first again because took "
    "made got found gave met saw"
)
_IMPERATIVE_VERB = _build_alternation(
    "act add aim allow arrange ask avoid be begin book break build call carry check choose "
    "complete concentrate consider consult contact continue cut discuss do drill encourage ensure "
    "explain find finish focus follow get give go have help hire increase keep learn let limit "
    "listen look make memori[sz]e offer pay pick plan play practi[cs]e praise push put quiz read "
    "redo reduce rehearse remember remind repeat reread retake retry return review revise revisit "
    "reward say schedule seek set sit slow speak spell spend start stay step stick stop study "
    "support take talk teach test try use watch work write"
)
_MEASURE = _build_alternation(
    "accuracy speed pace scores? marks? results? performance recall answers things"
)
_CHANGE_VERB = _build_alternation(
    "improve rise climb drop fall recover stay level get_(?:better|worse) pick_up slip"
)
_PROBLEM_NOUN = _build_alternation(
    "problems? issues? trouble gaps? decline drop setbacks? difficult(?:y|ies) matter"
)
_FUTURE_TIME_PHRASE = _build_alternation(
    r"before_long shortly(?!_after|_before) soon(?!_after|_as) in_(?:the_)?future tomorrow "
    r"(?<!the_)next_(?:time|week|month|term|year) in_the_(?:coming|next_few) within_(?:days|weeks)"
)

_SENTENCE_START = r"(?<=^|[.!?:;]\s|[.!?][\"”]\s|\b(?:just|now|then|also|always|so),? )"
_CLAUSE = r"[^.!?;]{0,120}?"

# "Work on this lesson" is an imperative unless a later finite verb makes "work" the subject.
_FOLLOWING_FINITE_VERB = (
    rf"(?: (?!{_CLAUSE_OPENER}\b)[^\s.!?]+){{0,6}}? {_PAST_OR_PRESENT}\b"
)

# Distinguishes a forecast ("speed should improve") from advice ("they should practise").
_PREDICTED_CHANGE = rf" (?:\w+ly |soon )?(?:{_CHANGE_VERB}(?! {_DETERMINER}\b(?! same))|be able|catch up)\b"

# Alarming words are allowed after a negation, as in "this is no cause for concern".
_NOT_NEGATED = (
    r"(?<!(?:\b(?:not|no|never|nothing|none|neither|nor|without|hardly|far from)|n['’]t)"
    r"(?! (?:short|only|doubt|less|but))\b[^,.!?:;]{0,40})"
)
_AFTER_BUT = r"(?<=\bbut (?:an? )?(?:real |very )?)"

# Regexes that detect violations of each rule, matched case-insensitively on word boundaries.
RULE_PATTERNS = {
    "advice": (
        rf"{_SENTENCE_START}{_IMPERATIVE_VERB}\b(?![-:]| not worry|{_FOLLOWING_FINITE_VERB})",
        rf"(?<=^|[.!?]\s)(?!{_NOT_A_VERB}\b|expect)\p{{L}}+(?= {_DETERMINER}\b)(?!{_FOLLOWING_FINITE_VERB})",
        rf"{_SENTENCE_START}(?:don['’]t(?! worry)|never(?= \w+)|(?:how|what) about|why not)",
        rf"(?<!{_MEASURE} )should(?:n['’]t)?(?!{_PREDICTED_CHANGE}| have\b)|must(?! have\b)|ought to",
        rf"had better|(?=need){_NOT_NEGATED}needs? (?:to|more|extra)|ha(?:s|ve) to|please",
        r"recommend(?:s|ed)?|advis(?:e|ed|able)|(?:i|we)(?:['’]d| would)? (?:suggest|urge)",
        r"(?:would|could|might|may) (?:help|benefit|want to|wish to|try|do well|be \w+ful)",
        r"good idea|(?:is|be|s) (?:wise|best|time|important|worth\w*|essential) (?:to|\w+ing)",
        r"(?:make|be) sure|you (?:could|can|might|may)|(?:best|good|sensible) next step",
    ),
    "forecast": (
        rf"(?<!\b(?:{_DETERMINER}|good|free|strong) )will|(?<=this |these )will|shall|won['’]t",
        r"\w+['’]ll|(?<!was |were )(?:going|likely|unlikely|expected|bound|set|poised|on track) to",
        r"(?:is|are) (?:about|certain|sure) to|on course (?:to|for)|heading (?:for|towards?)",
        r"expects?|predict(?:s|ion)?|forecasts?|foresees?|anticipates?",
        r"chances are|matter of time|at this rate|lies? ahead|on the way|around the corner",
        rf"(?<={_MEASURE} )should|(?:should|could|might|may)(?={_PREDICTED_CHANGE})",
        rf"(?<!you )(?:could|might|may)(?! have| help| benefit| try)(?= {_CLAUSE}\b{_FUTURE_TIME_PHRASE}\b)",
    ),
    "alarm": tuple(
        rf"(?={pattern})(?:{_NOT_NEGATED}|{_AFTER_BUT})(?:{pattern})"
        for pattern in (
            r"alarm\w*|worr(?:y|ied|ying|yingly|isome)|concern(?:ed|ing|s)?|frighten\w*|disturbing",
            r"urgent(?:ly)?|emergency|crisis|panic|warning|red (?:flag|alert)|immediate attention",
            r"terribl[ey]|awful|dreadful\w*|shocking\w*|appalling\w*|horri\w+|abysmal|dismal|dire",
            r"disast\w+|catastroph\w+|hopeless\w*|unacceptabl[ey]|danger\w*|devastating|troubling",
            rf"(?:serious|critical)(?= {_PROBLEM_NOUN}|[.!,]|$)|(?:big|huge|major|real) {_PROBLEM_NOUN}",
            r"failing|failure|(?:falling|far|badly|seriously) behind|in (?:\w+ )?trouble|at risk",
            r"collapsed?|crashed|plummet\w*|plunged|nosedived|rock bottom|severe\w*|grave(?:ly)?",
        )
    ),
}

_BULLET = r"(?mU)^[\s&&[^\n]]*+[-*•]\s"

# A single quoted word, such as "urgent", is lesson vocabulary and is exempt from the rules.
_QUOTED_WORD_PATTERN = r"(?U)[\"“][\w'’-]+([.,]?)[\"”]"
_SENTENCE_BREAK = r"[.!?][\"”')]? (?!\p{Ll})"


def check_replies(
    replies_df: DataFrame, rule_patterns: Mapping[str, Sequence[str]] = RULE_PATTERNS
) -> DataFrame:
    """Return the first phrase that violates each rule per usable reply, or null if none does.

    ``hold_back`` is true if any rule is violated. Exceeding the sentence limit only sets ``too_long``.
    """
    normalized_text = F.regexp_replace(
        F.regexp_replace("summary_text", _BULLET, ""), r"(?U)\s+", " "
    )
    cleaned_df = usable_replies(ensure_min_partitions(replies_df)).withColumn(
        "prose", F.regexp_replace(normalized_text, _QUOTED_WORD_PATTERN, "X$1")
    )
    violation_cols = {
        f"{rule}_wording": F.regexp_substr(
            "prose", F.lit(rf"(?iU)\b(?:{'|'.join(patterns)})\b")
        )
        for rule, patterns in rule_patterns.items()
    }
    sentence_count = F.regexp_count("prose", F.lit(_SENTENCE_BREAK)) + 1
    return cleaned_df.withColumns(
        {**violation_cols, "sentences": sentence_count}
    ).select(
        *(
            name
            for name in ("reply_id", "user_id", "lesson_id")
            if name in replies_df.columns
        ),
        F.coalesce(*violation_cols).isNotNull().alias("hold_back"),
        *violation_cols,
        "sentences",
        (F.col("sentences") > MAX_SENTENCES).alias("too_long"),
    )


def summary_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the recorded replies that contain advice, forecasts or alarming language.

    The prompt forbids all three, but the model may not comply. One row per usable reply, with the
    phrase that violated each rule and a ``hold_back`` flag for manual review.
    """
    return check_replies(read_inputs(spark, data_dir).table("summary_replies"))
