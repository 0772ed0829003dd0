"""Formatting conversations of typed content parts as training text, with built-in functions only.

A turn is a list of parts: text, images, audio and documents. A visitor turns each part into the
string that stands for it and the number of tokens that a model will expand it to. The strings are
laid out in order, and the result records where each attachment and each assistant text lies.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.texts import text_or_empty, word_count
from lessonlens.operators.skew import join_lookup

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

# With this shape, two control strings never overlap and none spans the break between two parts.
_CONTROL_TOKEN_PATTERN = re.compile(r"[<\[][^<\[\\\s]+")
_PART_SEPARATOR = "\n"

# The key fixes the count. Grouping by both lets a filter on the count run before the formatting.
_SEGMENT_KEYS = ("key", "n_segments")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: a turn is ``turn_start``, role, ``role_end``, parts and ``turn_end``.

    ``reserved`` lists further strings that a tokenizer would take for commands. Inside a text, a
    control string gets a backslash after its first character, and so does one that has some there
    already. That can be undone exactly and leaves all other text alone.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for control in self.controls:
            if not _CONTROL_TOKEN_PATTERN.fullmatch(control):
                raise ValueError(
                    f"{control!r} must start with its only < or [ and be one word"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not occur in a text."""
        marks = (self.turn_start, self.role_end, self.turn_end)
        return (*marks, self.image, self.audio, self.document, *self.reserved)

    def escape(self, text: Column) -> Column:
        """``text`` without control strings."""
        return F.regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The text that ``escape`` was given."""
        return F.regexp_replace(text, self._control_start() + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted string."""

        def read(turn: Column) -> Column:
            unmarked = F.substr(turn, F.lit(len(self.turn_start) + 1))
            halves = F.split(unmarked, re.escape(self.role_end), 2)
            role = self.unescape(halves[0])
            text = self.unescape(halves[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.filter(
            F.split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
        )
        return F.transform(turns, read)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """The original text under each span of a formatted string."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.length)
            ),
        )

    def _control_start(self) -> str:
        starts = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return rf"(?=[<\[])({'|'.join(starts)})"


@dataclass(frozen=True)
class PartVisitor:
    """What stands for each type of part, and how many tokens it becomes.

    Override a ``visit_`` method to suit another model. A size that is missing or not positive
    counts as one default image side, one second or one page.
    """

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 14
    default_side_pixels: int = 224
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part's ``type``, ``uri``, ``string`` and ``tokens``.

        A part without a type is text, and one of an unknown type is a document.
        """

        def flat(kind: str) -> Column:
            string, tokens = getattr(self, f"visit_{kind}")(part)
            return F.struct(
                F.lit(kind).alias("type"),
                part.uri.alias("uri"),
                string.alias("string"),
                tokens.cast("long").alias("tokens"),
            )

        return (
            F.when(part.type.isNull() | (part.type == "text"), flat("text"))
            .when(part.type == "image", flat("image"))
            .when(part.type == "audio", flat("audio"))
            .otherwise(flat("document"))
        )

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        """The escaped text, at one token per word."""
        return self.template.escape(text_or_empty(part.text)), word_count(part.text)

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        """A placeholder, at one token per square patch."""
        across, down = (
            F.ceil(
                _positive_or_default(side, self.default_side_pixels) / self.patch_pixels
            )
            for side in (part.width, part.height)
        )
        return F.lit(self.template.image), across * down

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        """A placeholder, at a fixed number of tokens per second."""
        tokens = F.ceil(_positive_or_default(part.seconds, 1) * self.tokens_per_second)
        return F.lit(self.template.audio), tokens

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        """A placeholder, at a fixed number of tokens per page."""
        return (
            F.lit(self.template.document),
            _positive_or_default(part.pages, 1) * self.tokens_per_page,
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    loss_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and either ``parts`` or a plain ``text``.

    ``parts`` is an array of structs with any of ``PART_FIELDS``. There is one result row per
    ``conv_id`` and ``segment``, the turn number divided by ``turns_per_segment``. So a huge
    conversation is shared among tasks, and its segments in order are the whole of it.

    A row has ``n_segments`` (1 if it is its whole conversation), ``formatted``, ``n_turns``,
    ``n_tokens`` (of its parts, expanded), ``loss_spans`` (the ``start`` and ``length`` in code
    points of each text of ``loss_role``) and ``attachments`` (the ``turn``, ``type``, ``uri``,
    ``start`` and ``tokens`` of each placeholder).

    Rows go by turn, then role, then content; repeated rows all appear. Null turns come last, in a
    null segment. A null role, text or part is empty, and rows without a ``conv_id`` form one
    conversation. Other columns are ignored, and no rows give no rows.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    template = visitor.template
    segment = F.floor(F.col("turn") / turns_per_segment)
    role = text_or_empty("role")
    head = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    body = F.array_join("parts.string", _PART_SEPARATOR)
    rendered = turns.select(
        F.struct("conv_id", segment.alias("segment")).alias("key"),
        "turn",
        role.alias("role"),
        head.alias("head"),
        F.transform(_normalize_parts(turns), visitor.visit).alias("parts"),
    ).withColumn("string", F.concat("head", body, F.lit(template.turn_end)))

    gathered = F.struct("place", "string", "tokens", "loss_spans", "attachments")
    return (
        _add_part_offsets(_count_segments(rendered), loss_role)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list(gathered)).alias("turns"))
        .select(
            "key.*",
            "n_segments",
            F.array_join("turns.string", "").alias("formatted"),
            F.size("turns").cast("long").alias("n_turns"),
            _array_sum(F.col("turns.tokens")).alias("n_tokens"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
    )


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read formatted segments back into digests by which to verify each conversation.

    ``turns_sha256`` is of role, line feed, text and line feed per turn; ``loss_sha256`` and
    ``loss_chars`` are of the text under the loss spans. SHA-256 cannot be computed in parts, so
    unlike the formatting this needs each conversation to fit in one row. Only those of several
    segments are shuffled for that.
    """
    formatted = F.col("formatted")
    loss = template.read_spans(formatted, F.col("loss_spans"))
    read = F.struct(
        F.col("segment").isNull().alias("unnumbered"),
        "segment",
        template.read_turns(formatted).alias("turns"),
        F.array_join(loss, "").alias("loss"),
    )
    chars = F.length(formatted).cast("long")
    reunited = (
        segments.filter(F.col("n_segments") > 1)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(read)).alias("read"),
            F.sum(chars).alias("chars"),
        )
    )
    whole = (
        segments.filter(F.col("n_segments") == 1)
        .select("conv_id", F.array(read).alias("read"), chars.alias("chars"))
        .unionByName(reunited)
        .withColumns(
            {"turns": F.flatten("read.turns"), "loss": F.array_join("read.loss", "")}
        )
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )


def _normalize_parts(turns: DataFrame) -> Column:
    """Each turn's parts with all of ``PART_FIELDS``."""

    def complete(given: dict[str, Column]) -> Column:
        fields = PART_FIELDS.items()
        return F.struct(
            *(given.get(n, F.lit(None)).cast(kind).alias(n) for n, kind in fields)
        )

    text = F.col("text") if "text" in turns.columns else F.lit(None)
    plain = F.array(complete({"text": text}))
    if not dict(turns.dtypes).get("parts", "").startswith("array<struct<"):
        return plain
    names = turns.schema["parts"].dataType.elementType.names
    typed = F.transform(
        "parts", lambda part: complete({name: part[name] for name in names})
    )
    return F.coalesce(typed, plain)


def _count_segments(turns: DataFrame) -> DataFrame:
    """Add ``n_segments``. It is counted on keys alone and joined where the turns meet anyway."""
    keys = (
        turns.select("key")
        .distinct()
        .withColumn("conversation", F.struct("key.conv_id"))
    )
    counts = keys.groupBy("conversation").agg(F.count("*").alias("n_segments"))
    divided = join_lookup(
        keys, counts.filter(F.col("n_segments") > 1), ["conversation"]
    )
    return turns.join(divided.drop("conversation"), "key", "left").fillna(
        {"n_segments": 1}
    )


def _add_part_offsets(turns: DataFrame, loss_role: str) -> DataFrame:
    """Number each segment's turns and work out where their parts lie in the segment's string."""
    order = Window.partitionBy(*_SEGMENT_KEYS).orderBy("turn", "role", "parts")
    so_far = F.sum(F.length("string")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )

    def add_start(starts: Column, part: Column) -> Column:
        following = (
            F.element_at(starts, -1) + F.length(part.string) + len(_PART_SEPARATOR)
        )
        return F.array_append(starts, following)

    def span(part: Column) -> Column:
        return F.struct(
            part.start.alias("start"), F.length(part.string).alias("length")
        )

    def reference(part: Column) -> Column:
        return F.struct(
            "turn", *(part[n].alias(n) for n in ("type", "uri", "start", "tokens"))
        )

    starts = F.aggregate("parts", F.array("body_start").cast("array<long>"), add_start)
    located = F.zip_with(
        "parts",
        F.slice(starts, 1, F.size("parts")),
        lambda part, start: part.withField("start", start.cast("int")),
    )
    learned = F.filter(
        "parts", lambda part: (part.type == "text") & (F.col("role") == loss_role)
    )
    attached = F.filter("parts", lambda part: part.type != "text")
    return (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("body_start", so_far - F.length("string") + F.length("head"))
        .withColumn("parts", located)
        .withColumn("tokens", _array_sum(F.col("parts.tokens")))
        .withColumn("loss_spans", F.transform(learned, span))
        .withColumn("attachments", F.transform(attached, reference))
    )


def _positive_or_default(size: Column, default: int) -> Column:
    return F.when((size > 0) & (size < float("inf")), size).otherwise(default)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )
