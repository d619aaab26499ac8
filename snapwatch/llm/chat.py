"""Format conversations of typed content parts as training text, using only built-in functions.

Each turn is rendered as `### role: content</turn>` plus a newline. A visitor determines the text
and token count for each part type: text is rendered inline, while images, audio and documents
become placeholders such as `<|image|>`. The nth placeholder in a row maps to its nth attachment.

Content is escaped so it cannot inject template markers. Backslashes are doubled, and a backslash is
inserted into each `###`, `</turn>` and `<|`, including those that span a boundary between parts.
`unescape` reverses both steps.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from snapwatch.operators.running import (
    preceding_count,
    preceding_rows_window,
    with_running_aggregates,
)

PARTS_SCHEMA = (
    "array<struct<type:string, text:string, uri:string,"
    " width:int, height:int, seconds:double, pages:int>>"
)
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Temporary sentinels for a placeholder prefix and a backslash, used while markers are escaped.
_PENDING_PLACEHOLDER = "\\["
_PENDING_BACKSLASH = "\\]"


class PartVisitor:
    """Compute the token count for each part type. Override a method to support another encoder.

    A null, non-finite or non-positive size counts as one patch, token or page.
    """

    bytes_per_token, patch_pixels, tokens_per_second, tokens_per_page = 4, 28, 25, 256

    def text(self, part: Column) -> Column:
        """Estimate the token count from byte length; the exact count depends on the vocabulary."""
        return ceil(zeroifnull(octet_length(part["text"])) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return patches_x * patches_y

    def audio(self, part: Column) -> Column:
        return _ceil_or_one(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_or_one(part["pages"]) * self.tokens_per_page

    def handlers(self) -> Mapping[str, Callable[[Column], Column]]:
        """Return the handler for each part type. Extend this to add a type."""
        return {
            part_type: getattr(self, part_type)
            for part_type in ("text", "image", "audio", "document")
        }

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's `type`, `text`, `uri` and `n_tokens`.

        A null type defaults to text. A type without a handler becomes a one-token `attachment`.
        """
        input_type = coalesce(part["type"], lit("text"))
        resolved_type = lit("attachment")
        n_tokens = lit(1)
        for name, handler in self.handlers().items():
            resolved_type = when(input_type == name, name).otherwise(resolved_type)
            n_tokens = when(input_type == name, handler(part)).otherwise(n_tokens)
        return struct(
            resolved_type.alias("type"),
            part["text"].alias("text"),
            part["uri"].alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element parts array matching `PARTS_SCHEMA`."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(PARTS_SCHEMA)


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 512,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (see `PARTS_SCHEMA`) as training text.

    Returns `conv_id`, `segment`, `n_turns`, `text`, `loss_spans`, `attachments` and `n_tokens`.
    Conversations longer than `turns_per_row` turns are split into segments, so none has to fit in a
    single task. A loss span gives the zero-based `start` and the `length`, in code points, of the
    content of a turn whose role is in `trained_roles`. Each attachment has its turn's `position`,
    plus `type`, `uri` and `n_tokens`. The row's `n_tokens` is the total over all parts.

    Turns are ordered by `turn` with nulls last, with ties broken by role and content. Duplicate
    rows are kept. A null role, text or parts array is treated as empty, and null ids are grouped
    into one conversation. Other columns are ignored, and empty input produces no rows.
    """
    visit = (visitor or PartVisitor()).visit
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(coalesce("parts", array()), lambda part: visit(part)).alias("parts"),
    )
    order_by = [asc_nulls_last("turn"), "role", "parts"]
    numbered_df = with_running_aggregates(
        normalized_df, ["conv_id"], order_by, position=preceding_count()
    )

    def to_attachment(part: Column) -> Column:
        return struct(
            "position",
            *(part[field].alias(field) for field in ("type", "uri", "n_tokens")),
        )

    escaped_role = replace(escape(col("role")), lit(ROLE_END), lit(":\\ "))
    attachment_parts = F.filter("parts", lambda part: part["type"] != "text")
    zero = lit(0).cast("long")
    rendered_df = numbered_df.select(
        "conv_id",
        "position",
        expr(f"position DIV {turns_per_row}").alias("segment"),
        col("role").isin(list(trained_roles)).alias("trained"),
        concat(lit(TURN_START), escaped_role, lit(ROLE_END)).alias("head"),
        _flatten_parts(col("parts")).alias("content"),
        transform(attachment_parts, to_attachment).alias("attachments"),
        aggregate("parts", zero, lambda acc, part: acc + part["n_tokens"]).alias(
            "n_tokens"
        ),
    )

    turn_text = concat("head", "content", lit(TURN_END))
    turn_offset = F.sum(length(turn_text)).over(
        preceding_rows_window(["conv_id", "segment"], ["position"])
    )
    content_start = zeroifnull(turn_offset) + length("head")
    span = struct(content_start.alias("start"), length("content").alias("length"))
    with_spans_df = rendered_df.withColumns(
        {"text": turn_text, "span": when(col("trained"), span)}
    )
    return (
        with_spans_df.groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(struct("position", "text", "span", "attachments"))),
            F.sum("n_tokens"),
        )
        .toDF("conv_id", "segment", "turns", "n_tokens")
        .select(
            "conv_id",
            "segment",
            size("turns").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            array_compact("turns.span").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            "n_tokens",
        )
    )


def escape(text: Column) -> Column:
    """Escape backslashes and template markers in the text."""
    return _escape_template_markers(replace(text, lit("\\"), lit("\\\\")))


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of each turn's unescaped `role` and `content`."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("content")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, (span["start"] + 1).cast("int"), span["length"])
        ),
    )


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted rows and compute per-conversation digests to reconcile with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over every role and content, each followed by a
    newline), `loss_chars` and `loss_sha256` (over all loss span text) and `formatted_chars`.

    SHA-256 does not support partial aggregation, so unlike formatting, this collects each
    conversation into a single value.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["content"], lit("\n"))

    parsed_df = formatted_df.withColumn("parsed", parse_turns("text")).select(
        "conv_id",
        size("parsed").alias("n_turns"),
        length("text").alias("n_chars"),
        struct(
            "segment",
            array_join(transform("parsed", serialize_turn), "").alias("turns"),
            array_join(
                extract_loss_span_texts(col("text"), col("loss_spans")), ""
            ).alias("trained"),
        ).alias("texts"),
    )
    loss_text = array_join("texts.trained", "")
    return (
        parsed_df.groupBy("conv_id")
        .agg(F.sum("n_turns"), F.sum("n_chars"), sort_array(collect_list("texts")))
        .toDF("conv_id", "n_turns", "formatted_chars", "texts")
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("texts.turns", ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _ceil_or_one(value: Column) -> Column:
    return when(value.between(1, 2**31), ceil(value)).otherwise(1).cast("long")


def _escape_template_markers(text: Column) -> Column:
    return regexp_replace(text, r"#(?=##)|<(?=/turn>|\|)", r"$0\\")


def _flatten_parts(parts: Column) -> Column:
    """Concatenate a turn's parts, escaping afterwards to catch markers that span parts."""

    def render_with_sentinels(part: Column) -> Column:
        placeholder = concat(lit(_PENDING_PLACEHOLDER), part["type"], lit("|>"))
        text = replace(part["text"], lit("\\"), lit(_PENDING_BACKSLASH))
        return when(part["type"] == "text", text).otherwise(placeholder)

    content = _escape_template_markers(
        array_join(transform(parts, render_with_sentinels), "")
    )
    content = replace(content, lit(_PENDING_PLACEHOLDER), lit("<|"))
    return replace(content, lit(_PENDING_BACKSLASH), lit("\\\\"))
