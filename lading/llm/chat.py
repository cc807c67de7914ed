"""Conversations as training windows within a token budget, in built-in functions only.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
A conversation within the budget is one window, and its text is shuffled once. The windows of longer
ones are planned on rows without text, in range-sorted slices, so one conversation may be any share
of the table: no group holds more of it than a window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.key_filter import KeyFilter
from lading.operators.joins import lookup
from lading.operators.ordered import add_window_columns, sort_into_partitions
from lading.workspace import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
BUDGET, HISTORY = 2048, 512

# The two markers, the role and the two line breaks.
_FRAME_TOKENS = 5


def escape(text: Column | str) -> Column:
    """Add a backslash between ``<`` and ``|``, even if some are there, so no marker can appear."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def estimate_tokens(text: Column) -> Column:
    """One token for every four letters or digits of a word, and one for any other mark."""
    # Leaves one character of each token. Counting matches would hold them all as strings.
    return F.length(
        F.regexp_replace(text, r"([\p{L}\p{N}])[\p{L}\p{N}]{0,3}|\s+", "$1")
    )


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Cut rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Every turn is new in exactly one window. Before its new turns, a window repeats the opening
    system turn, if any, and as many of the latest turns as fit ``history`` tokens and the budget.

    A result row has ``conv_id``, ``first_turn`` (how many turns precede its new ones),
    ``is_last`` (whether the conversation ends here), ``repeated_turns``, ``n_tokens``, ``text`` and
    ``loss_spans``: the ``start`` (from 0) and ``length``, in code points, of each new assistant
    text. Nothing is truncated, so ``n_tokens`` exceeds the budget where a single turn and the
    system turn do.

    A null role or text is empty, and rows with a null ``conv_id`` are one conversation. Null turn
    numbers come last; ties go by role, then by the text's MD5. Repeated rows are all kept, other
    columns are ignored, and an empty table gives no rows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must lie between 0 and the budget")
    rows = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    totals = (
        _prepare_messages(rows, count_tokens)
        .groupBy("conv_id")
        .agg(F.sum("n").alias("n"))
    )
    # The filter lets a few short conversations through; planning gives them the same one window.
    marked = KeyFilter(totals.filter(F.col("n") > budget).drop("n")).mark(
        rows, "is_long"
    )
    short = _prepare_messages(
        marked.filter(~F.col("is_long")).repartition("conv_id"), count_tokens
    )
    long = _prepare_messages(marked.filter("is_long"), count_tokens)
    return _render_windows(
        _build_single_windows(short).unionByName(
            _build_split_windows(long, budget, history)
        )
    )


def parse_turns(text: Column | str) -> Column:
    """The ``role`` and original ``text`` of every turn in a window's text."""

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = F.split(text, rf"\Q{TURN_END}\E")
    return F.transform(F.array_remove(turns, ""), parse)


def extract_loss_texts(text: Column | str, spans: Column | str) -> Column:
    """The original texts under a window's loss mask."""
    return F.transform(
        spans, lambda at: unescape(F.substr(text, at["start"] + 1, at["length"]))
    )


def _prepare_messages(
    rows: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each turn's identity as ``message``, its escaped ``body`` and its ``n`` tokens."""
    # Structs of nulls are equal in a join, and this one also sorts the turns.
    identity = F.struct(
        "conv_id", F.isnull("turn"), "turn", "role", F.unhex(F.md5("text"))
    )
    messages = rows.select(
        "conv_id", identity.alias("message"), escape("text").alias("body")
    )
    return messages.withColumn(
        "n", count_tokens(F.col("body")).cast("long") + _FRAME_TOKENS
    )


def _build_single_windows(messages: DataFrame) -> DataFrame:
    windows = _aggregate_turns(messages, ["conv_id"], "message", is_new=F.lit(True))
    return windows.withColumns(
        {"first_turn": F.lit(0).cast("long"), "is_last": F.lit(True)}
    )


def _build_split_windows(messages: DataFrame, budget: int, history: int) -> DataFrame:
    placed = _assign_turns_to_windows(messages, budget, history)
    windows = checkpoint(_plan_windows(placed))
    bodies = messages.select("message", "body")
    spoken = _members(placed, windows, budget).join(
        bodies.dropDuplicates(["message"]), "message"
    )
    prompts = bodies.filter(F.col("message.role") == "system").distinct()
    retained = lookup(_join_system_turns(placed, windows), prompts, ["message"])
    members = spoken.unionByName(retained).withColumn("conv_id", F.col("chat.conv_id"))
    is_new = F.col("index") >= F.col("first_turn")
    return _aggregate_turns(
        members, ["conv_id", "first_turn", "is_last"], "index", is_new
    )


def _assign_turns_to_windows(
    messages: DataFrame, budget: int, history: int
) -> DataFrame:
    """Each turn's ``index``, its ``start`` and ``end`` in tokens, and its ``window``.

    Positions leave out the system turn, which takes its share of every window and leaves ``room``.
    Frame k covers ``room`` tokens from k strides on, and a turn is new in the first frame that
    reaches its end. If it begins before that frame does, it gets a window of its own.
    """
    sized = messages.select("message", F.struct("conv_id").alias("chat"), "n")
    summed = add_window_columns(
        sort_into_partitions(sized, "message"),
        ["chat"],
        running_sum={"so_far": F.col("n"), "count": F.lit(1)},
        following={"next": F.col("n")},
    )
    is_system = (
        (F.col("count") == 1)
        & (F.col("message.role") == "system")
        & F.isnotnull("next")
    )
    flagged = checkpoint(summed.withColumn("is_system", is_system))
    scanned = add_window_columns(
        flagged, ["chat"], previous={"system": F.when(F.col("is_system"), F.col("n"))}
    )
    return checkpoint(
        scanned.withColumn("end", F.col("so_far") - F.zeroifnull("system"))
        .withColumn("room", F.greatest(budget - F.zeroifnull("system"), F.lit(1)))
        .withColumn("recall", F.least(F.lit(history), F.col("room") - 1))
        .withColumn("stride", F.expr("room - least(recall, room div 2)"))
        .withColumn(
            "frame", F.expr("(greatest(end - room, 0) + stride - 1) div stride")
        )
        .select(
            *["chat", "message", "is_system", "n", "end", "room", "recall"],
            F.isnull("next").alias("is_final"),
            (F.col("count") - 1).alias("index"),
            (F.col("end") - F.col("n")).alias("start"),
            F.expr("2 * frame - int(end - n < frame * stride)").alias("window"),
        )
    )


def _plan_windows(placed: DataFrame) -> DataFrame:
    """Each window holds the turns that start from ``earliest`` to ``latest``."""
    start, end = F.min("start"), F.max("end")
    reach_back = F.greatest(start - F.min("recall"), end - F.min("room"), F.lit(0))
    return (
        placed.filter(~F.col("is_system"))
        .groupBy("chat", "window")
        .agg(
            F.when(start > 0, F.min("index")).otherwise(0).alias("first_turn"),
            F.bool_or("is_final").alias("is_last"),
            F.least(start, reach_back).alias("earliest"),
            F.max("start").alias("latest"),
        )
        .drop("window")
    )


def _members(placed: DataFrame, windows: DataFrame, budget: int) -> DataFrame:
    """The turns of each window. They meet in cells of one budget, of which a window spans two."""
    cells = F.explode(F.expr(f"sequence(earliest div {budget}, latest div {budget})"))
    turns = placed.filter(~F.col("is_system")).withColumn(
        "cell", F.expr(f"start div {budget}")
    )
    return (
        turns.join(windows.withColumn("cell", cells), ["chat", "cell"])
        .filter(F.col("start").between(F.col("earliest"), F.col("latest")))
        .select("chat", "first_turn", "is_last", "index", "n", "message")
    )


def _join_system_turns(placed: DataFrame, windows: DataFrame) -> DataFrame:
    openings = placed.filter("is_system").select("chat", "index", "n", "message")
    return lookup(windows.drop("earliest", "latest"), openings, ["chat"]).dropna(
        subset="index"
    )


def _aggregate_turns(
    members: DataFrame, window: list[str], order: str, is_new: Column
) -> DataFrame:
    """One row per ``window``, with its written ``turns`` in ``order``."""
    head = F.concat(F.lit(TURN_START), F.url_encode("message.role"), F.lit("\n"))
    turn = F.struct(
        order,
        F.concat(head, "body", F.lit(TURN_END)).alias("text"),
        F.when(is_new & (F.col("message.role") == "assistant"), F.length("body")).alias(
            "target"
        ),
    )
    in_order = F.sort_array(F.collect_list(turn))
    return members.groupBy(*window).agg(
        F.count_if(~is_new).alias("repeated_turns"),
        F.sum("n").alias("n_tokens"),
        F.transform(in_order, lambda each: each.dropFields(order)).alias("turns"),
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    return windows.select(
        *["conv_id", "first_turn", "is_last", "repeated_turns", "n_tokens"],
        F.array_join("turns.text", "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _loss_spans(turns: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(turn["text"])
        start = end - len(TURN_END) - turn["target"]
        span = F.struct(start.alias("start"), turn["target"].alias("length"))
        return F.struct(
            end.alias("end"), F.array_append(state["spans"], span).alias("spans")
        )

    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        turns, F.struct(F.lit(0).alias("end"), no_spans.alias("spans")), advance
    )
    return F.filter(spans["spans"], lambda span: F.isnotnull(span["length"]))
