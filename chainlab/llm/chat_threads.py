"""Conversations for training from trees of replies.

Messages point to the message they answer. Repeated self-joins double the distance that each
message sees towards its root, which gives the score of every root-to-leaf branch and then the
messages of the best branches in a number of joins that grows with the logarithm of the depth.
Each chosen branch is written as one text with marked turns and the spans that are learnt from.

A turn is written as <|role|>, its text and <|end|>. Inside roles and texts a backslash stands
before each backslash and each vertical bar, so no text can hold a marker.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainlab.session import cut_lineage

_TURN = re.compile(r"<\|([^\\|]*(?:\\.[^\\|]*)*)\|>([^\\|]*(?:\\.[^\\|]*)*)<\|end\|>", re.S)
_TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the (start, end) code points of the texts of role ``learnt``."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>", escape(text)
        if role == learnt:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, "<|end|>"]
        at += len(head) + len(body) + len("<|end|>")
    return "".join(out), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that format_turns wrote."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def reply_trees(turns: DataFrame, *, tree_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations kept as numbered rows, as messages: each row answers the one before it.

    Rows follow their turn; equal or missing turns are ordered by role and text. NULL roles and
    texts are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    order = Window.partitionBy(tree_col).orderBy(turn_col, role, text)
    rows = turns.select(F.col(tree_col).alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), role.alias("role"), text.alias("text"))
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """(tree_id, leaf_id, rank, branch_score, message_id, back) for the messages of the best branches.

    A branch runs from a root to a message that nobody answered; its score is the mean over its
    messages, ties go to the smaller leaf. back counts from the leaf. Messages whose parent is
    missing are roots; those that answer each other in a circle belong to no branch. ``messages``
    has tree_id, message_id, parent_id and score, one row a message.
    """
    same = lambda a, b, left, right: a["tree_id"].eqNullSafe(b["tree_id"]) & (a[left] == b[right])
    nodes = cut_lineage(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    ids = nodes.select(F.col("tree_id").alias("t"), F.col("message_id").alias("up"))
    seen = nodes.join(ids, nodes["tree_id"].eqNullSafe(ids["t"]) & (nodes["parent_id"] == ids["up"]), "left").select("tree_id", "message_id", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("length"))
    seen, steps, most = cut_lineage(seen), [], nodes.count()
    answered = seen.where("up IS NOT NULL").select("tree_id", F.col("up").alias("message_id")).distinct()
    while not seen.where("up IS NOT NULL").isEmpty() and 1 << len(steps) <= most:
        steps.append(seen.where("up IS NOT NULL").select("tree_id", "message_id", "up"))
        above = seen.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("further"))
        open_ends = seen.where("up IS NOT NULL")
        joined = open_ends.join(above, open_ends["tree_id"].eqNullSafe(above["t"]) & (open_ends["up"] == above["m"]))
        further = joined.select("tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("further")).alias("length"))
        seen = cut_lineage(seen.where("up IS NULL").union(further))  # messages that have reached their root are not joined again
    rooted = seen.where("up IS NULL")
    leaves = rooted.join(answered, same(rooted, answered, "message_id", "message_id"), "left_anti").withColumn("branch_score", F.col("total") / F.col("length"))
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "message_id")))
    chosen = ranked if per_tree is None else ranked.where(F.col("rank") <= per_tree)
    path = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", "branch_score", "message_id", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(steps))):
        step = steps[k].select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up")
        further = path.join(step, path["tree_id"].eqNullSafe(step["t"]) & (path["message_id"] == step["m"]))
        path = cut_lineage(path.union(further.select("tree_id", "leaf_id", "rank", "branch_score", F.col("up").alias("message_id"), (F.col("back") + (1 << k)).alias("back"))))
    return path


def format_conversations(messages: DataFrame, *, per_tree: int | None = 1, learnt: str = "assistant") -> DataFrame:
    """One row for each of the ``per_tree`` best branches of each tree (None: all of them).

    Returns tree_id, leaf_id, rank, branch_score, formatted and loss_spans, the code points
    [start, end) of the escaped texts of role ``learnt``. messages: tree_id, message_id,
    parent_id, role, text, score; of rows with the same ids the smallest is kept.
    """
    one = messages.select("tree_id", "message_id", F.struct("parent_id", "role", "text", "score").alias("rest")).groupBy("tree_id", "message_id").agg(F.min("rest").alias("rest"))
    messages = cut_lineage(one.select("tree_id", "message_id", "rest.*"))
    path = best_branches(messages, per_tree)
    texts = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "role", "text")
    placed = path.join(texts, path["tree_id"].eqNullSafe(texts["t"]) & (path["message_id"] == texts["m"]))
    branches = placed.groupBy("tree_id", "leaf_id", "rank", "branch_score").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "role", "text"))).alias("turns"))

    def write(batches):
        for batch in batches:
            done = [format_turns([(t["role"] or "", t["text"] or "") for t in turns.as_py()], learnt) for turns in batch.column(4)]
            spans = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([text for text, _ in done], pa.string()), spans], ["tree_id", "leaf_id", "rank", "branch_score", "formatted", "loss_spans"])

    kinds = {f.name: f.dataType.simpleString() for f in branches.schema}
    return branches.mapInArrow(write, f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, rank int, branch_score double, formatted string, loss_spans array<struct<start:long,end:long>>")


def read_back(conversations: DataFrame, *keys: str) -> DataFrame:
    """keys, ``turns`` parsed from ``formatted``, and ``learnt``, the unescaped text under ``loss_spans``."""

    def read(batches):
        for batch in batches:
            texts = batch.column(len(keys)).to_pylist()
            turns = pa.array([[{"role": r, "text": t} for r, t in parse_turns(text)] for text in texts], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            learnt = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch.column(len(keys) + 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], turns, pa.array(learnt, pa.string())], [*keys, "turns", "learnt"])

    schema = "".join(f"`{k}` {conversations.schema[k].dataType.simpleString()}, " for k in keys)
    return conversations.select(*keys, "formatted", "loss_spans").mapInArrow(read, f"{schema}turns {_TURNS}, learnt string")
