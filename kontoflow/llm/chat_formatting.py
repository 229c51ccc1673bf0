"""Format conversations for training, and read formatted ones back."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.chat_templates import CHAT_TEMPLATE, CONTROLS, Escaper, compile_template

TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def format_conversations(
    rows: DataFrame,
    template: str = CHAT_TEMPLATE,
    controls: Sequence[str] = CONTROLS,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and the ``loss_spans`` to train on.

    Turns follow their number, a null one first; equal numbers follow role and
    text, and repeated rows stay. Null roles and texts are empty. Rows with a
    null id form one conversation. Spans are (start, stop) in code points. A
    conversation is one document, held by one task.
    """
    compile_template(template, Escaper(controls))  # a faulty template fails here, not in a task
    empty = F.lit("")
    turns = F.sort_array(
        F.collect_list(
            F.struct(
                F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
            )
        )
    )

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,stop:int>>")
    def formatted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, Escaper(controls))
        for part in parts:
            found = [render(list(turns)) for turns in part]
            spans = [[{"start": a, "stop": b} for a, b in s] for _, s in found]
            yield pd.DataFrame({"formatted": [t for t, _ in found], "loss_spans": spans}, index=part.index)

    grouped = rows.groupBy(F.col(conv_id)).agg(turns.alias("_turns"))
    return grouped.select(conv_id, formatted("_turns").alias("_out")).select(conv_id, "_out.*")


def read_turns(formatted: str, escaper: Escaper) -> list[tuple[str, str]]:
    """Role and text of each turn of a text in the default template's format."""
    return [(escaper.restore(role), escaper.restore(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, controls: Sequence[str] = CONTROLS, conv_id: str = "conv_id") -> DataFrame:
    """What the formatted conversations say when read back, to compare with their source.

    ``turns_sha256`` is taken over role, line feed, text and line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` over all text to train on.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        escaper, found = Escaper(controls), []
        for text, own in zip(texts, spans):
            turns = read_turns(text, escaper)
            loss = "".join(escaper.restore(text[s["start"] : s["stop"]]) for s in own)
            said = "".join(f"{r}\n{t}\n" for r, t in turns)
            found.append(
                (len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text))
            )
        columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(found, columns=columns)

    return formatted.select(conv_id, digests("formatted", "loss_spans").alias("_out")).select(conv_id, "_out.*")
