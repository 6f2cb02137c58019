"""Chat training texts from every participant's point of view.

For each participant the dialogue is rendered once with that speaker as the assistant and all others
as named users. The loss mask marks what the assistant says, so each speaker's words are learned once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatFormat:
    """``system_roles`` set the scene and are nobody's point of view. A part holds at most
    ``part_turns`` turns, so a dialogue of any length stays in rows of bounded size; before them stand up to
    ``context_turns`` turns of the part before."""

    system_roles: tuple[str, ...] = ("system",)
    opening: str = "<|{role}|>"
    closing: str = "<|end|>\n"
    part_turns: int = 256
    context_turns: int = 32


def render(turns: Sequence[tuple[str, str]], speaker: str, style: ChatFormat,
           context: int = 0) -> tuple[str, list[tuple[int, int]]]:
    """The (role, text) turns as ``speaker`` sees them, and the character ranges the loss covers: the
    speaker's own texts with their closing mark, end exclusive. The first ``context`` turns are not learned."""
    parts, mask, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        own = role == speaker
        name = "assistant" if own else "system" if role in style.system_roles else f"user name={role}"
        head, body = style.opening.format(role=name), (text or "") + style.closing.rstrip("\n")
        if own and i >= context:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n" * style.closing.endswith("\n")]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), mask


def rotate_perspectives(turns: DataFrame, style: ChatFormat = ChatFormat()) -> DataFrame:
    """conv_id, part, speaker, n_turns, text, mask for each participant of each conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are neither read nor kept. Turns stand in
    order of number, then role and text; rows without a number come first. Parts count from 0. A new one
    starts at each multiple of ``part_turns`` in the turn numbers, and after ``part_turns`` rows where
    numbers repeat or are missing. Every participant gets every part. Each later part opens with the system
    turns of part 0 and the last turns of the part before; the mask leaves these out, and ``n_turns`` does
    not count them. Exactly repeated rows count once. A null text is an empty one. Rows without conv_id or
    role belong to nobody and are left out; conversations with system turns only give no rows.
    """
    size = style.part_turns
    stretch = F.greatest(F.coalesce(F.floor(F.col("turn") / size), F.lit(0)), F.lit(0))
    said = (turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null and role is not null")
            .distinct().withColumn("_stretch", stretch))

    # One short row for each stretch of turn numbers: its first part, and who takes part in the whole dialogue.
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = said.groupBy("conv_id", "_stretch").agg(
        F.ceil(F.count("*") / size).alias("_parts"), F.collect_set("role").alias("_roles"))
    stretches = stretches.select(
        "conv_id", "_stretch", F.coalesce(F.sum("_parts").over(before), F.lit(0)).alias("_first"),
        (F.sum("_parts").over(whole) - 1).alias("_last"),
        F.array_distinct(F.flatten(F.collect_set("_roles").over(whole))).alias("_speakers"))

    inside = Window.partitionBy("conv_id", "_stretch")
    placed = said.withColumns({"_at": F.row_number().over(inside.orderBy("turn", "role", "text")) - 1,
                               "_n": F.count("*").over(inside)}).join(stretches, ["conv_id", "_stretch"])
    part = F.col("_first") + F.floor(F.col("_at") / size)
    left = F.least(F.col("_n"), (F.floor(F.col("_at") / size) + 1) * size) - F.col("_at")
    placed = placed.withColumn("_own", part)
    readers = (F.when((F.col("_own") == 0) & F.col("role").isin(*style.system_roles), F.sequence(F.col("_own"), F.col("_last")))
               .when((left <= style.context_turns) & (F.col("_own") < F.col("_last")), F.array(F.col("_own"), F.col("_own") + 1))
               .otherwise(F.array("_own")))
    parts = (placed.withColumn("part", F.explode(readers)).groupBy("conv_id", "part")
             .agg(F.first("_speakers").alias("speakers"),
                  F.sort_array(F.collect_list(F.struct("_own", "turn", "role", "text"))).alias("turns")))

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, number, speakers, said in batch.itertuples(index=False):
                context = sum(t["_own"] < number for t in said)
                said = [(t["role"], t["text"]) for t in said]
                for speaker in sorted(set(speakers) - set(style.system_roles)):
                    text, mask = render(said, speaker, style, context)
                    mask = [{"start": a, "end": b} for a, b in mask]
                    rows.append((conv, number, speaker, len(said) - context, text, mask))
            yield pd.DataFrame(rows, columns=["conv_id", "part", "speaker", "n_turns", "text", "mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return parts.mapInPandas(rotate, f"conv_id {kind}, part long, speaker string, n_turns long, text string, "
                                     "mask array<struct<start: long, end: long>>")
