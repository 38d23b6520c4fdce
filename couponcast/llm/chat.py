"""Repair conversation roles at minimum edit cost and render the conversations for training.

To limit the turns held by a task, long conversations are split into parts. Each part computes its transition cost
between every pair of states, and a small shortest-path search over those costs selects the boundary states. The total
cost is therefore the same as repairing the conversation without splitting it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from couponcast.llm import frames
from couponcast.llm.tasks import map_batches, ship_package
from couponcast.llm.turn_repair import START_STATE, TurnRules
from couponcast.operators.ordering import RANGE, RangePartitioner
from couponcast.session import materialize

_TURN_SORT_COLUMNS = ("no_turn", "turn", "tie")
_RESULT_SCHEMA = (
    "conv_id long, part long, text string, messages array<struct<role: string, start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message template, defaulting to ChatML. ``joiner`` separates the texts of merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


@dataclass(frozen=True)
class ChatFormatter:
    """Repairs conversations using ``rules`` and renders them with ``template``, up to ``part_turns`` turns per row."""

    rules: TurnRules = field(default_factory=TurnRules)
    template: ChatTemplate = ChatTemplate()
    part_turns: int = 1000

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Render ``turns_df`` (conv_id, turn, role, text) as one row per conversation, or per ``part`` of a long one.

        ``text`` is the rendered output; concatenate parts in order to get the full conversation. ``messages`` holds
        the role and code point offsets of each message's content, for loss masking. The other columns report the turn
        count, the edit counts and the total edit ``cost``.

        Turns are ordered by ``turn``, nulls last, with ties broken by a hash of role and text. Null text is treated as
        empty, and a null or unknown role is replaced by the best-fitting one. Duplicate rows are treated as ordinary
        turns and usually merge. Rows with a null ``conv_id`` form one conversation. Extra columns are ignored, and
        empty input produces no rows.
        """
        df = turns_df.select(
            # Wrap the ID in a struct to make the join key null-safe.
            F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
            F.isnull("turn").alias("no_turn"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
            F.xxhash64(F.isnull("role"), "role", "text").alias("tie"),
            frames.sanitize_text("role").alias("role"),
            frames.sanitize_text().alias("text"),
        )
        counts_df = df.groupBy("conversation").count()
        oversized_df = frames.broadcast_if_small(
            materialize(counts_df.where(F.col("count") > self.part_turns).drop("count"))
        )
        parts_df = _collect_turns(
            df.join(oversized_df, "conversation", "anti").withColumn(
                "part", F.lit(0).cast("long")
            )
        )
        parts_df = parts_df.withColumns(
            {"entry": F.lit(START_STATE), "goal": F.lit(None).cast("string")}
        )
        if not oversized_df.isEmpty():
            parts_df = parts_df.unionByName(
                self._long_parts(
                    materialize(df.join(oversized_df, "conversation", "semi"))
                )
            )

        schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

        def render_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.Table.from_batches([batch]).to_batches(
                    max_chunksize=256
                ):
                    yield pa.RecordBatch.from_pylist(
                        [self._render(**part) for part in chunk.to_pylist()], schema
                    )

        columns = (
            "conversation.id AS conv_id",
            "part",
            "roles",
            "texts",
            "entry",
            "goal",
        )
        return map_batches(
            parts_df.selectExpr(*columns), render_batches, _RESULT_SCHEMA
        )

    def _long_parts(self, df: DataFrame) -> DataFrame:
        """Split long conversations into parts, each with its entry and exit states in the minimum-cost repair."""
        df = (
            RangePartitioner.over(df, ["conversation", *_TURN_SORT_COLUMNS])
            .assign(df)
            .withColumnRenamed(RANGE, "stretch")
        )
        totals_df = frames.compute_bucket_totals(df, "conversation", F.lit(1))
        numbered_df = frames.with_prefix_sum(
            df, totals_df, "conversation", _TURN_SORT_COLUMNS, F.lit(1)
        )
        parts_df = materialize(
            _collect_turns(
                numbered_df.withColumn("part", F.expr(f"before div {self.part_turns}"))
            )
        )

        def compute_transition_costs(roles: pa.Array) -> pa.Array:
            return pa.array(
                [
                    json.dumps(self.rules.crossing(part_roles.as_py()))
                    for part_roles in roles
                ],
                pa.string(),
            )

        def resolve_boundary_states(cost_table: pa.Table) -> pa.Table:
            cost_table = cost_table.sort_by("part")
            states = self.rules.route(
                json.loads(costs.as_py()) for costs in cost_table["crossing"]
            )
            boundaries = {
                "entry": states[:-1],
                "goal": pa.array([*states[1:-1], None], pa.string()),
            }
            return pa.table(
                {
                    "conversation": cost_table["conversation"],
                    "part": cost_table["part"],
                    **boundaries,
                }
            )

        ship_package(df.sparkSession)
        costs_df = parts_df.select(
            "conversation",
            "part",
            F.arrow_udf(compute_transition_costs, "string")("roles").alias("crossing"),
        )
        states_schema = (
            "conversation struct<id: long>, part long, entry string, goal string"
        )
        return parts_df.join(
            costs_df.groupBy("conversation").applyInArrow(
                resolve_boundary_states, states_schema
            ),
            ["conversation", "part"],
        )

    def _render(
        self,
        conv_id: int | None,
        part: int,
        roles: list[str],
        texts: list[str],
        entry: str,
        goal: str | None,
    ) -> dict:
        """Repair and render one part. Closing tags are deferred until the next message, so messages can span parts."""
        steps = self.rules.repair(roles, entry, goal)
        trailing_roles = self.rules.ending(steps[-1].role) if goal is None else ()
        contents = [(entry, [""])] if steps[0].merged else []
        for step, text in zip(steps, texts):
            contents += ((role, []) for role in step.inserted)
            if not step.merged:
                contents.append((step.role, []))
            contents[-1][1].append(text)
        contents += ((role, []) for role in trailing_roles)

        fragments, messages, end = [], [], 0
        for role, turn_texts in contents:
            prefix = self.template.opening.replace("{role}", role)
            if messages or entry != START_STATE:
                prefix = (
                    self.template.closing + prefix
                    if messages or not steps[0].merged
                    else ""
                )
            content = self.template.joiner.join(turn_texts)
            start = end + len(prefix)
            end = end + len(prefix) + len(content)
            fragments += prefix, content
            messages.append({"role": role, "start": start, "end": end})
        return {
            "conv_id": conv_id,
            "part": part,
            "text": "".join(fragments)
            + (self.template.closing if goal is None else ""),
            "messages": messages,
            "n_turns": len(steps),
            "n_merged": sum(step.merged for step in steps),
            "n_relabelled": sum(step.relabelled for step in steps),
            "n_inserted": sum(len(step.inserted) for step in steps)
            + len(trailing_roles),
            "cost": sum(step.cost for step in steps)
            + self.rules.insert_cost * len(trailing_roles),
        }


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect the turns of each part into ordered ``roles`` and ``texts`` arrays."""
    turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "role", "text"))
    ).alias("turns")
    grouped_df = df.groupBy("conversation", "part").agg(turns)
    return grouped_df.selectExpr(
        "conversation", "part", "turns.role AS roles", "turns.text AS texts"
    )
