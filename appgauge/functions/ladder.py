"""The onboarding funnel: the stages a player completes, stored as one bitmask per user."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, length, lit, when

from appgauge.functions import params
from appgauge.functions.columns import lookup
from appgauge.functions.numbers import zero_if_null

# In a declared funnel, an ad impression does not imply that earlier stages were completed.
SIDE_EVENT = "ad_impression"


@dataclass(frozen=True)
class Stage:
    """A funnel stage, matched by an ``event`` whose ``field`` equals a string or meets a minimum.

    By default it matches an ``onb_step`` event whose ``step`` is the stage name. With ``filters``,
    it instead matches an ``event`` whose listed parameters, as strings, all have accepted values.
    With ``by_prefix``, any event name that starts with ``event`` matches.
    """

    name: str
    event: str = "onb_step"
    field: str = "step"
    equals: str | None = None
    at_least: int | None = None
    filters: tuple[tuple[str, tuple[str, ...]], ...] | None = None
    by_prefix: bool = False

    @property
    def events(self) -> tuple[str, bool]:
        return self.event, self.by_prefix


def _matches_event_name(event: str, by_prefix: bool) -> Column:
    name = col("event_name")
    return name.startswith(event) if by_prefix else name == event


@dataclass(frozen=True)
class StageFunnel:
    """A funnel of sequential stages (``spine``) and independent stages (``side``).

    Bit *i* of a stage mask represents stage *i*, with the sequential stages indexed first.

    Attributes:
        milestones: The stages used to compare markets. Defaults to all sequential stages.
        conversion: The optional pair of stages whose conversion is compared across builds.
    """

    spine: tuple[Stage, ...]
    side: tuple[Stage, ...] = ()
    milestones: tuple[str, ...] = ()
    conversion: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if not self.spine:
            raise ValueError("A ladder needs at least one spine stage")
        if len(self.names) > 63:
            raise ValueError("A stage mask holds at most 63 stages")

    @classmethod
    def declared(cls, steps: Sequence[Mapping | None]) -> StageFunnel:
        """Build a funnel from steps with ``label``, ``event`` or ``prefix``, and ``filters``."""
        stages = [
            Stage(
                step.get("label") or f"step_{number}",
                step.get("event") if step.get("prefix") is None else step["prefix"],
                by_prefix=step.get("prefix") is not None,
                filters=tuple(
                    (param_filter["param"], tuple(param_filter["accept"] or ()))
                    for param_filter in filter(None, step.get("filters") or ())
                ),
            )
            for number, step in enumerate(steps, 1)
            if step is not None
        ]
        return cls(
            spine=tuple(stage for stage in stages if stage.event != SIDE_EVENT),
            side=tuple(stage for stage in stages if stage.event == SIDE_EVENT),
        )

    @property
    def names(self) -> list[str]:
        return [stage.name for stage in self.spine + self.side]

    def number(self, name: str) -> int:
        return self.names.index(name)

    def milestone_numbers(self) -> dict[str, int]:
        """Map each milestone's column name to its stage index."""
        default_milestones = {
            f"stage_{index}": index for index in range(len(self.spine))
        }
        return {
            name: self.number(name) for name in self.milestones
        } or default_milestones

    def name_of(self, index_col: str) -> Column:
        """Return the name of the stage whose index is in ``index_col``."""
        return get(lit(self.names), index_col)

    def logged_by_event(self) -> Column:
        """Return the bitmask of the stages that an event row matches."""
        bits_by_field: dict[tuple, dict[str, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        masks = []
        for index, stage in enumerate(self.spine + self.side):
            if stage.filters is not None:
                checks = (
                    params.as_text(lit(key)).isin(*values)
                    for key, values in stage.filters
                )
                matches_filters = reduce(
                    lambda acc, check: acc & check, checks, lit(True)
                )
                masks.append((stage.events, when(matches_filters, 1 << index)))
            elif stage.at_least is None:
                bits_by_field[stage.events, stage.field][
                    stage.equals or stage.name
                ] |= (1 << index)
            else:
                threshold_mask = when(col(stage.field) >= stage.at_least, 1 << index)
                masks.append((stage.events, threshold_mask))
        for (events, field), bits in bits_by_field.items():
            masks.append(
                (events, lookup(lit([*bits]), lit([*bits.values()]), col(field)))
            )
        event_masks = (
            zero_if_null(when(_matches_event_name(*events), mask))
            for events, mask in masks
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), event_masks).cast("bigint")

    def furthest(self, mask_col: str) -> Column:
        """Return the index of the highest sequential stage set in the mask, or -1 if none is."""
        sequential_mask = col(mask_col).bitwiseAND((1 << len(self.spine)) - 1)
        return when(sequential_mask > 0, length(F.bin(sequential_mask)) - 1).otherwise(
            -1
        )

    def logged_counts(self, mask_col: str) -> Column:
        """Count, for each stage, the rows that have its bit set in ``mask_col``."""
        counts = (
            f"sum(bit_get({mask_col}, {index}))" for index in range(len(self.names))
        )
        return expr(f"array({', '.join(counts)})")

    def passed_counts(self, furthest_col: str) -> Column:
        """Count, for each sequential stage, the rows that reached it or a later one."""
        counts = (
            f"count_if({furthest_col} >= {index})" for index in range(len(self.spine))
        )
        return expr(f"array({', '.join(counts)})")


# Funnel stages for the idle games, using the step names that the games emit.
DEFAULT_FUNNEL = StageFunnel(
    spine=(
        Stage("new_game"),
        Stage("intro_done"),
        Stage("dev_concept"),
        Stage("dev_design"),
        Stage("dev_prototype"),
        Stage("dev_alpha"),
        Stage("dev_beta"),
        Stage("dev_launch"),
        Stage("first_ops"),
        *(Stage(f"property_{number}") for number in range(1, 6)),
        Stage("game_sale"),
        Stage("first_donate"),
        *(
            Stage(f"class{level}", "class_up", "level", at_least=level)
            for level in range(2, 8)
        ),
        Stage("first_rebirth"),
    ),
    side=(
        Stage("first_manager"),
        Stage("first_finance"),
        Stage("first_ad", "ad_impression", "result", equals="earned"),
    ),
    milestones=("intro_done", "property_2", "game_sale", "first_rebirth"),
    conversion=("game_sale", "first_rebirth"),
)
