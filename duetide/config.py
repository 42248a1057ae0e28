"""Run configuration: as-of date, client scope and to-do list length."""

import os
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

EXTENSION_POLICIES = ("always", "flagged")

# Environment variable that lets a scheduler set the date (yyyy-mm-dd) of a late run or rerun.
TODAY_VARIABLE = "DUETIDE_TODAY"


def today() -> date:
    """Return the current UTC date, unless overridden by ``DUETIDE_TODAY``."""
    override = os.environ.get(TODAY_VARIABLE)
    return date.fromisoformat(override) if override else datetime.now(UTC).date()


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Passed to Spark as values, never interpolated into SQL.

    Attributes:
        as_of: The logical run date, by default ``today()``. A job called without settings
            creates them at startup, so the date stays fixed if the run crosses midnight.
        entity: The serving entity whose clients are ranked.
        staff_groups: The teams that get a to-do list. The n-th one is ``df_n`` in responses.
        list_length: Companies per to-do list.
        extension_policy: Which companies get a two-month filing extension: all (``"always"``) or
            only those with a live extension (``"flagged"``).
    """

    as_of: date = field(default_factory=today)
    entity: str = "FIRM_SG"
    staff_groups: tuple[str, ...] = (
        "ampoc 1",
        "ampoc 2",
        "ampoc 3",
        "ampoc 4",
        "ampoc 5",
    )
    list_length: int = 10
    extension_policy: str = "always"

    def __post_init__(self) -> None:
        if self.extension_policy not in EXTENSION_POLICIES:
            raise ValueError(f"extension_policy must be one of {EXTENSION_POLICIES}")
        if self.list_length < 1:
            raise ValueError("list_length must be at least 1")
        groups = self.staff_groups
        if isinstance(groups, str) or not groups or len(set(groups)) != len(groups):
            raise ValueError(
                "staff_groups must be a non-empty sequence of distinct names"
            )

    @property
    def frames(self) -> dict[str, str]:
        """Mapping from each staff group to its key in a JSON response."""
        return {group: f"df_{n}" for n, group in enumerate(self.staff_groups, start=1)}
