"""Warehouse settings, fixed at build time and used by every later job on that warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# The statuses that void a sale. Any other, including 'refunded' and 'pending', is a valid sale.
VOID_STATUSES = ("cancelled", "returned", "cancelado", "devuelto")

FACT_PERIODS = ("month", "day")


@dataclass(frozen=True)
class Settings:
    """Build configuration for a warehouse.

    `void_statuses` must be lowercase to match the cleaned statuses. If `collated`, record matching
    ignores case, accents and trailing spaces: sales ids are stored normalized, and calls and their
    dimension rows keep one spelling. The sales fact table is partitioned by `fact_period`
    regardless of size; choose "day" once a day's sales fill several files.
    """

    void_statuses: Sequence[str] = VOID_STATUSES
    collated: bool = False
    fact_period: str = "month"

    def __post_init__(self):
        if self.fact_period not in FACT_PERIODS:
            raise ValueError(
                f"fact_period must be one of {FACT_PERIODS}, not {self.fact_period!r}"
            )

    @classmethod
    def noted_in(cls, metadata: Mapping) -> "Settings":
        """Load the last build's settings from warehouse metadata, falling back to the defaults."""
        return cls(**metadata.get("settings", {}))
