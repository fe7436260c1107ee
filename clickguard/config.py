"""Detector settings as frozen dataclasses.

Defaults: 10-minute event windows sliding by
5 minutes with a 1-minute watermark; a window is a bot when it has more than 10
events, a click-to-view ratio above 3 or more than 5 distinct categories;
blocklist entries live 10 minutes; the band detector cuts 10-second arrival
batches and keeps events dated up to 10 s after the batch time; the arrival
detector uses 10-second arrival windows sliding by 5 seconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WindowSpec:
    """Epoch-aligned, half-open sliding windows ``[s, s + size_s)`` with ``s`` a multiple of ``slide_s``."""

    size_s: int = 600
    slide_s: int = 300
    watermark_s: int = 60

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def windows_per_event(self) -> int:
        """The most windows that hold one event; some events lie in one less if the size is no multiple of the slide."""
        return -(-self.size_s // self.slide_s)

    @property
    def size(self) -> str:
        return f"{self.size_s} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_s} seconds"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_s} seconds"


@dataclass(frozen=True)
class Limits:
    """Rule limits; every comparison is strict (``>``)."""

    max_events: int = 10
    max_rate: float = 3.0
    max_categories: int = 5
    use_rate: bool = True
    use_categories: bool = True

    def count_only(self) -> "Limits":
        """The count rule alone, as the band and arrival detectors use it."""
        return Limits(self.max_events, self.max_rate, self.max_categories, False, False)


@dataclass(frozen=True)
class BlockPolicy:
    """An entry lives ``ttl_s`` seconds from its creation; later hits do not extend it."""

    ttl_s: int = 600


@dataclass(frozen=True)
class BandSpec:
    """Arrival batches of ``batch_s`` seconds, keeping events dated in
    ``[batch_time - lower_s, batch_time + upper_s]`` (both ends included)."""

    batch_s: int = 10
    lower_s: int = 0
    upper_s: int = 10
    double_count: bool = False


@dataclass(frozen=True)
class ArrivalSpec:
    """Sliding windows on arrival time."""

    size_s: int = 10
    slide_s: int = 5

    def as_window(self) -> WindowSpec:
        return WindowSpec(self.size_s, self.slide_s, 0)


@dataclass(frozen=True)
class RuleSet:
    """One stored detector configuration (a row of the ``rule_sets`` table)."""

    rule_set_id: int = 1
    name: str = "default"
    windows: WindowSpec = field(default_factory=WindowSpec)
    limits: Limits = field(default_factory=Limits)
    block: BlockPolicy = field(default_factory=BlockPolicy)
    band: BandSpec = field(default_factory=BandSpec)
    arrival: ArrivalSpec = field(default_factory=ArrivalSpec)

    @classmethod
    def from_row(cls, row) -> "RuleSet":
        return cls(
            rule_set_id=int(row["rule_set_id"]),
            name=str(row["name"]),
            windows=WindowSpec(int(row["window_s"]), int(row["slide_s"]), int(row["watermark_s"])),
            limits=Limits(int(row["max_events"]), float(row["max_rate"]), int(row["max_categories"])),
            block=BlockPolicy(int(row["block_ttl_s"])),
            band=BandSpec(int(row["batch_s"]), 0, int(row["band_s"])),
            arrival=ArrivalSpec(int(row["arrival_window_s"]), int(row["arrival_slide_s"])),
        )


DEFAULT = RuleSet()
