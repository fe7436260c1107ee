"""clickguard: bot detection for advertising click logs, built on Spark.

Raw ``click``/``view`` events are cleaned and parsed, grouped per IP address over
time windows, judged by configurable rules, stored with their verdicts, and fed
to an expiring blocklist. The same DataFrame operators serve bounded tables and
Structured Streaming sources.
"""

from clickguard.config import (
    ArrivalSpec,
    BandSpec,
    BlockPolicy,
    Limits,
    RuleSet,
    WindowSpec,
)

__all__ = ["ArrivalSpec", "BandSpec", "BlockPolicy", "Limits", "RuleSet", "WindowSpec"]
