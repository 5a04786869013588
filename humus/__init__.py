"""humus: fleet-scale analytics for staged-process sensor telemetry on Apache Spark.

Sensor nodes on compost piles report temperature, moisture and gas.  This package
turns their raw ticks and posted payloads into validated readings, detects each
device's process phase with restarting sequential probability ratio tests, scores
health and raises alerts, maintains hourly, daily and per-phase rollups, trains
decision trees on derived features and replays the web gate's request rules, in
batch or as Structured Streaming queries.
"""

from humus.profile import DEFAULT_POLICY, DEFAULT_PROFILE, GatePolicy, Profile

__all__ = ["DEFAULT_POLICY", "DEFAULT_PROFILE", "GatePolicy", "Profile"]
