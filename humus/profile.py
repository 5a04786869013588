"""Process profile: the phases of a staged process and the detector's parameters.

Every operator that needs phase ranges, test hypotheses, thresholds or health
weights takes a ``Profile``.  The default describes a composting pile in six
phases; another staged process can supply its own profile and reuse the same
operators unchanged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

SENSORS = ("temperature", "moisture", "gas")


@dataclass(frozen=True)
class Phase:
    code: int
    name: str
    # Optimal range per sensor, (lo, hi), in the order of SENSORS.
    ranges: tuple[tuple[float, float], tuple[float, float], tuple[float, float]]


@dataclass(frozen=True)
class Hypothesis:
    sensor: str
    phase: int
    mu0: float
    mu1: float
    sigma: float


# Default composting phases: code, name, and optimal ranges for temperature (°C),
# moisture (%) and gas (ppm).
DEFAULT_PHASES = (
    Phase(0, "Mesophilik Awal", ((18, 40), (60, 85), (30, 110))),
    Phase(1, "Termofilik Aktif", ((38, 68), (42, 72), (80, 290))),
    Phase(2, "Puncak Dekomposisi", ((50, 72), (32, 56), (250, 620))),
    Phase(3, "Pendinginan", ((26, 60), (36, 56), (100, 510))),
    Phase(4, "Maturasi", ((23, 37), (36, 55), (45, 170))),
    Phase(5, "Kompos Matang", ((18, 30), (33, 52), (18, 95))),
)

# Default sequential-test hypotheses (mu0, mu1, sigma) per sensor, for phases 0-5.
DEFAULT_HYPOTHESES = {
    "temperature": ((22, 35, 5), (35, 55, 8), (55, 65, 6), (65, 38, 9), (38, 29, 5), (29, 23, 3)),
    "moisture": ((68, 58, 6), (58, 44, 7), (44, 38, 5), (38, 44, 5), (44, 42, 4), (42, 38, 3)),
    "gas": ((55, 120, 30), (120, 250, 50), (250, 450, 70), (450, 200, 80), (200, 90, 45), (90, 50, 22)),
}

# Width over which the range membership of the phase likelihood falls from 1 to 0,
# per sensor: temperature 8 °C, moisture 10 %, gas 40 ppm.
DEFAULT_LIKELIHOOD_MARGINS = (8.0, 10.0, 40.0)

# Health index weights for temperature, moisture and gas.
DEFAULT_HEALTH_WEIGHTS = (0.40, 0.35, 0.25)


@dataclass(frozen=True)
class Profile:
    phases: tuple[Phase, ...] = DEFAULT_PHASES
    hypotheses: dict = field(default_factory=lambda: DEFAULT_HYPOTHESES)
    alpha: float = 0.05
    beta: float = 0.10
    likelihood_margins: tuple[float, float, float] = DEFAULT_LIKELIHOOD_MARGINS
    health_weights: tuple[float, float, float] = DEFAULT_HEALTH_WEIGHTS
    # Prior score of a phase before its three test states are added.
    prior_base: float = 0.3
    # Weight of each sensor's sigmoid in the prior score.
    prior_gain: float = 1.2
    # Added to each likelihood before fusing it with the prior.
    likelihood_floor: float = 0.05
    # Health score margin is health_span_factor * (hi - lo) + health_margin_offset.
    health_span_factor: float = 0.25
    health_margin_offset: float = 1.0
    # Optional overrides of the derived Wald thresholds.
    threshold_a_override: float | None = None
    threshold_b_override: float | None = None

    @property
    def n_phases(self) -> int:
        return len(self.phases)

    @property
    def threshold_a(self) -> float:
        """Upper Wald threshold ln((1 - beta) / alpha)."""
        if self.threshold_a_override is not None:
            return self.threshold_a_override
        return math.log((1 - self.beta) / self.alpha)

    @property
    def threshold_b(self) -> float:
        """Lower Wald threshold ln(beta / (1 - alpha))."""
        if self.threshold_b_override is not None:
            return self.threshold_b_override
        return math.log(self.beta / (1 - self.alpha))

    def hypothesis_list(self) -> list[Hypothesis]:
        """All hypotheses, sensor-major: index = sensor_index * n_phases + phase."""
        out = []
        for sensor in SENSORS:
            for phase, (mu0, mu1, sigma) in enumerate(self.hypotheses[sensor]):
                out.append(Hypothesis(sensor, phase, float(mu0), float(mu1), float(sigma)))
        return out

    def phase_name(self, code: int) -> str:
        return self.phases[code].name


DEFAULT_PROFILE = Profile()


@dataclass(frozen=True)
class GatePolicy:
    """Rules of the web gate that guards the telemetry endpoints."""

    per_minute: int = 30
    per_hour: int = 200
    post_per_minute: int = 10
    # Above this many requests in one minute the address is also blocked.
    abuse_per_minute: int = 90
    abuse_block_minutes: int = 30
    honeypot_block_minutes: int = 1440
    brute_force_failures: int = 5
    brute_force_block_minutes: int = 30
    max_body_bytes: int = 8192
    # Trap paths that only scanners request, matched as case-insensitive substrings.
    traps: tuple[str, ...] = (
        "/wp-admin", "/wp-login", "/admin", "/phpMyAdmin", "/.env", "/config.ini",
        "/backup", "/.git", "/shell", "/cmd", "/xmlrpc.php", "/api/v1",
    )
    # Allowed user-agent substrings; the empty pattern admits every agent.
    agent_patterns: tuple[str, ...] = ("",)
    allowed_methods: tuple[str, ...] = ("GET", "POST", "DELETE", "OPTIONS", "HEAD")
    # Idle per-address state may be dropped after this long without requests.
    idle_expiry_minutes: int = 120
    check_keys: bool = False


DEFAULT_POLICY = GatePolicy()
