"""Named presets of the impact chain and other fixed constants."""

from __future__ import annotations

from dataclasses import dataclass

# The 13 social-vulnerability flag columns of the 2022 tract layout, in stored order.
FLAGS_2022 = (
    "F_POV150", "F_UNEMP", "F_HBURD", "F_UNINSUR", "F_AGE65", "F_AGE17", "F_DISABL",
    "F_LIMENG", "F_MUNIT", "F_MOBILE", "F_CROWD", "F_NOVEH", "F_GROUPQ",
)
# The 11 flags of the 2016 layout (F_POV for F_POV150; no F_HBURD, F_UNINSUR).
FLAGS_2016 = (
    "F_POV", "F_UNEMP", "F_AGE65", "F_AGE17", "F_DISABL", "F_LIMENG", "F_MUNIT",
    "F_MOBILE", "F_CROWD", "F_NOVEH", "F_GROUPQ",
)

# Sentinel for a missing tract flag.
MISSING_FLAG = -999

# Forecast horizon of the short-range product, in hourly leads.
SHORT_RANGE_LEADS = 18
# How far back the hourly job looks for a usable cycle, in hours.
CYCLE_LOOKBACK_HOURS = 24


@dataclass(frozen=True)
class Preset:
    """Constants of one variant of the impact chain."""

    name: str
    flags: tuple[str, ...]
    offset: int
    depth_breaks: tuple[float, ...]
    impact_edges: int
    labels: dict[int, str]


# Severity labels of the impact classes.
OPERATIONAL_LABELS = {0: "Low", 1: "Medium", 2: "High", 3: "Very High"}
NOTEBOOK_LABELS = {
    1: "Low Vulnerability",
    2: "Medium Vulnerability",
    3: "High Vulnerability",
    4: "Very High Vulnerability",
}

PRESETS = {
    "operational": Preset("operational", FLAGS_2022, 1, (0.01, 0.4, 0.8, 1.8), 4, OPERATIONAL_LABELS),
    "notebook": Preset("notebook", FLAGS_2022, 0, (0.01, 0.5, 1.0, 2.0), 5, NOTEBOOK_LABELS),
    "notebook_2016": Preset("notebook_2016", FLAGS_2016, 0, (0.01, 0.5, 1.0, 2.0), 5, NOTEBOOK_LABELS),
}


def preset(name: str = "operational") -> Preset:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; choose one of {sorted(PRESETS)}") from None
