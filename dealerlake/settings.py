"""Run parameters shared by the jobs.

No operator reads the clock: load time, the as-of date of receivable status
and the company identity are parameters, so a rerun reproduces its output.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from dealerlake.functions.rules import DEFAULT_BRAND_RULES, DEFAULT_VEHICLE_STATES, BrandRule


@dataclass(frozen=True)
class RunSettings:
    loaded_at: datetime = datetime(2025, 7, 1, 6, 0, 0)
    as_of: date = date(2025, 7, 1)
    # An invented company identity; set per deployment.
    company_tax_id: str = "11111111-1"
    default_plant: str = "1010"
    dealer_code: str = "DEALER_CL"
    brand: str = "JD"
    # Cursor used by the change-driven and late-change refreshes.
    change_cursor: date = date(2025, 1, 1)
    # Split date of the two-window replay check.
    replay_split: date = date(2024, 7, 1)
    # Payload size accepted by the partner API per request.
    batch_size: int = 500
    # Classification rules; ``dealerlake.sources.files`` reads both from CSV.
    brand_rules: tuple[BrandRule, ...] = DEFAULT_BRAND_RULES
    vehicle_states: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_VEHICLE_STATES))


DEFAULT_SETTINGS = RunSettings()
