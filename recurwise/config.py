"""Business thresholds used by the marts, in one frozen place.

The defaults are the metric definitions the marts are specified with; callers
can pass a modified copy (``dataclasses.replace``) to any operator that reads it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Thresholds:
    # Renewal exposure: ARR whose renewal falls within this many days.
    exposure_days: int = 90
    # Renewal windows: (upper bound in days, label), first match wins;
    # anything above the last bound (or unknown) gets `renewal_tail_label`.
    renewal_windows: tuple[tuple[int, str], ...] = (
        (30, "0-30 days"),
        (60, "31-60 days"),
        (90, "61-90 days"),
        (180, "91-180 days"),
    )
    renewal_tail_label: str = "181+ days"
    # Intervention flag: any one of these raises it.
    low_utilization: Decimal = Decimal("0.45")
    low_adoption: Decimal = Decimal("0.4")
    low_csat: Decimal = Decimal("72")
    high_tickets: int = 8
    # Activation: active with utilization at or above this, within this offset.
    activation_utilization: Decimal = Decimal("0.55")
    activation_max_offset: int = 2
    # Risk score weights.
    risk_seat_loss_weight: Decimal = Decimal("0.45")
    risk_ticket_weight: Decimal = Decimal("0.9")
    risk_high_ticket_weight: Decimal = Decimal("1.8")
    risk_csat_weight: Decimal = Decimal("1.2")
    risk_renewal_points: Decimal = Decimal("18")
    risk_low_utilization_points: Decimal = Decimal("14")


DEFAULT = Thresholds()
