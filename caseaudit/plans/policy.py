"""The audit policy: period, roster roles, quotas, threshold, target and seed.

The stage order and quotas follow the monthly audit procedure of the claims department:

=============  =======================  =======  =======
stage          pool                     regular  medical
=============  =======================  =======  =======
fast_track     self-approved payouts    2        2
refusal        refused components       2        1
second_hand    two-person payouts       1        0
approval       payouts one approved     rest     0
medical        independent opinions     0        2
top_up         union of the pools       rest     rest
=============  =======================  =======  =======

"rest" is the target (five cases) minus the cases drawn so far.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

from caseaudit.functions.columns import month_end, month_start, months_of_period

# Stage names in drawing order; the first five are also the candidate categories.
STAGES = ("fast_track", "refusal", "second_hand", "approval", "medical", "top_up")
CATEGORIES = STAGES[:5]
REGULAR, MEDICAL = "regular", "medical"


@dataclass(frozen=True)
class AuditPolicy:
    period_start: _dt.date = _dt.date(2018, 1, 1)
    period_end: _dt.date = _dt.date(2019, 12, 31)
    threshold: Decimal = Decimal("10000.00")
    target: int = 5
    seed: int = 42
    # Fixed quotas per role; the approval stage fills up to the target for regular employees.
    fixed_quotas: dict = field(
        default_factory=lambda: {
            REGULAR: {"fast_track": 2, "refusal": 2, "second_hand": 1, "medical": 0},
            MEDICAL: {"fast_track": 2, "refusal": 1, "second_hand": 0, "medical": 2},
        }
    )
    # Roles whose approval stage fills the gap left by the fixed stages.
    approval_fill_roles: tuple = (REGULAR,)
    # Candidate categories of each role's top-up pool.
    fallback_categories: dict = field(
        default_factory=lambda: {
            REGULAR: ("approval", "second_hand", "fast_track", "refusal"),
            MEDICAL: ("approval", "second_hand", "fast_track", "refusal", "medical"),
        }
    )

    @property
    def months(self) -> list[int]:
        return months_of_period(self.period_start, self.period_end)

    def for_month(self, month: int) -> "AuditPolicy":
        """The same policy restricted to one calendar month (yyyyMM)."""
        return replace(self, period_start=month_start(month), period_end=month_end(month))

    def with_seed(self, seed: int) -> "AuditPolicy":
        return replace(self, seed=seed)

    def stage_categories(self, role: str) -> tuple[str, ...]:
        """Categories drawn by a stage of their own for this role (quota possibly > 0)."""
        quotas = self.fixed_quotas[role]
        cats = [c for c in CATEGORIES if c != "approval" and quotas.get(c, 0) > 0]
        if role in self.approval_fill_roles:
            cats.append("approval")
        return tuple(c for c in CATEGORIES if c in cats)
