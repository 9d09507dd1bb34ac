"""Settings shared by the jobs: rule inputs, expected schemas and the feeds' load window."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Currency codes the transactions currency rule accepts (compared after upper-casing).
ALLOWED_CURRENCIES: tuple[str, ...] = ("USD", "EUR", "GBP", "INR", "JPY")

# Field texts read as missing in landed CSV files.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "null", "NaN", "-nan", "#N/A", "None", "<NA>",
)

# Standardized column names each landed dataset is expected to carry, in order.
EXPECTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "clickstream": ("user_id", "session_id", "page_url", "click_time"),
    "transactions": ("transaction_id", "user_id", "amount", "currency", "txn_time"),
}

# The user id of the shop's monitoring account, which polls health endpoints all day.
MONITORING_USER_ID = 100


@dataclass(frozen=True)
class LoadWindow:
    """The span of days the daily runs cover; the run day defaults to its last day."""

    first_day: date = date(2025, 6, 1)
    last_day: date = date(2025, 9, 30)

    @property
    def end_exclusive(self) -> date:
        from datetime import timedelta

        return self.last_day + timedelta(days=1)


@dataclass(frozen=True)
class RunSettings:
    window: LoadWindow = field(default_factory=LoadWindow)
    allowed_currencies: tuple[str, ...] = ALLOWED_CURRENCIES

    @property
    def run_day(self) -> date:
        return self.window.last_day


DEFAULT_SETTINGS = RunSettings()
