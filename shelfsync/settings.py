"""Deployment settings: warehouses, target account and the entities to sync."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta


def parse_warehouse_codes(setting: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse a sequence or comma-separated string of codes. An empty result means all warehouses."""
    codes = setting.split(",") if isinstance(setting, str) else setting or ()
    return tuple(code.strip() for code in codes if code.strip())


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a timestamp to UTC, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@dataclass(frozen=True)
class Settings:
    """Settings for a single run.

    Attributes:
        run_time: Used as the current time throughout, and identifies the run. Restarting a job
            with the same run time and store resumes that run.
        warehouses: The warehouses whose stock and purchases are included; empty means all.
        echo_marker: Text that identifies purchase orders originating in the target.
        account_id: The merchant's account in the target system.
        coupling_id: The connection within that account.
        start_date: The ISO 8601 time from which a stream without a bookmark is read.
        end_date: The ISO 8601 time up to which streams are read.
        sync_buy_orders: Also covers buy order lines and receipts.
        resend_late_lines: Whether to update an already sent sell order, with its lines, when its
            detail arrives late, even if the header is unchanged.
        keep_credentials: Whether platform tables keep credentials and connector settings.
        foreign_files: Whether streams are CSV or Parquet files from an external extractor rather
            than tables with the declared schema. Such files are located by name and conformed.
        legacy_id_column: The name of the target ID column in legacy CSV snapshots.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    warehouses: str | Sequence[str] = ()
    echo_marker: str = "restockbot"
    account_id: int | None = None
    coupling_id: int | None = None
    start_date: str | None = None
    end_date: str | None = None
    sync_products: bool = True
    sync_suppliers: bool = True
    sync_supplier_products: bool = True
    sync_sell_orders: bool = True
    sync_buy_orders: bool = True
    resend_late_lines: bool = False
    keep_credentials: bool = False
    foreign_files: bool = False
    legacy_id_column: str = "target_id"

    def __post_init__(self) -> None:
        if not self.echo_marker:
            raise ValueError(
                "An empty echo_marker would hold back every purchase order."
            )
        for name in ("start_date", "end_date"):
            if bound := getattr(self, name):
                object.__setattr__(
                    self, name, datetime.fromisoformat(bound).isoformat()
                )
        object.__setattr__(
            self, "run_time", as_utc(self.run_time).replace(microsecond=0)
        )
        object.__setattr__(self, "warehouses", parse_warehouse_codes(self.warehouses))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        return cls(**json.loads(text))

    @property
    def run_id(self) -> str:
        return self.run_time.strftime("%Y%m%dT%H%M%SZ")

    def monday(self, weeks_back: int) -> date:
        """Return the Monday ``weeks_back`` weeks before the week of the run."""
        run_date = self.run_time.date()
        return run_date - timedelta(days=run_date.weekday(), weeks=weeks_back)


# Settings for the example merchant in the README.
EXAMPLE_SETTINGS = Settings(
    run_time=datetime(2025, 7, 14, tzinfo=UTC),
    warehouses="MAIN, NORTH,SOUTH",
    account_id=4100,
    coupling_id=77,
    end_date="2025-06-30T12:00:00Z",
)

# Default for jobs run without settings. Its run time is fixed, so a named store rejects it.
TRIAL_SETTINGS = replace(EXAMPLE_SETTINGS)
