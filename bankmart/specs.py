"""Per-table load specifications and the default configuration of the four sources."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

MERGE = "merge"
REPLACE = "replace"


@dataclass(frozen=True)
class TableSpec:
    """How one source table is loaded into the raw layer.

    ``merge_strategy`` is ``"replace"`` (raw becomes a full extract) or anything
    else, which upserts by ``primary_key``. Incremental loading needs both
    ``incremental`` and ``timestamp_column``; rows at or before the raw table's
    high-water mark are then skipped. ``date_formats`` holds (column, form) pairs
    of further text forms of date columns, such as ``dd/MM/yyyy HH:mm``. Rows up to
    ``look_back`` older than the mark are loaded, too, for sources that deliver late.
    """

    name: str
    primary_key: str | None = None
    date_columns: tuple[str, ...] = ()
    incremental: bool = False
    timestamp_column: str | None = None
    merge_strategy: str = MERGE
    rowcount_warning_pct: float = 30.0
    required_columns: tuple[str, ...] = ()
    business_rules: tuple[str, ...] = field(default=())
    date_formats: tuple[tuple[str, str], ...] = ()
    look_back: timedelta = timedelta(0)

    @property
    def uses_mark(self) -> bool:
        return bool(self.incremental and self.timestamp_column)

    @property
    def replaces(self) -> bool:
        return self.merge_strategy == REPLACE


# Required column names of each source table, in the order the tables declare them.
USERS_COLUMNS = ("id", "name", "email", "created_at")
LOANS_COLUMNS = ("id", "user_id", "amount", "status", "interest_rate", "created_at")
INVESTMENTS_COLUMNS = ("id", "user_id", "type", "amount", "date_invested")
CARD_COLUMNS = ("id", "user_id", "amount", "category", "transaction_date")

#: Loan statuses the business rule accepts, compared exactly.
LOAN_STATUSES = ("active", "paid", "defaulted")

#: Default specs of the daily load, in load order.
DEFAULT_SPECS: tuple[TableSpec, ...] = (
    TableSpec("users", "id", ("created_at",), True, "created_at", MERGE, 30.0, USERS_COLUMNS),
    TableSpec("loans", "id", ("created_at",), True, "created_at", MERGE, 30.0, LOANS_COLUMNS,
              ("status IN ('active', 'paid', 'defaulted')",)),
    TableSpec("investments", "id", ("date_invested",), True, "date_invested", MERGE, 30.0,
              INVESTMENTS_COLUMNS),
    TableSpec("card_transactions", "id", ("transaction_date",), True, "transaction_date", MERGE,
              30.0, CARD_COLUMNS),
)


def spec_for(name: str, specs=DEFAULT_SPECS) -> TableSpec:
    for spec in specs:
        if spec.name == name:
            return spec
    raise KeyError(f"no load spec for table {name!r}")
