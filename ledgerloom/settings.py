"""Settings that vary by ledger or by run: column names, segment and date range."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LedgerColumns:
    """Source column names for the seven ledger fields that the vendor summary needs."""

    date: str = "txn_date"
    amount: str = "amount"
    account: str = "gl_account"
    type: str = "txn_type"
    vendor: str = "vendor_name"
    merch_type: str = "merch_type"
    category: str = "category"

    @property
    def names(self) -> tuple[str, ...]:
        return astuple(self)


TABLE_COLUMNS = LedgerColumns()

# The headers of the seven fields in extract files and spreadsheets.
FILE_HEADERS = LedgerColumns(
    "Date", "Amount", "Account", "Type", "Name", "merchType", "Category"
)

CORE_FIELDS = TABLE_COLUMNS.names
FIELD_TO_HEADER = dict(zip(CORE_FIELDS, FILE_HEADERS.names))


@dataclass(frozen=True)
class Segment:
    """A business segment, matched exactly on merch type and case-insensitively on category."""

    merch_type: str = "Merch"
    category: str = "Home Services"


DEFAULT_SEGMENT = Segment()

_DATE_BOUND_FORMATS = [
    date_fmt + time_fmt
    for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
    for time_fmt in ("", " %H:%M", " %H:%M:%S")
]


def parse_date_argument(value: str | date | None) -> date:
    """Parse a date argument, dropping any time of day. Raises ValueError if it can't be parsed."""
    if isinstance(value, date):
        value = value.isoformat()
    text = value.strip() if isinstance(value, str) else ""
    for fmt in _DATE_BOUND_FORMATS:
        try:
            return datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    try:
        return datetime.fromisoformat(text).date()
    except ValueError:
        raise ValueError(f"{value!r} is not a readable date") from None


@dataclass(frozen=True, init=False)
class DateRange:
    """A range of whole days from `start` to `end`, inclusive."""

    start: date
    end: date

    def __init__(self, start: str | date, end: str | date) -> None:
        object.__setattr__(self, "start", parse_date_argument(start))
        object.__setattr__(self, "end", parse_date_argument(end))
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    def holds(self, date_col: str = "txn_day") -> Column:
        """Return a predicate that is true where `date_col` falls within the range."""
        return F.expr(
            f"`{date_col}` >= DATE '{self.start}' AND `{date_col}` <= DATE '{self.end}'"
        )
