"""SCD Type 2 specs for the five versioned entities, under the corrected and literal rule sets."""

from dataclasses import dataclass, replace
from datetime import date

from cardwatch import schemas
from cardwatch.functions.text import normalize_card_number, empty_as_null


@dataclass(frozen=True)
class HistorySpec:
    """Rules for versioning one entity's snapshots. The defaults produce a history without gaps or overlaps."""

    entity: str
    source: str
    columns: schemas.Columns
    key: str
    # Attributes whose changes create a new version; None tracks all of them.
    tracked: tuple[str, ...] | None = None
    # Whether comparison is null-safe, so that changes to or from null are detected.
    nulls_differ: bool = True
    # Whether a delete writes a tombstone: an open row with deleted_flg = 1.
    tombstones: bool = True
    # Whether a deleted key can be reinserted, and whether that closes its tombstone.
    keys_return: bool = True
    return_closes_tombstone: bool = True
    # Seconds between the end of a closed version and the load that closes it.
    gap_seconds: int = 1
    # If set, rows are inserted and deleted in groups: only the presence of this column's value is compared.
    group: str | None = None
    # Dates whose snapshot may be incomplete, so missing keys are not treated as deletes.
    partial_days: frozenset[date] = frozenset()

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    def cleaned(self, column: str) -> str:
        """Return SQL normalizing a column for comparison: strip spaces from card numbers, map empty strings to null."""
        if column == "card_num":
            return normalize_card_number(column)
        return empty_as_null(column) if self.columns.get(column) == "string" else column


CLIENTS = HistorySpec("clients", "client_snapshots", schemas.CLIENT_SCHEMA, "client_id")
CARDS = HistorySpec("cards", "card_snapshots", schemas.CARD_SCHEMA, "card_num")
ACCOUNTS = HistorySpec(
    "accounts", "account_snapshots", schemas.ACCOUNT_SCHEMA, "account"
)
TERMINALS = HistorySpec(
    "terminals", "terminal_snapshots", schemas.TERMINAL_SCHEMA, "terminal_id"
)
BLACKLIST = HistorySpec(
    "blacklist",
    "blacklist_snapshots",
    schemas.BLACKLIST_ENTRY_SCHEMA,
    "passport_num",
    tombstones=False,
)

CORRECTED_SPECS = {
    spec.entity: spec for spec in (CLIENTS, CARDS, ACCOUNTS, TERMINALS, BLACKLIST)
}

# The literal rules close a version 0.001 days early and track only these client columns.
LITERAL_GAP_SECONDS = 86
LITERAL_CLIENT_COLUMNS = (
    "last_name",
    "first_name",
    "passport_num",
    "passport_valid_to",
    "phone",
)


def _make_literal_spec(spec: HistorySpec, **overrides) -> HistorySpec:
    common_overrides = {
        "nulls_differ": False,
        "return_closes_tombstone": False,
        "gap_seconds": LITERAL_GAP_SECONDS,
    }
    return replace(spec, **common_overrides, **overrides)


LITERAL_SPECS = {
    "clients": _make_literal_spec(CLIENTS, tracked=LITERAL_CLIENT_COLUMNS),
    "cards": _make_literal_spec(CARDS),
    "accounts": _make_literal_spec(ACCOUNTS, group="client"),
    "terminals": _make_literal_spec(TERMINALS, tracked=(), keys_return=False),
    "blacklist": _make_literal_spec(BLACKLIST, tracked=(), keys_return=False),
}
