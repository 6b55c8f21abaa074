"""Point-in-time joins that enrich operations with the dimension versions active at transaction time.

The small card, account and client dimensions are pre-joined, so operations need two lookup joins
instead of four and are shuffled only when a lookup table is too large to broadcast.

Operations and `histories` (keyed by entity) should be materialized, since the joins check their size and sample them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.operators.intervals import VALIDITY_COLUMNS, join_as_of, join_overlapping
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage

Histories = Mapping[str, DataFrame]

# Maps each entity to its join key and the columns it contributes to the mart.
DIMENSION_JOINS = {
    "terminals": ("terminal", ["terminal_id AS terminal", "terminal_city"]),
    "cards": ("card_num", list(schemas.CARD_SCHEMA)),
    "accounts": ("account", list(schemas.ACCOUNT_SCHEMA)),
    "clients": (
        "client",
        [
            "client_id AS client",
            *(name for name in schemas.CLIENT_SCHEMA if name in schemas.MART_SCHEMA),
        ],
    ),
}

# Output schema of `build_card_holders`.
HOLDER_SCHEMA = (
    schemas.CARD_SCHEMA
    | schemas.ACCOUNT_SCHEMA
    | {
        name: data_type
        for name, data_type in schemas.CLIENT_SCHEMA.items()
        if name in schemas.MART_SCHEMA
    }
    | dict.fromkeys(VALIDITY_COLUMNS, "timestamp_ntz")
    | {"barred": "array<struct<since: timestamp_ntz, until: timestamp_ntz>>"}
)


def build_mart(operations: DataFrame, histories: Histories) -> DataFrame:
    """Build the mart with one row per operation that has an active terminal, card, account and client."""
    return enrich_operations(
        operations, histories["terminals"], build_card_holders(histories)
    )


def build_card_holders(histories: Histories) -> DataFrame:
    """Join each card to its account and client, with one row per interval in which all three are unchanged.

    If `histories` includes the blacklist, add the blacklist periods of the client's passport as `barred`.
    """
    cards, accounts, clients = (
        _get_active_versions(histories[entity], entity)
        for entity in ("cards", "accounts", "clients")
    )
    card_accounts = join_overlapping(cards, accounts, "account", child_id="card_num")
    holders = join_overlapping(card_accounts, clients, "client", child_id="card_num")
    return stage(
        with_blacklist_periods(holders, histories["blacklist"])
        if "blacklist" in histories
        else holders
    )


def with_blacklist_periods(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add `barred`, the periods during which the row's passport is blacklisted, or null if there are none.

    Each period runs from the version's `entry_dt` (or `effective_from` if that is null) to its `effective_to`.
    A passport has at most one version per snapshot, so its periods can safely be collected into one row.
    """
    period_sql = "struct(nvl(CAST(entry_dt AS timestamp_ntz), effective_from) AS since, effective_to AS until)"
    blacklist_periods = blacklist.groupBy("passport_num").agg(
        expr(f"collect_list({period_sql}) AS barred")
    )
    return skew_join(
        df, blacklist_periods, ["passport_num"], "left", salt_by=df.columns
    )


def enrich_operations(
    operations: DataFrame,
    terminals: DataFrame,
    holders: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build the mart from a precomputed `build_card_holders` result, which callers can reuse across batches.

    If given, `like` is sampled for hot card keys instead of `operations`.
    """
    return with_holder(
        with_city(operations, terminals), holders, operations if like is None else like
    )


def with_holder(
    operations_with_city: DataFrame, holders: DataFrame, like: DataFrame
) -> DataFrame:
    """Build the mart from operations that already have `terminal_city`. `like` is sampled for hot card keys."""
    enriched = _join_dimension(operations_with_city, holders, "card_num", like=like)
    return enriched.selectExpr(
        *schemas.MART_SCHEMA, *{"barred"}.intersection(holders.columns)
    )


def with_city(
    operations: DataFrame,
    terminals: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `terminal_city` from the terminal history. `like` is sampled for hot keys instead of `operations`."""
    return _join_dimension(
        operations, _get_active_versions(terminals, "terminals"), "terminal", how, like
    )


def with_city_and_account(operations: DataFrame, histories: Histories) -> DataFrame:
    """Return operations that have an active terminal and card, enriched with `terminal_city` and `account`."""
    cards = _get_active_versions(histories["cards"], "cards")
    return _join_dimension(
        with_city(operations, histories["terminals"]),
        cards,
        "card_num",
        like=operations,
    )


def mark_in_mart(operations: DataFrame, histories: Histories) -> DataFrame:
    """Return all operations with an `in_mart` flag that is true for those `build_mart` keeps."""
    holders = build_card_holders(histories).selectExpr(
        "card_num", *VALIDITY_COLUMNS, "true AS has_holder"
    )
    with_terminals = _join_dimension(
        operations,
        _get_flagged_versions(histories["terminals"], "terminals"),
        "terminal",
        "left",
    )
    enriched = _join_dimension(
        with_terminals, holders, "card_num", "left", like=operations
    )
    return enriched.selectExpr(
        *operations.columns, "(in_terminals AND has_holder) IS TRUE AS in_mart"
    )


def find_unmatched_operations(operations: DataFrame, histories: Histories) -> DataFrame:
    """Return the operations that `build_mart` drops.

    `missing_link` is the first dimension without a match, and `missing_key` is the join key value that was not found.
    Only operations that fail one of the mart's two lookups are joined to each dimension individually.
    """
    unmatched = stage(mark_in_mart(operations, histories).where("NOT in_mart"))
    for entity, (join_key, _) in DIMENSION_JOINS.items():
        unmatched = _join_dimension(
            unmatched,
            _get_flagged_versions(histories[entity], entity),
            join_key,
            "left",
        )
    when_clauses = " ".join(
        f"WHEN in_{entity} IS NULL THEN struct('{entity.removesuffix('s')}' AS missing_link, {join_key} AS missing_key)"
        for entity, (join_key, _) in DIMENSION_JOINS.items()
    )
    return unmatched.selectExpr("*", f"CASE {when_clauses} END AS reason").selectExpr(
        *operations.columns, "reason.*"
    )


def _get_active_versions(history: DataFrame, entity: str) -> DataFrame:
    return history.where("deleted_flg = 0").selectExpr(
        *DIMENSION_JOINS[entity][1], *VALIDITY_COLUMNS
    )


def _get_flagged_versions(history: DataFrame, entity: str) -> DataFrame:
    return _get_active_versions(history, entity).selectExpr("*", f"true AS in_{entity}")


def _join_dimension(
    operations: DataFrame,
    versions: DataFrame,
    join_key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    return join_as_of(
        operations,
        versions,
        join_key,
        "transaction_date",
        how,
        event_id="transaction_id",
        like=like,
    )
