"""SQL expressions for cleaning and concatenating strings. Comparisons are always exact, by code point."""

# An optional minus, up to 16 digits, then optionally a comma or point with one or two digits.
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}([.,][0-9]{1,2})?\z"

NAME_PARTS = ("last_name", "first_name", "patronymic")


def empty_as_null(expr: str) -> str:
    return f"nullif({expr}, '')"


def normalize_card_number(expr: str) -> str:
    """Remove spaces from a card number, returning null if the result is empty."""
    return empty_as_null(f"replace({expr}, ' ', '')")


def is_amount(expr: str) -> str:
    return f"{expr} RLIKE r'{AMOUNT_PATTERN}'"


def normalize_decimal_separator(expr: str) -> str:
    return f"replace({expr}, ',', '.')"


def full_name() -> str:
    """Concatenate last name, first name and patronymic, skipping nulls."""
    return f"concat_ws(' ', {', '.join(NAME_PARTS)})"


def padded_full_name() -> str:
    """Concatenate the name parts, keeping both spaces even if a part is null, to match the literal rules."""
    return " || ' ' || ".join(f"coalesce({part}, '')" for part in NAME_PARTS)
