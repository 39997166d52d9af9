"""Parse typed values from CSV string fields.

Invalid input becomes null and never fails a job, with ANSI mode on or off. Each parser validates
the format first because Spark's casts are more lenient, accepting ``NaN``, ``1d`` or a tab.
"""

_DATE_PATTERN = r"r'^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}( |\z)'"
_INTEGER_PATTERN = r"r'^ *[+-]?[0-9]+(\.[0-9]*)? *\z'"
_DECIMAL_PATTERN = r"r'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"
_SHORT_DECIMAL_PATTERN = r"r'^-?[0-9]{1,9}\.[0-9]*\z'"
_HHMM_PATTERN = r"r'^([01][0-9]|2[0-3])[0-5][0-9]\z'"


def read_text(text: str) -> str:
    """Return the string unchanged, or null if it is empty."""
    return f"CASE WHEN {text} != '' THEN {text} END"


def read_date(text: str) -> str:
    """Parse a valid month/day/year date from the text before the first space."""
    year = f"right(substring_index({text}, ' ', 1), 4)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    iso_date = f"concat({year}, '-', {month_and_day})"
    return (
        f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({iso_date} AS date) END"
    )


def read_int(text: str, sql_type: str = "int") -> str:
    """Parse an integer that fits ``sql_type``, truncating any fraction (``12.7`` becomes 12)."""
    int_part = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({int_part} AS {sql_type}) END"


def read_bigint(text: str) -> str:
    """Parse a 64-bit integer, such as a report number."""
    return read_int(text, "bigint")


def read_double(text: str) -> str:
    """Parse a finite double. Typical short decimals cannot overflow, so they skip that check."""
    value = f"try_cast({text} AS double)"
    return (
        f"CASE WHEN {text} RLIKE {_SHORT_DECIMAL_PATTERN} THEN {value} "
        f"WHEN {text} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf') THEN {value} END"
    )


def read_dollars(text: str) -> str:
    """Parse a currency string such as ``$45,250`` into whole dollars."""
    return read_int(f"translate({text}, '$,', '')")


def read_zip(text: str) -> str:
    """Extract the ZIP code from a value such as ``00134`` or ``00134-2040``.

    The result is the untrimmed text before the first hyphen.
    """
    return read_text(f"substring_index({text}, '-', 1)")


def read_clock_time(text: str) -> str:
    """Return the string if it is a valid ``HHmm`` time, otherwise null."""
    return f"CASE WHEN {text} RLIKE {_HHMM_PATTERN} THEN {text} END"
