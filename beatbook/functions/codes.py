"""Lookups and predicates for the coded fields of an incident report."""

# The records system's descent codes and their published labels.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Start (inclusive) and end (exclusive) of each day part as HHmm; all other times are night.
DAYTIME_PARTS = {
    "morning": ("0500", "1200"),
    "afternoon": ("1200", "1700"),
    "evening": ("1700", "2100"),
}
DAY_PARTS = (*DAYTIME_PARTS, "night")

STREET = "STREET"


def descent_label(code: str = "vict_descent") -> str:
    """Map a descent code to its label; unmapped codes and nulls pass through unchanged."""
    map_entries = ", ".join(
        f"'{key}', '{label}'" for key, label in DESCENT_LABELS.items()
    )
    return f"coalesce(try_element_at(map({map_entries}), {code}), {code})"


def has_descent(code: str = "vict_descent") -> str:
    """Check whether the descent code is non-empty, even if it has no label."""
    return f"({code} != '')"


def is_listed_descent(code: str = "vict_descent") -> str:
    """Check whether the descent code is in ``DESCENT_LABELS``."""
    return f"{code} IN {tuple(DESCENT_LABELS)}"


def day_part(time: str = "time_occ") -> str:
    """Bucket a time into a day part.

    Times are compared as strings, so an unpadded ``930`` maps to night. Null also maps to night.
    """
    when_clauses = " ".join(
        f"WHEN {time} >= '{start}' AND {time} < '{end}' THEN '{part}'"
        for part, (start, end) in DAYTIME_PARTS.items()
    )
    return f"CASE {when_clauses} ELSE 'night' END"


def is_night_time(time: str = "time_occ") -> str:
    """Check whether the time falls outside all ``DAYTIME_PARTS`` ranges."""
    return f"({day_part(time)} = 'night')"


def is_street(premises: str = "premis_desc") -> str:
    """Check whether the premises description is exactly ``STREET``."""
    return f"({premises} = '{STREET}')"


def is_firearm(weapon_code: str = "weapon_used_cd") -> str:
    """Check whether the weapon code denotes a firearm: three characters starting with ``1``."""
    return f"(startswith({weapon_code}, '1') AND length({weapon_code}) = 3)"


def method_codes(codes: str = "mocodes") -> str:
    """Split space-separated codes into a sorted, deduplicated array."""
    return f"sort_array(array_distinct(array_remove(split({codes}, ' '), '')))"


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> str:
    """Check for a valid north latitude and west longitude, excluding the (0, 0) placeholder."""
    return f"({lat} > 0 AND {lat} <= 90 AND {lon} >= -180 AND {lon} < 0)"
