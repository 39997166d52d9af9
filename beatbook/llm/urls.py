"""SQL expression builders for parsing URLs and HTML pages."""

import string

from beatbook.functions import let

# Second-level labels used under country-code TLDs, such as "co" in example.co.uk.
SECOND_LEVEL_WORDS = ("ac", "co", "com", "edu", "gov", "net", "org")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_host(url: str) -> str:
    """Extract the lowercased host (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')")


def extract_path(url: str) -> str:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no ``://``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)')"


def extract_query(url: str) -> str:
    """Extract the query string (after ``?``, up to ``#``); empty if absent."""
    return f"regexp_extract(coalesce({url}, ''), '://[^?#]*[?]?([^#]*)')"


def normalize_host(host: str) -> str:
    """Strip the user info, port and trailing dot from a host."""
    return f"regexp_replace({host}, '^.*@|[.]?(:[0-9]*)?$', '')"


def extract_domain(host: str) -> str:
    """Extract a normalized host's domain: the last two labels, or three for suffixes like co.uk."""
    country_suffix_pattern = f"[.]({'|'.join(SECOND_LEVEL_WORDS)})[.][a-z]{{2}}$"
    num_labels = f"IF(name RLIKE '{country_suffix_pattern}', 3, 2)"
    return let("name", host, f"substring_index(name, '.', -{num_labels})")


def extract_tld(host: str) -> str:
    """Extract a normalized host's top-level domain; empty for a single-label host."""
    return f"regexp_extract({host}, '[.]([^.]+)$')"


def extract_visible_text(html: str) -> str:
    """Replace scripts, styles, comments, tags and character references in HTML with spaces."""
    markup_pattern = (
        r"<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,10};"
    )
    return f"regexp_replace({html}, r'(?is){markup_pattern}', ' ')"


def extract_declared_language(html: str) -> str:
    """Extract the ``lang`` attribute of the ``<html>`` element; empty if absent."""
    lang_pattern = r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\x22\x27]?([a-z0-9_-]+)"
    return f"regexp_extract({html}, r'{lang_pattern}')"
