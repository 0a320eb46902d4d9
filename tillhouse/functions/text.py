"""SQL expression helpers for identifiers, strings and keys."""

from collections.abc import Iterable

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """Quote and escape a Python string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote_name, names))


def is_filled(text: str) -> str:
    """Check that a string is not null, empty or all spaces. The result is never null."""
    return f"({text} IS NOT NULL AND trim({text}) <> '')"


def proper_case(text: str) -> str:
    """Trim and title-case space-delimited words: " o'BRIEN jr" becomes "O'brien Jr"."""
    return f"initcap(trim({text}))"


def compose_key(*parts: str) -> str:
    """Build a hyphen-separated composite key. Null parts are skipped, so it is never null."""
    string_parts = ", ".join(f"cast({part} AS string)" for part in parts)
    return f"concat_ws('-', {string_parts})"


def parse_int(text: str) -> str:
    """Parse an optionally signed integer, ignoring outer whitespace. Invalid input yields null."""
    return rf"try_cast(regexp_extract({text}, r'\A\s*([+-]?[0-9]+)\s*\z', 1) AS int)"


def distinct_words(text: str) -> str:
    """Split a string on spaces into a sorted array of distinct lowercase tokens."""
    return f"sort_array(array_distinct(array_remove(split(lower({text}), ' '), '')))"


def word_sequence(text: str) -> str:
    """Tokenize a string into lowercase runs of letters, digits and apostrophes, in order."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}\x27]+', 0)"


def plain_letters(text: str) -> str:
    """Lowercase a string, strip common Latin accents and remove non-letter characters."""
    unaccented = f"translate(lower({text}), '{_ACCENTED}', '{_UNACCENTED}')"
    return rf"regexp_replace({unaccented}, r'\P{{L}}', '')"
