"""String expressions for normalising email addresses and names and formatting export fields."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed on export: U+0009 to U+000D, Unicode separators and the byte order mark.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

_WORD_SPLIT_PATTERN = r"[\p{L}\p{N}]+ *|[^\p{L}\p{N}]+"
_STARTS_WORD = r"^[\p{L}\p{N}]"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'"([^"]*+(?:""[^"]*+)*+)"'


def lower(text: Column) -> Column:
    """Lowercase using Unicode's default rules. The built-in `lower` depends on the system locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper(text: Column) -> Column:
    """Uppercase using Unicode's default rules."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_with_wildcards(text: Column, pattern: str) -> Column:
    """Check whether the text contains `pattern`, where `_` matches any single character.

    Spark evaluates the equivalent LIKE as a backtracking regex. Substring checks short-circuit it
    for nearly every row at a fraction of the cost.
    """
    literals = pattern.split("_")
    regex = "(?s)" + ".".join(map(re.escape, literals))
    return text.contains(pattern) | (
        text.contains(max(literals, key=len)) & text.rlike(regex)
    )


def is_email(text: Column) -> Column:
    """Check whether the text contains `@`, the only validation applied to addresses."""
    return text.contains("@")


def normalize_email(email: Column) -> Column:
    """Normalise an email for audience selection: lowercase it and trim ASCII spaces only."""
    return lower(F.trim(email))


def export_address(email: Column) -> Column:
    """Format an email for export: lowercase it, trim all whitespace and replace null with ''."""
    return null_to_empty(lower(strip(email)))


def format_greeting(text: Column) -> Column:
    """Format a greeting for export: trim whitespace and replace null with ''."""
    return null_to_empty(strip(text))


def domain_of(address: Column) -> Column:
    """Extract the domain (everything after the last `@`)."""
    return F.substring_index(address, "@", -1)


def mailbox_of(address: Column) -> Column:
    """Extract the local part (everything before the last `@`)."""
    return F.left(address, F.length(address) - F.length(domain_of(address)) - 1)


def title_case(name: Column) -> Column:
    """Capitalise each Unicode alphanumeric token: `ana-MARIA` becomes `Ana-Maria`.

    Spark's `initcap` treats only spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            upper(F.substring(token, 1, 1)), lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(_STARTS_WORD), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(name, F.lit(_WORD_SPLIT_PATTERN), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def greeting(name: Column) -> Column:
    """Build the email greeting: the title-cased name plus '; '. Null and '' pass through."""
    return F.concat(title_case(name), F.when(name == "", "").otherwise("; "))


def send_token(run_date: Column, display_name: Column) -> Column:
    """Return the MD5 token that links endpoints to a segment's send on a given run date."""
    return F.md5(F.concat(run_date.cast("string"), F.lit("|"), display_name))


def format_csv_record(fields: Iterable[Column]) -> Column:
    """Serialise non-null fields as a CSV record: all quoted, inner quotes doubled, no newline."""
    escaped = [F.replace(field, F.lit('"'), F.lit('""')) for field in fields]
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"'))


def parse_csv_record(record: Column, n_fields: int) -> Column:
    """Parse `format_csv_record` output; return null unless it has exactly `n_fields` quoted fields.

    `from_csv` is too permissive: it accepts unquoted fields, stray quotes and a truncated last field.
    """
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{n_fields - 1}}}\z"
    )
    escaped = F.regexp_extract_all(record, F.lit(_CSV_FIELD), 1)
    return F.when(
        is_well_formed,
        F.transform(escaped, lambda field: F.replace(field, F.lit('""'), F.lit('"'))),
    )
