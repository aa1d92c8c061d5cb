"""ASCII case folding, host and URL extraction, and JSON string escaping."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Java matches an enumerated character class about twice as fast as one that uses ranges.
_HOST_PATTERN = f"://([{ascii_letters}{digits}.-]*)"

# A scheme followed by printable ASCII, excluding quotes and angle brackets.
_URL_PATTERN = r"(?i)https?://[\x21-\x7e&&[^\x22\x27<>]]+"


def ascii_lower(text: str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translate_sql = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(
        f"if(char_length({text}) = octet_length({text}), lower({text}), {translate_sql})"
    )


def host_of(source: str) -> Column:
    """Extract the lowercased host after the first ``://``, or null if there is none.

    Sources are often not valid URLs, so this is more lenient than ``parse_url``.
    """
    return expr(f"nullif(lower(regexp_extract({source}, '{_HOST_PATTERN}', 1)), '')")


def extract_urls(content: str) -> Column:
    """Extract all HTTP(S) URLs from a binary value, in order. Decoding as Latin-1 maps each byte to one character."""
    return expr(
        f"regexp_extract_all(decode({content}, 'ISO-8859-1'), r'{_URL_PATTERN}', 0)"
    )


def ascii_json_string(text: str) -> Column:
    """Encode text as a quoted, ASCII-only JSON string, which ``to_json`` cannot produce."""
    return expr(rf"""
        concat('"', array_join(transform(
            regexp_extract_all(hex(encode({text}, 'UTF-16BE')), '....', 0),
            unit -> CASE
                WHEN unit = '0008' THEN '\\b'
                WHEN unit = '0009' THEN '\\t'
                WHEN unit = '000A' THEN '\\n'
                WHEN unit = '000C' THEN '\\f'
                WHEN unit = '000D' THEN '\\r'
                WHEN unit = '0022' THEN '\\"'
                WHEN unit = '005C' THEN '\\\\'
                WHEN unit BETWEEN '0020' AND '007E' THEN chr(CAST(conv(unit, 16, 10) AS INT))
                ELSE concat('\\', 'u', lower(unit))
            END), ''), '"')
        """)
