"""The catalog's file types, judged from content with built-in expressions only."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Stored types that say nothing about a file.
UNINFORMATIVE_TYPES = ("", "-", "data")

# Formats that are known by their first bytes, given in hex.
MAGIC_NUMBERS = {
    "ELF": "7F454C46",
    "Zip": "504B0304",
    "PDF": "255044462D",
    "gzip": "1F8B",
    "PNG": "89504E47",
    "JPEG": "FFD8FF",
    "GIF": "47494638",
}


def is_informative(ftype: str) -> Column:
    """Whether a stored type names a format. Never null."""
    return expr(f"{ftype} IS NOT NULL AND {ftype} NOT IN {UNINFORMATIVE_TYPES}")


def file_type(content: str) -> Column:
    """One word for the format of a binary value: ``empty``, a known format, a kind of text, or ``data``."""
    by_magic_number = " ".join(
        f"WHEN substr({content}, 1, {len(magic) // 2}) = X'{magic}' THEN '{name}'"
        for name, magic in MAGIC_NUMBERS.items()
    )
    return expr(f"""
        CASE
            WHEN {content} IS NULL THEN NULL
            WHEN length({content}) = 0 THEN 'empty'
            WHEN substr({content}, 1, 2) = X'4D5A' THEN {_executable_type_sql(content)}
            {by_magic_number}
            WHEN is_valid_utf8(CAST({content} AS STRING)) AND NOT contains({content}, X'00')
                THEN {_text_type_sql(content)}
            ELSE 'data'
        END
        """)


def _executable_type_sql(content: str) -> str:
    """An MZ file points, with a little-endian number at byte 60, to a PE header if it has one."""
    big_endian = ", ".join(
        f"substr({content}, {position}, 1)" for position in (64, 63, 62, 61)
    )
    pointer = f"CAST(conv(hex(concat({big_endian})), 16, 10) AS BIGINT)"
    header = f"CAST(least({pointer}, length({content})) AS INT)"
    return f"""
        CASE
            WHEN length({content}) < 64 OR substr({content}, {header} + 1, 4) <> X'50450000' THEN 'MS-DOS'
            WHEN substr({content}, {header} + 25, 2) = X'0B01' THEN 'PE32'
            WHEN substr({content}, {header} + 25, 2) = X'0B02' THEN 'PE32+'
            ELSE 'MS-DOS'
        END
    """


def _text_type_sql(content: str) -> str:
    opening = f"decode(substr({content}, 1, {len('<!doctype html')}), 'ISO-8859-1')"
    return f"""
        CASE
            WHEN {opening} RLIKE '(?i)^<(!doctype html|html)' THEN 'HTML'
            WHEN startswith({opening}, '<?xml') THEN 'XML'
            WHEN char_length(CAST({content} AS STRING)) = length({content}) THEN 'ASCII'
            ELSE 'Unicode'
        END
    """
