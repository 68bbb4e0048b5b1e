"""Missing-value handling and numeric parsing for raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit

# Strings that represent a missing value in exported files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# A plain cast would also accept "1d", "0x1p3" and "Infinity".
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(name: str) -> Column:
    """Return true for nulls and missing-value tokens. The result is never null."""
    return expr(f"coalesce({quoted(name)} IN {MISSING_TOKENS}, true)")


def null_if_missing(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return expr(f"if({quoted(name)} IN {MISSING_TOKENS}, NULL, {quoted(name)})")


def to_number(name: str) -> Column:
    """Parse a decimal string as a finite double, or null if invalid. Double columns skip the string conversion."""
    col_sql = quoted(name)
    value = f"try_cast(if(typeof({col_sql}) = 'double' OR {col_sql} RLIKE r'{_DECIMAL}', {col_sql}, NULL) AS double)"
    # The modulo turns an overflow to infinity into NaN, leaves finite values unchanged, and parses only once.
    return expr(f"nanvl({value} % double('Infinity'), NULL)")


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))
