"""Expressions for parsing the key/value arrays in stop feed lines and stop updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed keys for the coordinates and for the code that identifies a stop within its area.
LONGITUDE_KEY = "dlug_geo"
LATITUDE_KEY = "szer_geo"
CODE_KEY = "stop_code"

_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def first_value(key: str, entries_col: str = "entries") -> Column:
    """Return the value of the first entry with exactly this key, even if null; null if the key is missing."""
    position = F.array_position(F.col(entries_col)["key"], key).cast("int")
    return F.get(F.col(entries_col), position - 1)["value"]


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string such as ``" -21.05"``; return null for anything else, such as ``"NaN"``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def coordinates(entries_col: str = "entries") -> dict[str, Column]:
    """Extract ``longitude`` and ``latitude`` from the entries; each is null unless it is a plain decimal."""
    return {
        "longitude": parse_decimal(first_value(LONGITUDE_KEY, entries_col)),
        "latitude": parse_decimal(first_value(LATITUDE_KEY, entries_col)),
    }
