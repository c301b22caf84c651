"""Mappings from the source site's drivetrains and market classes to standard warehouse values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.functions.text import ColumnOrName

# Maps the site's drivetrain tooltips, including a recurring misspelling, to codes.
DRIVETRAINS = {
    "All Wheel Drive": "AWD",
    "Rear Wheel Drive": "RWD",
    "Rare Wheel Drive": "RWD",
    "Front Wheel Drive": "FWD",
}

# Maps market segment letters to class names.
CLASSES = {
    "A": "mini",
    "B": "compact",
    "C": "medium",
    "D": "large",
    "E": "executive",
    "F": "luxury",
    "N": "passenger van",
    "S": "sports",
}


def look_up(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    entries = ", ".join(f"{text!r}, {value!r}" for text, value in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key)


def look_up_drivetrain(text: ColumnOrName) -> Column:
    """Return the drivetrain code, or null if unmapped. The lookup is case-sensitive."""
    return look_up(DRIVETRAINS, F.trim(text))


def look_up_class(text: ColumnOrName) -> Column:
    """Return the class name for a segment letter, or null if unmapped. The lookup is case-insensitive."""
    lowercase_classes = {letter.lower(): name for letter, name in CLASSES.items()}
    return look_up(CLASSES | lowercase_classes, F.trim(text))


def standard_drivetrain(text: ColumnOrName = "drivetrain") -> Column:
    """Return the drivetrain code, falling back to the trimmed input if unmapped."""
    return F.coalesce(look_up_drivetrain(text), F.trim(text))


def standard_class(text: ColumnOrName = "class") -> Column:
    """Return the class name, falling back to the trimmed input if unmapped."""
    return F.coalesce(look_up_class(text), F.trim(text))
