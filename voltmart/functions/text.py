"""Expressions for cleaning and comparing text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# CSV cell values that are treated as null.
NULL_MARKERS = (
    "N/A",
    "n/a",
    "NA",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "<NA>",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Used to compare bronze text."""
    return null_if_empty(F.trim(text))


def stripped(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null if the result is empty. Used for raw text."""
    return null_if_empty(F.btrim(text, F.lit(WHITE_SPACE)))


def clean_cell(name: str) -> Column:
    """Clean a CSV cell for the bronze layer. A null marker must match the entire untrimmed cell."""
    return stripped(F.expr(f"IF(`{name}` IN ({_NULL_MARKERS_SQL}), NULL, `{name}`)"))


def exceeds_max_length(max_lengths: dict[str, int]) -> Column:
    """Check whether any given column exceeds its character limit. Byte length is cheaper, so it is checked first."""
    conditions = (
        f"(octet_length(`{name}`) > {limit} AND length(`{name}`) > {limit})"
        for name, limit in max_lengths.items()
    )
    return F.expr(f"({' OR '.join(conditions) or 'FALSE'}) IS TRUE")


def hash_columns(*columns: ColumnOrName) -> Column:
    """Hash string columns into a 32-byte digest that can be shuffled instead of the full values.

    Values are serialized as a JSON array, so nulls and column boundaries affect the hash.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def folded(name: ColumnOrName) -> Column:
    """Strip accents from a name and lowercase it. Uses Arrow because Spark has no Unicode decomposition."""

    @F.arrow_udf("string")
    def strip_accents(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFD"), r"\p{M}+", ""
        )

    non_ascii_name = F.when(F.octet_length(name) > F.length(name), as_column(name))
    return F.lower(F.coalesce(strip_accents(non_ascii_name), name))
