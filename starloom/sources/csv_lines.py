"""CSV parsing of text lines held in a column.

Delivery files land as one row per line.  A line is split into fields with a
single regular expression evaluated in the JVM, so parsing scales with the
executors and never leaves Spark:

* fields are separated by commas;
* a field wrapped in double quotes may contain commas, and a doubled quote
  inside it stands for one quote;
* an unquoted empty field is NULL, a quoted empty field (``""``) is the empty
  string, and no white space is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, _col

# A quoted field (possessive, so long fields cannot backtrack) that ends at a
# separator or the end of the line, or else any run of non-comma characters.
_FIELD = r'"(?:[^"]|"")*+"(?=,|$)|[^,]*'
_QUOTED = r'^"(?:[^"]|"")*+"$'


def split_csv_fields(line: ColumnOrName) -> Column:
    """Raw field texts of a CSV line, quotes still in place.

    Every field is preceded by a comma once a comma is put in front of the
    line, so each match is non-empty and the engine never skips a field.
    """
    prefixed = F.concat(F.lit(","), _col(line))
    return F.regexp_extract_all(prefixed, F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return (
        F.when(field == F.lit(""), F.lit(None).cast("string"))
        .when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_csv_line(line: ColumnOrName) -> Column:
    """Field values of a CSV line as ``array<string>``.

    An empty line yields an empty array, so its field count is 0.
    """
    col = _col(line)
    fields = F.transform(split_csv_fields(col), _unquote)
    return F.when(col == F.lit(""), F.array().cast("array<string>")).otherwise(fields)
