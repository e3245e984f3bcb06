"""CSV records that arrive one per line, parsed by column expressions that tell what is wrong with a bad one.

Spark's own CSV reader accepts a record whose quote is never closed or that has a field
too many.  Here a record is cut at its quotes: every second piece lies inside quotes,
and only commas outside part fields.  Doubled quotes leave an empty piece outside, so
they need no care until a field's quotes are taken off.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the commas between fields while a record is taken apart; records that hold it are malformed.
_MARK = "\x01"


def csv_fields(line: Column) -> Column:
    """The fields of one record: unquoted empty fields are null, ``""`` is the empty string."""
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", _MARK)).otherwise(piece))

    def value(field: Column) -> Column:
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(field != "", field)

    return F.transform(F.split(F.array_join(pieces, '"'), _MARK, -1), value)


def parse_records(lines: DataFrame, columns: Mapping[str, Sequence[str]], source: Column, line_col: str = "line") -> DataFrame:
    """Adds source_table, fields, status ('valid', 'skipped', 'malformed') and reason to every line.

    ``source`` names a line's table, ``columns`` the column names of each table.  Blank
    lines are skipped.  A record is malformed if its table is unknown, a quote is not
    closed, the number of fields is wrong, or the first field, the key, is empty.
    """
    sizes = F.create_map(*[F.lit(x) for name, names in columns.items() for x in (name, len(names))])
    rows = lines.withColumn("source_table", source).withColumn("fields", csv_fields(F.col(line_col)))
    wanted = F.try_element_at(sizes, F.coalesce("source_table", F.lit("")))
    n_quotes = F.length(line_col) - F.length(F.translate(F.col(line_col), '"', ""))
    blank = F.coalesce(F.col(line_col), F.lit("")).rlike(r"^\s*\z")
    reason = (
        F.when(blank, None)
        .when(wanted.isNull(), "unknown table")
        .when(F.contains(F.col(line_col), F.lit(_MARK)), "control character")
        .when(n_quotes % 2 == 1, "quote not closed")
        .when(F.size("fields") != wanted, F.concat(F.size("fields").cast("string"), F.lit(" fields instead of "), wanted.cast("string")))
        .when(F.coalesce(F.col("fields")[0], F.lit("")) == "", "empty key")
    )
    status = F.when(blank, "skipped").when(F.col("reason").isNull(), "valid").otherwise("malformed")
    return rows.withColumn("reason", reason).withColumn("status", status)
