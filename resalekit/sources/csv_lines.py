"""Parse landed CSV files held as one row per physical line.

Files arrive with different headers (reordered columns, an ``_id`` first or a
``remarks`` last), so fields are taken by header name, never by position. Every
step is a column expression: the line is split on commas outside quotes, the
file's header is attached with a size-checked broadcast join (one header row per
file), and each of the eleven source columns is looked up by its position in that
header. No line is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalekit.operators.joins import join_lookup
from resalekit.sources.tables import spread
from resalekit.schemas import SOURCE_COLUMNS

# One field per match of a line with a comma put in front: a comma, then either a
# quoted field (doubled quotes inside, commas allowed) or unquoted text up to the
# next comma. Every match starts with a comma, so empty fields are kept and the
# scan is linear in the line's length.
# Possessive quantifiers keep the matcher from recursing, whatever a field's length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


# Largest number of files whose headers are broadcast (a header row is a few
# hundred bytes).
HEADER_BROADCAST_ROWS = 200_000


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on; empty fields kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone; empty gives NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(text != F.lit(""), text)


def file_headers(lines: DataFrame, required: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """One row per file: header names (line 1 split on commas), missing and extra names, acceptance."""
    req = F.array(*[F.lit(c) for c in required])
    h = lines.where(F.col("line_no") == 1).select("file_path", F.split(F.col("line"), ",", -1).alias("header"))
    missing = F.array_sort(F.array_except(req, F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), req))
    return h.select(
        "file_path",
        "header",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def header_check(lines: DataFrame, required: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Per file: required names missing from the header, extra names, and acceptance."""
    return file_headers(lines, required).drop("header")


def records(
    lines: DataFrame,
    headers: DataFrame | None = None,
    accepted_only: bool = False,
    materialize: bool = True,
    own_fields: bool = False,
) -> DataFrame:
    """One row per non-empty data line: file_path, line_no and the 11 source columns as text.

    A column absent from the file's header, a field missing from a short line or
    an empty field (quoted or not) gives NULL; extra fields are ignored. The
    per-file headers (one small row per file) are joined with a size-checked
    broadcast; with ``accepted_only`` lines of rejected files are dropped there. Unless
    ``materialize`` is off, the headers are checkpointed first, so they are read once.
    With ``own_fields`` a last column has the fields of the file's own columns, as written.
    """
    headers = file_headers(lines) if headers is None else headers
    if accepted_only:
        headers = headers.where(F.col("accepted"))
    data_lines = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    data = spread(data_lines.sparkSession, data_lines).select(
        "file_path", "line_no", split_fields(F.col("line")).alias("_fields")
    )
    per_file = headers.select(F.col("file_path").alias("_header_path"), "header")
    with_header = join_lookup(
        data, per_file, ("file_path", "_header_path"), "inner", max_rows=HEADER_BROADCAST_ROWS, materialize=materialize
    )
    out = [F.col("file_path"), F.col("line_no")]
    for c in SOURCE_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(c))
        field = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        out.append(unquote(field).alias(c))
    if own_fields:
        field = F.transform(
            F.sequence(F.lit(1), F.size("header")), lambda i: F.coalesce(F.try_element_at(F.col("_fields"), i), F.lit(""))
        )
        out.append(field.alias("own_fields"))
    return with_header.select(*out)
