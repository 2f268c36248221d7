"""Column expressions for parsing and formatting CSV stored in a string column.

Spark's CSV reader assumes the same column order for every file, and ``from_csv`` parses a single record.
These expressions let each row contain a whole document with its own header. The regexes use possessive
quantifiers, so they never backtrack and run in linear time on input of any length.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+"?+'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED})++'
_FIELD_AFTER_COMMA = rf',((?:[^",]++|{_QUOTED})*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _strip_bom(document: Column) -> Column:
    return F.when(
        document.startswith(_BYTE_ORDER_MARK), F.substr(document, F.lit(2))
    ).otherwise(document)


def records(document: Column) -> Column:
    """Split a document into records, header first. Empty lines are skipped and quoted line breaks are preserved."""
    return F.regexp_extract_all(_strip_bom(document), F.lit(_RECORD), 0)


def extract_header(document: Column) -> Column:
    """Return the header record, or null if the document contains only empty lines."""
    return F.regexp_substr(_strip_bom(document), F.lit(_RECORD))


def ends_inside_quotes(document: Column) -> Column:
    quote_count = F.octet_length(document) - F.octet_length(
        F.replace(document, F.lit('"'))
    )
    return quote_count % 2 == 1


def fields(record: Column) -> Column:
    """Split a record into fields, keeping the quotes so that callers unquote only the fields they need."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.regexp_replace(field, r'\A"|"("?)', "$1")


def column_names(header: Column) -> Column:
    """Return the header's names in lowercase with underscores for spaces: ``Device ID`` becomes ``device_id``."""
    return F.transform(fields(F.translate(F.lower(header), " ", "_")), unquote)


def rename_columns(names: Column, renames: Mapping[str, str]) -> Column:
    """Apply ``renames`` to an array of column names, leaving unmapped names unchanged."""
    if not renames:
        return names
    rename_map = F.map_from_arrays(F.lit(list(renames)), F.lit(list(renames.values())))
    return F.transform(names, lambda name: F.coalesce(rename_map[name], name))


def quote(text: Column) -> Column:
    """Quote and escape text as a CSV field. Null is preserved to distinguish it from the empty string."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def join_fields(values: Iterable[Column]) -> Column:
    """Join fields into a CSV record. Fields must already be quoted where needed; nulls become empty fields."""
    return F.array_join(F.array(*values), ",", null_replacement="")
