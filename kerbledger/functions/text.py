"""String helpers and parsers for CSV file contents stored in a column.

`from_csv` requires one schema for all rows, but each upload has its own header, so these
expressions split lines into arrays that can be indexed by position.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE_PATTERN = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_FIELD_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+((?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+)"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order; null if none is true."""
    names = (when(condition, name) for name, condition in conditions.items())
    return when(any_of(conditions.values()), concat_ws(",", *names))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition; null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def header_line(content: Column) -> Column:
    """Extract the first non-empty line, or an empty string, without splitting the whole file."""
    return regexp_extract(content, _FIRST_LINE_PATTERN, 1)


def data_lines(content: Column) -> Column:
    """Return the non-empty lines after the header, without LF or CRLF line endings."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    return F.slice(lines, 2, octet_length(content))


def split_csv_records(content: Column) -> Column:
    """Split CSV content into non-empty records, including the header.

    A record spans multiple lines only inside quotes that close at the end of their field,
    so an unmatched quote does not consume subsequent records.
    """
    return array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN), 1), "")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Parse a line into unquoted, untrimmed fields. Lines without quotes use a plain split."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def find_header_indices(header: Column, names: Sequence[str]) -> Column:
    """Return each name's zero-based index in the header; null if it is missing or duplicated."""

    def find_index(name):
        occurs_once = size(array_remove(header, name)) == size(header) - 1
        return when(occurs_once, (array_position(header, name) - 1).cast("int"))

    return transform(lit(list(names)), find_index)


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index; null if it is empty or the index is out of range."""
    return blank_to_null(get(fields, index))
