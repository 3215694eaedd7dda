"""Column expressions for parsing and formatting edge and path text records.

An id is an optional sign followed by ASCII digits and must fit in a signed 64-bit integer, so ``007`` and
``+7`` both parse as 7. A cast alone would be too lenient because it ignores surrounding whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    split,
    substring_index,
    when,
)

# Prefix of each line in a labelled path file, followed by a tab.
PATH_LABEL = "2HopPaths"

_ID = "[+-]?[0-9]+"
_OPTIONAL_WHITESPACE = r"[ \t]*"
_EDGE_PATTERN = rf"^{_OPTIONAL_WHITESPACE}{_ID},{_ID}(?:,|{_OPTIONAL_WHITESPACE}\z)"
_PATH_PATTERN = rf"^{_OPTIONAL_WHITESPACE}(?:{PATH_LABEL}\t)?{_ID},{_ID},{_ID}{_OPTIONAL_WHITESPACE}\z"


@dataclass(frozen=True)
class RecordFormat:
    """A text record format: validation regex, id field names, and an optional record separator and label."""

    pattern: str
    fields: tuple[str, ...]
    separator: str | None = None
    label: str | None = None

    def records(self, line: Column) -> Column:
        """Split a line into records, some of which may be blank."""
        return explode(split(line, self.separator)) if self.separator else line

    def pieces(self, record: Column) -> Column:
        """Split a record into an array starting with its id strings, or return null if it is malformed."""
        body = substring_index(record, self.label, -1) if self.label else record
        return when(record.rlike(self.pattern), split(body, ",", len(self.fields) + 1))

    def is_good(self) -> Column:
        """Return a predicate that is true when all id fields of a parsed row are non-null."""
        return expr(" AND ".join(f"{name} IS NOT NULL" for name in self.fields))


EDGE_LINES = RecordFormat(_EDGE_PATTERN, ("src", "dst"))
EDGE_TOKENS = RecordFormat(_EDGE_PATTERN, ("src", "dst"), separator=r"[ \t\r\n\f]+")
PATH_LINES = RecordFormat(_PATH_PATTERN, ("x", "y", "z"), label=PATH_LABEL)


def format_path_line(label: str | None = None) -> Column:
    """Format a path as ``x,y,z``, prefixed with the label and a tab if a label is given."""
    ids = concat_ws(",", "x", "y", "z")
    return ids if label is None else concat(lit(f"{label}\t"), ids)
