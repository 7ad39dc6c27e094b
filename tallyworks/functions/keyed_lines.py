"""Helpers for the ``left@right<TAB>value`` line format used by saved scoring stages and reports.

Words may contain ``@`` and tabs, so lines are split on the last tab and keys on the ``@`` closest
to the document name. Document names containing either delimiter cannot be parsed back.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    substring,
    substring_index,
    when,
)

WORD_COUNT = "WordCount"
DOC_SIZE = "DocSize"
TF = "TF"
IDF = "IDF"
TFIDF = "TFIDF"

# Patterns for each stage's value field (after the tab): a count, count/size, or a score.
_COUNT = r"(?=0*[1-9])[0-9]{1,9}"
_SCORE = r"[0-9]+\.[0-9]+(?:E-?[0-9]{1,2})?"
VALUE_PATTERNS = {
    WORD_COUNT: _COUNT,
    DOC_SIZE: f"{_COUNT}/{_COUNT}",
    TF: _SCORE,
    IDF: _SCORE,
}


def build_composite_key(left_col: str, right_col: str) -> Column:
    """Build a ``left@right`` key from two columns."""
    return concat(col(left_col).cast("string"), lit("@"), col(right_col).cast("string"))


def format_keyed_line(key: Column, *value_cols: str) -> Column:
    """Format a ``key<TAB>value`` line, joining multiple values with ``/``. Doubles keep full precision."""
    return concat(
        key,
        lit("\t"),
        concat_ws("/", *(col(name).cast("string") for name in value_cols)),
    )


def has_delimiter(doc_name: Column) -> Column:
    """Return true if the document name contains a delimiter that would make a keyed line ambiguous."""
    return doc_name.rlike(r"[@\t\r\n]")


def split_on_last(text: Column, delimiter: str) -> tuple[Column, Column]:
    """Return the text before and after the last delimiter. The first part is null if there is no delimiter."""
    after = substring_index(text, delimiter, -1)
    before = substring(text, 1, length(text) - length(after) - 1)
    return when(text.contains(delimiter), before), after
