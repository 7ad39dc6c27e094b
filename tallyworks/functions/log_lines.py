"""The line forms of benchmark logs and power traces.

A line has a form only if it matches wholly, apart from one trailing CR. Its position in the
file never decides, because processes print over one another.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, substring_index, when

from tallyworks.functions.text import regexp_extract_or_null


class NumberFormat(NamedTuple):
    """How a number is printed, and the type that it is read as."""

    pattern: str
    data_type: str


INTEGER = NumberFormat(r"[0-9]{1,18}", "bigint")
FLOAT = NumberFormat(r"[0-9]+\.[0-9]+(?:e[+-][0-9]{2})?", "double")
DECIMAL = NumberFormat(r"[0-9]+(?:\.[0-9]+)?", "double")


class LineFormat:
    """A kind of line: fixed text with a number in place of each ``{field}``."""

    def __init__(self, template: str, number: NumberFormat):
        parts = re.split(r"\{(\w+)\}", template)
        self.fields = parts[1::2]
        self._texts = parts[::2]
        self._number = number

    def might_match(self, line: Column) -> Column:
        """A test of the opening text, which is cheap and can be pushed down to a scan."""
        return line.startswith(self._texts[0])

    def matches(self, line: Column) -> Column:
        """Whether the line has this form."""
        pattern = self._number.pattern.join(map(re.escape, self._texts))
        return self.might_match(line) & line.rlike(rf"\A{pattern}\r?\z")

    def values(self, line: Column) -> dict[str, Column]:
        """The fields of a line that `matches`, cut out at their delimiters rather than matched again."""
        values = {}
        for place, name in enumerate(self.fields, start=1):
            before = "".join(self._texts[:place])
            after = self._texts[place][:1] or "\r"
            through_field = substring_index(line, after, before.count(after) + 1)
            values[name] = substring_index(through_field, before[-1:] or " ", -1).cast(
                self._number.data_type
            )
        return values

    def parse(self, line: Column) -> dict[str, Column]:
        """The fields of any line: null unless it has this form."""
        matches = self.matches(line)
        return {name: when(matches, value) for name, value in self.values(line).items()}


# What the benchmark prints, in the order in which it does.
HEADER_FORMATS = (
    LineFormat(
        "Running problem size {problem_size}^3 per domain until completion", INTEGER
    ),
    LineFormat("Num processors: {ranks}", INTEGER),
    LineFormat("Num threads: {threads}", INTEGER),
    LineFormat("Total number of elements: {elements}", INTEGER),
)
PROGRESS = LineFormat("time = {sim_time}, dt={dt}, stop_time = {stop_time}", FLOAT)
ELAPSED = LineFormat("Elapsed Time = {elapsed_s} seconds.", FLOAT)
COUNTER = LineFormat("{rank} {resource_stalls} {no_issue_stalls}", INTEGER)
LOG_FORMATS = (*HEADER_FORMATS, PROGRESS, ELAPSED, COUNTER)

# What the power meter prints.
POWER_READING = LineFormat("{watts}", DECIMAL)


def megahertz(run_name: Column) -> Column:
    """The CPU frequency that a run is named after, like ``1.6ghz`` or ``900Mhz``; else null."""
    number = regexp_extract_or_null(run_name, rf"(?i)\A({DECIMAL.pattern})[gm]hz\z")
    exponent = when(run_name.rlike(r"(?i)ghz\z"), "E3").otherwise("")
    # The cast to a whole decimal sends halves up without passing through binary floating point.
    return concat(number, exponent).try_cast("decimal(38,0)").try_cast("bigint")
