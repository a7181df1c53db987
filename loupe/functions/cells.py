"""Column expressions for CSV text held one line per row.

Lines are split at commas with standard double-quote quoting: a cell that
starts with a quote runs to the matching closing quote and ``""`` inside it
stands for one quote.  Cells are then trimmed of surrounding white space.
Everything stays in JVM expressions (regular expressions and higher-order
array functions), so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One CSV cell: a comma followed by a quoted token or a run of non-comma
#: characters.  Lines are matched with a comma prepended, so every match is
#: non-empty (an empty first cell is never skipped by the regex engine).  Text
#: after a closing quote stays part of the cell.  Possessive quantifiers keep the
#: engine from recursing, so cells may be of any length.
QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
CELL_PATTERN = rf',((?:{QUOTED_PATTERN})?+[^,]*+)'

#: White space trimmed from cells and ignored in blank lines: space, tab, line feed,
#: carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

#: Finite-looking decimal number: optional sign, ASCII digits, optional point
#: and exponent.  (Overflow such as 1e400 is rejected separately.)
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

#: A 64-bit integer written in ASCII digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(c, F.lit(WHITESPACE))


def unquote(c: Column) -> Column:
    """Remove the quotes of a quoted token and undouble inner quotes.

    White space after the closing quote is dropped; a cell with other text
    there is left as it is.
    """
    token = F.rtrim(c, F.lit(WHITESPACE))
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    quoted = c.startswith('"') & token.rlike(f"^(?:{QUOTED_PATTERN})$")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def split_cells(line: Column) -> Column:
    """array<string> of unquoted, trimmed cells of a CSV line."""
    return F.transform(raw_cells(line), lambda c: trim_space(unquote(c)))


def raw_cells(line: Column) -> Column:
    """array<string> of the CSV cells of a line, quotes and padding kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.length(trim_space(line)) == 0


def is_finite_decimal(cell: Column) -> Column:
    """True when the cell is a decimal number whose double value is finite."""
    as_double = cell.try_cast("double")
    return cell.rlike(DECIMAL_PATTERN) & as_double.isNotNull() & (F.abs(as_double) != float("inf"))


def is_int64(cell: Column) -> Column:
    return cell.rlike(INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull()


def cell_to_feature(cell: Column, missing_value: float = -1.0) -> Column:
    """NA and empty cells become ``missing_value``; others are parsed as double."""
    return F.when((cell == "NA") | (cell == ""), F.lit(missing_value)).otherwise(cell.try_cast("double"))
