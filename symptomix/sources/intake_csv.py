"""Raw intake CSV files as lines: field splitting, line status and typed rows.

Intake files land as one row per physical line (``file_name, line_no, line``),
the shape :func:`read_intake_files` gives for a folder of real files.  Fields are
split on commas outside double quotes with one regular expression in the JVM
(a doubled quote inside quotes stands for one quote), so each line is parsed in
place by the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.cells import trim_ws
from symptomix.functions.sql import ident, string_array

# One CSV field after its comma: stretches without quotes or commas, and quoted ones that may hold
# commas.  A quote without an end quotes the rest of the line.  Lines get a comma in front, so that
# an empty first field counts too.  Possessive repeats (++, *+) keep long fields off the stack.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
# A quoted stretch and what it holds; inside, a doubled quote stands for one.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
BOM = "\ufeff"  # byte-order mark some exporters put before the header

HEADER, BLANK, WRONG_WIDTH, BAD_CELL, NO_LABEL, OK = (
    "header", "blank", "wrong_width", "bad_cell", "no_label", "ok")
LABEL_COLUMN = "diagnosis"


def read_intake_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of intake CSV files into ``file_name, line_no, line`` rows.

    Each file is read whole by one task (intake files are bounded in size) so line
    numbers are exact; the line break is removed, a carriage return is kept for
    :func:`clean_lines` to strip.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.regexp_replace("value", "\n$", "").alias("value"))
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.regexp_replace("line", "\r$", "")
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)
    return lines.withColumn("line", no_bom)


def unquote(field: Column) -> Column:
    """A field's value: quoted stretches without their quotes, and doubled quotes inside halved."""
    bare = F.replace(F.regexp_replace(field, QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"'))
    return F.when(F.contains(field, F.lit('"')), bare).otherwise(field)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line's CSV field values (quotes removed), in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD_PATTERN), 1)
    return lines.withColumn("fields", F.transform(raw, unquote))


def line_status(lines: DataFrame, width: int) -> DataFrame:
    """Classify each line; first rule that applies wins.

    'header' (first field is exactly 'diagnosis'), 'blank' (empty or white space),
    'wrong_width' (not ``width`` fields), 'bad_cell' (a cell after the first is not
    '0' or '1' once trimmed), 'no_label' (empty first field once trimmed), else 'ok'.
    ``diagnosis`` is the trimmed first field of 'ok' lines; ``n_fields`` is null for blanks.
    """
    df = with_fields(clean_lines(lines))
    first = F.element_at("fields", 1)
    n = F.size("fields")
    cells = F.slice("fields", 2, width - 1)
    bad = F.exists(cells, lambda x: ~trim_ws(x).isin("0", "1"))
    status = (F.when(first == LABEL_COLUMN, F.lit(HEADER))
               .when(trim_ws("line") == "", F.lit(BLANK))
               .when(n != width, F.lit(WRONG_WIDTH))
               .when(bad, F.lit(BAD_CELL))
               .when(trim_ws(first) == "", F.lit(NO_LABEL))
               .otherwise(F.lit(OK)))
    df = df.withColumn("status", status)
    return df.select("file_name", "line_no", "status",
                     F.when(F.col("status") == OK, trim_ws(first)).alias("diagnosis"),
                     F.when(F.col("status") != BLANK, n).cast("int").alias("n_fields"),
                     "fields")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: its header fields (line 1, byte-order mark removed)."""
    first = with_fields(clean_lines(lines.filter(F.col("line_no") == 1)))
    return first.select("file_name", F.col("fields").alias("header"))


def common_header(lines: DataFrame) -> list[str]:
    """The header most files carry (ties by text), as a list of column names."""
    counted = headers(lines).groupBy("header").agg(F.count(F.lit(1)).alias("n"))
    top = counted.orderBy(F.col("n").desc(), F.concat_ws(",", "header").asc()).first()
    if top is None:
        raise ValueError("no intake files")
    return list(top["header"])


def flag_columns(header: list[str]) -> list[str]:
    """SQL for one int column per symptom of the header, read from a valid line's ``fields``."""
    ws = "' \\t\\n\\r\\f\\u000B'"
    return [f"cast(btrim(fields[{i}], {ws}) as int) AS {ident(name)}" for i, name in enumerate(header) if i > 0]


def typed_rows(status: DataFrame, header: list[str]) -> DataFrame:
    """The 'ok' lines as typed rows: diagnosis plus one int flag per header column."""
    return status.filter(F.col("status") == OK).selectExpr("file_name", "line_no", "diagnosis", *flag_columns(header))


def inferred_schema(status: DataFrame, header: list[str]) -> DataFrame:
    """Per header position: name, inferred type, non-empty cells and cells outside {0, 1}.

    Data lines are those with exactly the header's width that are not headers.
    A position is 'int' when every non-empty trimmed cell is a base-10 integer;
    the first (label) position is always 'string'.
    """
    data = status.filter(F.col("status").isin(OK, BAD_CELL, NO_LABEL))
    cells = data.select(F.posexplode("fields").alias("_pos", "_cell")).select(
        (F.col("_pos") + 1).alias("position"), trim_ws("_cell").alias("_v"))
    nonempty = F.col("_v") != ""
    per_position = cells.groupBy("position").agg(
        F.sum(nonempty.cast("long")).alias("n_nonempty"),
        F.sum((nonempty & ~F.col("_v").isin("0", "1")).cast("long")).alias("_not_flag"),
        F.sum((nonempty & ~F.col("_v").rlike(r"^[+-]?[0-9]+$")).cast("long")).alias("_not_int"))
    names = string_array(header)
    is_label = F.col("position") == 1
    return per_position.filter(F.col("position") <= len(header)).select(
        F.col("position").cast("int"),
        F.element_at(names, F.col("position")).alias("column_name"),
        F.when(is_label | (F.col("_not_int") > 0), F.lit("string")).otherwise(F.lit("int")).alias("inferred_type"),
        F.col("n_nonempty").cast("long"),
        F.when(is_label, F.lit(0)).otherwise(F.col("_not_flag")).cast("long").alias("n_not_flag"))
