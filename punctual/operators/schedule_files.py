"""Parse schedule file lines into text records, for any number of snapshots at once.

Publishers add, drop and reorder columns between snapshots, so fields are resolved by header name.
Only the headers are grouped by file. Data lines are parsed without grouping, so a very large file
is processed by as many tasks as it has input splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from punctual.functions import csv_fields
from punctual.operators.planning import (
    expand_struct_once,
    exprs,
    repartition_small_input,
)
from punctual.schemas import SCHEDULE_TABLES, SNAPSHOT_KEY, Table

FILE_KEY = (*SNAPSHOT_KEY, "file_name")
# One text column per declared column of the widest file, so all files share one schema.
FIELD_COLUMNS = tuple(
    f"field_{i}" for i in range(max(len(table.fields) for table in SCHEDULE_TABLES))
)


def _field_structs_sql(table: Table) -> str:
    return ", ".join(
        f"struct({index} AS field_index, '{field.name}' AS column_name,"
        f" '{field.kind}' AS kind, {field.required} AS is_required)"
        for index, field in enumerate(table.fields)
    )


# SQL expression for the array of columns declared for the row's file; null for non-schedule files.
DECLARED_COLUMNS_SQL = "map({})[file_name]".format(
    ", ".join(
        f"'{table.file_name}', array({_field_structs_sql(table)})"
        for table in SCHEDULE_TABLES
    )
)
IS_SCHEDULE_FILE = "file_name IN ({})".format(
    ", ".join(f"'{table.file_name}'" for table in SCHEDULE_TABLES)
)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header line number and column `names`.

    An initial scan that skips the text column finds the highest header line number, so text only
    has to be read and sorted for lines up to that number.
    """
    start_lines = lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("start"))
    max_header_line_no = start_lines.agg(F.max("start")).first()[0]
    header_lines = (
        lines.filter(col("line_no") <= max_header_line_no)
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "min(line_no) AS header_line_no", "min_by(line_text, line_no) AS header"
            )
        )
    )
    return header_lines.selectExpr(
        *FILE_KEY, "header_line_no", f"{csv_fields.parse_header('header')} AS names"
    )


def inventory(files: DataFrame) -> DataFrame:
    """Report the schedule files `missing` from each snapshot, given one row per file."""
    missing_tables_sql = ", ".join(
        f"if(bool_or(file_name = '{table.file_name}'), NULL, '{table.name}')"
        for table in SCHEDULE_TABLES
    )
    return (
        files.groupBy(*SNAPSHOT_KEY)
        .agg(
            expr(f"concat_ws(', ', {missing_tables_sql}) AS missing"),
            expr(f"count_if(NOT {IS_SCHEDULE_FILE}) AS other_files"),
        )
        .selectExpr(
            *SNAPSHOT_KEY, "missing = '' AS is_complete", "missing", "other_files"
        )
    )


def classify_header_columns(headers: DataFrame) -> DataFrame:
    """Classify each column of each schedule file as `loaded`, `skipped` or `absent`."""
    return (
        headers.filter(IS_SCHEDULE_FILE)
        .selectExpr("*", f"{DECLARED_COLUMNS_SQL} AS declared")
        .selectExpr("*", "explode(array_union(names, declared.column_name)) AS name")
        .selectExpr(
            *FILE_KEY,
            "name",
            "int(nullif(array_position(names, name), 0)) AS header_position",
            "get(filter(declared, d -> d.column_name = name), 0) AS declaration",
        )
        .selectExpr(
            *FILE_KEY,
            "name AS column_name",
            """CASE WHEN declaration IS NULL THEN 'skipped'
                    WHEN header_position IS NULL THEN 'absent'
                    ELSE 'loaded' END AS outcome""",
            "header_position",
            "nvl(declaration.is_required, false) AS is_required",
        )
    )


def parse_text_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line of a schedule file into `FIELD_COLUMNS`, as text in declared order.

    Columns missing from the header are null, and unknown columns are dropped. A line with invalid
    quoting or a different field count from its header is flagged `is_malformed`, and all its
    fields are null.
    """
    layouts = headers.filter(IS_SCHEDULE_FILE).selectExpr(
        *FILE_KEY,
        "header_line_no",
        "size(names) AS width",
        f"transform({DECLARED_COLUMNS_SQL}, d -> int(array_position(names, d.column_name)) - 1)"
        " AS positions",
    )
    data_lines = (
        repartition_small_input(lines, *FILE_KEY, "line_no")
        .join(layouts, list(FILE_KEY))
        .filter("line_no > header_line_no")
        .selectExpr("*", f"{csv_fields.strip_carriage_return('line_text')} AS line")
    )
    split_lines = data_lines.select(
        "*",
        expand_struct_once(
            expr(f"struct({csv_fields.split_raw_fields('line')} AS raw)")
        ),
    ).selectExpr("*", "NOT array_size(raw) <=> width AS is_malformed")
    field_exprs = (
        f"get(raw, if(is_malformed, NULL, get(positions, {index}))) AS {name}"
        for index, name in enumerate(FIELD_COLUMNS)
    )
    metadata_cols = (*FILE_KEY, "line_no", "is_malformed")
    return split_lines.selectExpr(*metadata_cols, *field_exprs).selectExpr(
        *metadata_cols,
        *(f"{csv_fields.unquote_field(name)} AS {name}" for name in FIELD_COLUMNS),
    )


def cast_field_sql(table: Table, column: str) -> str:
    """Return SQL that casts one column of a text record to its declared type."""
    return csv_fields.cast_field(
        FIELD_COLUMNS[table.columns.index(column)], table.field(column).kind
    )


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast a table's well-formed records to their declared types. Invalid values become null."""
    return records.filter(
        f"file_name = '{table.file_name}' AND NOT is_malformed"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "line_no",
        *(f"{cast_field_sql(table, name)} AS {name}" for name in table.columns),
    )


def parse_typed_lines(
    lines: DataFrame, table: Table, header: Sequence[str]
) -> DataFrame:
    """Parse each text `value` of one file into the table's typed columns, using its `header` names.

    A line is flagged `is_faulty` if it is malformed, fails a cast or is missing a required value.
    """
    split_expr = expr(f"struct({csv_fields.split_raw_fields('line')} AS raw)")
    text_exprs = []
    value_exprs = []
    error_conditions = [f"NOT array_size(raw) <=> {len(header)}"]
    for field in table.fields:
        text_col = f"{field.name}_text"
        value_sql = f"CAST(NULL AS {field.data_type})"
        if field.name in header:
            text_exprs.append(
                f"{csv_fields.unquote_field(f'get(raw, {header.index(field.name)})')} AS {text_col}"
            )
            value_sql = csv_fields.cast_field(text_col, field.kind)
            error_conditions.append(
                f"if({text_col} IS NULL, {field.required}, {field.name} IS NULL)"
            )
        elif field.required:
            error_conditions.append("true")
        value_exprs.append(f"{value_sql} AS {field.name}")
    return (
        lines.selectExpr(
            "value", f"{csv_fields.strip_carriage_return('value')} AS line"
        )
        .select("value", expand_struct_once(split_expr))
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr(
            "value", *table.columns, f"{' OR '.join(error_conditions)} AS is_faulty"
        )
    )
