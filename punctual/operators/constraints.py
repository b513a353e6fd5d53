"""Validate a schedule's type, not-null, primary key and foreign key constraints.

Parquet enforces none of them. The checks on text records accept any number of snapshots and cover
all eight files in one pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from punctual.functions import csv_fields
from punctual.operators.planning import exprs, union_all
from punctual.operators.schedule_files import (
    DECLARED_COLUMNS_SQL,
    FIELD_COLUMNS,
    FILE_KEY,
    cast_field_sql,
)
from punctual.schemas import (
    FOREIGN_KEYS,
    SCHEDULE_TABLES,
    SNAPSHOT_KEY,
    ForeignKey,
    Table,
)

_FIELD_TYPES = sorted(
    {field.kind for table in SCHEDULE_TABLES for field in table.fields}
)


def _case_by_file(expressions: dict[Table, str]) -> str:
    cases = " ".join(
        f"WHEN '{table.file_name}' THEN {sql}" for table, sql in expressions.items()
    )
    return f"CASE file_name {cases} END"


_KEY_ID_SQL = _case_by_file(
    {table: cast_field_sql(table, table.key[0]) for table in SCHEDULE_TABLES}
)
_KEY_SUFFIX_SQL = _case_by_file(
    {
        table: (
            f"string({cast_field_sql(table, table.key[1])})"
            if len(table.key) > 1
            else "''"
        )
        for table in SCHEDULE_TABLES
    }
)


def _find_field_violations(records: DataFrame) -> DataFrame:
    """Return one row per 'malformed' line and per field with a 'bad_value' or 'no_value'."""
    cast_failure_cases = " ".join(
        f"WHEN '{field_type}' THEN {csv_fields.cast_field('raw_value', field_type)} IS NULL"
        for field_type in _FIELD_TYPES
    )
    return (
        records.withColumn("fields", expr(f"array({', '.join(FIELD_COLUMNS)})"))
        .selectExpr(
            "*", f"inline_outer(if(is_malformed, NULL, {DECLARED_COLUMNS_SQL}))"
        )
        .selectExpr("*", "get(fields, field_index) AS raw_value")
        .filter(
            f"is_malformed OR if(raw_value IS NULL, is_required, CASE kind {cast_failure_cases} END)"
        )
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "nvl(column_name, '') AS column_name",
            """CASE WHEN is_malformed THEN 'malformed'
                    WHEN raw_value IS NULL THEN 'no_value'
                    ELSE 'bad_value' END AS problem""",
            "raw_value",
        )
    )


def find_invalid_values(records: DataFrame) -> DataFrame:
    """Find malformed lines and values that cannot be cast to their declared type."""
    return _find_field_violations(records).filter("problem != 'no_value'")


def find_missing_values(records: DataFrame) -> DataFrame:
    """Find each file's required columns that are empty in any record or absent from the header."""
    return (
        _find_field_violations(records)
        .filter("problem = 'no_value'")
        .groupBy(*FILE_KEY, "column_name")
        .agg(*exprs("count(*) AS null_records", "min(line_no) AS first_line_no"))
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate primary keys in each file. Sequences and dates are compared after casting."""
    return (
        records.selectExpr(
            *FILE_KEY,
            "line_no",
            f"{_KEY_ID_SQL} AS key_id",
            f"{_KEY_SUFFIX_SQL} AS key_rest",
        )
        .groupBy(*FILE_KEY, "key_id", "key_rest")
        .agg(
            *exprs(
                "count(key_id, key_rest) AS records",
                "min(line_no) AS first_line_no",
                "max(line_no) AS last_line_no",
            )
        )
        .filter("records > 1")
    )


def find_foreign_key_violations(records: DataFrame) -> DataFrame:
    """Find foreign key values with no matching key in the target file of the same snapshot."""
    references_sql = ", ".join(
        f"if(file_name = '{fk.table.file_name}', struct('{fk.column}' AS column_name,"
        f" '{fk.target.file_name}' AS target, {cast_field_sql(fk.table, fk.column)} AS missing_id),"
        " NULL)"
        for fk in FOREIGN_KEYS
    )
    referenced_ids = (
        records.filter(
            col("file_name").isin([fk.table.file_name for fk in FOREIGN_KEYS])
        )
        .selectExpr(*FILE_KEY, "line_no", f"inline(array({references_sql}))")
        .filter("missing_id IS NOT NULL")
        .groupBy(*FILE_KEY, "column_name", "target", "missing_id")
        .agg(*exprs("count(*) AS records", "min(line_no) AS first_line_no"))
    )
    target_keys = (
        records.filter(
            col("file_name").isin([fk.target.file_name for fk in FOREIGN_KEYS])
        )
        .selectExpr(
            *SNAPSHOT_KEY, "file_name AS target", f"{_KEY_ID_SQL} AS missing_id"
        )
        .distinct()
    )
    unmatched_ids = referenced_ids.join(
        target_keys, [*SNAPSHOT_KEY, "target", "missing_id"], "left_anti"
    )
    return unmatched_ids.select(
        *FILE_KEY, "column_name", "missing_id", "records", "first_line_no"
    )


def summarise_violations(records: DataFrame) -> DataFrame:
    """Return one row per invalid snapshot, with its first violation described in `faults`."""

    def summarise_by_snapshot(
        violations: DataFrame, line_no_col: str, message_sql: str
    ) -> DataFrame:
        violation_sql = (
            f"struct(file_name, {line_no_col} AS line_no, {message_sql} AS fault)"
        )
        return violations.groupBy(*SNAPSHOT_KEY).agg(
            *exprs("count(*) found", f"min({violation_sql}) head")
        )

    summaries = union_all(
        [
            summarise_by_snapshot(
                _find_field_violations(records),
                "line_no",
                """CASE problem WHEN 'malformed' THEN 'malformed line'
                                WHEN 'no_value' THEN column_name || ' is required'
                                ELSE 'bad ' || column_name || ' ' || quote(raw_value) END""",
            ),
            summarise_by_snapshot(
                find_duplicate_keys(records),
                "last_line_no",
                "rtrim('repeated key ' || quote(key_id) || ' ' || key_rest)",
            ),
            summarise_by_snapshot(
                find_foreign_key_violations(records),
                "first_line_no",
                "'unknown ' || column_name || ' ' || quote(missing_id)",
            ),
        ]
    )
    return (
        summaries.groupBy(*SNAPSHOT_KEY)
        .agg(*exprs("sum(found) AS found", "min(head) AS head"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "format_string('%s line %d: %s (faults in all: %d)',"
            " head.file_name, head.line_no, head.fault, found) AS faults",
        )
    )


def has_sound_keys(tables: Mapping[Table, DataFrame]) -> bool:
    """Check key uniqueness and referential integrity of one typed schedule in a single shuffle."""

    def stack_keys(table: Table) -> DataFrame:
        key_suffix_sql = f"string({table.key[1]})" if len(table.key) > 1 else "''"
        primary_key_row = f"'{table.name}', {table.key[0]}, {key_suffix_sql}, 1"
        foreign_keys = (fk for fk in FOREIGN_KEYS if fk.table == table)
        rows = [
            primary_key_row,
            *(f"'{fk.target.name}', {fk.column}, '', 0" for fk in foreign_keys),
        ]
        stack_sql = (
            f"stack({len(rows)}, {', '.join(rows)}) AS (target, id, rest, is_key)"
        )
        return tables[table].selectExpr(stack_sql).filter("id IS NOT NULL")

    key_counts = (
        union_all(map(stack_keys, tables)).groupBy("target", "id", "rest").sum("is_key")
    )
    return key_counts.filter("`sum(is_key)` != 1").count() == 0


def count_table_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint, for tables that are already typed.

    For a duplicate key, every row after the first counts as a violation.
    """

    def build_result_sql(
        table: Table, rule: str, columns: Sequence[str], count_sql: str
    ) -> str:
        return (
            f"struct('{table.name}' AS table_name, '{rule}' AS rule,"
            f" '{', '.join(columns)}' AS column_names, {count_sql} AS violations)"
        )

    def check_table_constraints(table: Table) -> DataFrame:
        required_cols = [field.name for field in table.fields if field.required]
        null_counts = (
            f"count_if({name} IS NULL) AS no_{name}" for name in required_cols
        )
        result_exprs = [
            build_result_sql(
                table, "primary_key", table.key, "nvl(sum(copies - 1), 0)"
            ),
            *(
                build_result_sql(table, "not_null", [name], f"nvl(sum(no_{name}), 0)")
                for name in required_cols
            ),
        ]
        key_counts = (
            tables[table]
            .groupBy(*table.key)
            .agg(*exprs("count(*) AS copies", *null_counts))
        )
        return key_counts.selectExpr(f"inline(array({', '.join(result_exprs)}))")

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        target_keys = tables[fk.target].selectExpr(f"{fk.target.key[0]} AS {fk.column}")
        referenced_ids = (
            tables[fk.table]
            .filter(f"{fk.column} IS NOT NULL")
            .groupBy(fk.column)
            .count()
        )
        result_sql = build_result_sql(
            fk.table, "foreign_key", [fk.column], "nvl(sum(count), 0)"
        )
        unmatched_ids = referenced_ids.join(target_keys, fk.column, "left_anti")
        return unmatched_ids.selectExpr(f"inline(array({result_sql}))")

    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.table in tables and fk.target in tables
    ]
    return union_all(
        [*map(check_table_constraints, tables), *map(check_foreign_key, foreign_keys)]
    )
