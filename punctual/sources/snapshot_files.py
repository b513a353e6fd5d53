"""Read unzipped GTFS directories into a DataFrame of numbered lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from punctual.functions.csv_fields import has_unclosed_quote
from punctual.operators.planning import exprs
from punctual.operators.schedule_files import FILE_KEY
from punctual.schemas import SCHEDULE_TABLES, SNAPSHOT_LINES, Table
from punctual.scratch import stage
from punctual.sources.filesystem import Folder

_HAS_OPEN_QUOTE = (
    """contains(line_text, '"') AND regexp_count(line_text, '"') % 2 = 1"""
)


def schedule_paths(spark: SparkSession, folder: str) -> dict[Table, str]:
    """Map each table to its snapshot file. Raises `FileNotFoundError` listing any missing files."""
    snapshot = Folder(spark, folder)
    if not snapshot.exists():
        raise FileNotFoundError(f"there is no snapshot folder {folder}")
    file_names = set(snapshot.names())
    if missing := [
        table.file_name
        for table in SCHEDULE_TABLES
        if table.file_name not in file_names
    ]:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    return {table: f"{snapshot.path}/{table.file_name}" for table in SCHEDULE_TABLES}


def read_snapshot(
    spark: SparkSession, folder: str, source_name: str, snapshot_date: date
) -> DataFrame:
    """Read one snapshot's schedule files as numbered lines."""
    paths = list(schedule_paths(spark, folder).values())
    return _read_numbered_lines(spark, paths, lit(source_name), lit(snapshot_date))


def read_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all snapshots matching `<root>/<source name>/<YYYY-MM-DD>/*.txt` as numbered lines."""
    paths = [f"{root}/*/????-??-??/*.txt"]
    return _read_numbered_lines(
        spark, paths, path_segment(-3), path_segment(-2).cast("date")
    )


def path_segment(position: int) -> Column:
    """Extract a segment of the row's input file path. Position -1 is the file name."""
    segment = f"split_part(_metadata.file_path, '/', {position})"
    return expr(f"url_decode(replace({segment}, '+', '%2B'))")


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], source_name: Column, snapshot_date: Column
) -> DataFrame:
    """Number lines within each file split, then offset by the line count of preceding splits."""
    lines = stage(
        spark.read.text(paths, lineSep="\n").select(
            source_name.alias("source_name"),
            snapshot_date.alias("snapshot_date"),
            *exprs("_metadata.file_name", "_metadata.file_block_start AS split"),
            *exprs("monotonically_increasing_id() AS serial", "value AS line_text"),
        ),
        "lines",
    )
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_stats = (
        lines.groupBy(*FILE_KEY, "split")
        .agg(
            *exprs("count(*) AS size", "min(serial) AS first_serial"),
            expr(f"count_if({_HAS_OPEN_QUOTE}) AS open_quotes"),
        )
        .withColumn("lines_before", F.sum("size").over(preceding_window))
        .withColumn("open_quotes_before", F.sum("open_quotes").over(preceding_window))
    )
    split_stats = stage(split_stats, "splits")
    numbered_lines = lines.join(split_stats, [*FILE_KEY, "split"]).selectExpr(
        "*", "nvl(lines_before, 0) + serial - first_serial + 1 AS line_no"
    )
    if split_stats.filter("open_quotes > 0").isEmpty():
        return numbered_lines.select(*SNAPSHOT_LINES.columns)
    return _merge_multiline_records(numbered_lines)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each CSV record with quoted line breaks into one row, keeping its first line number.

    A multiline record spans from a line with an odd number of quotes to the next such line in the
    file, with no length limit. If the quote does not open a field, or is still unclosed at the end
    of the file, the line is left unchanged and flagged as malformed downstream.
    """
    split_window = Window.partitionBy(*FILE_KEY, "split").orderBy("line_no")
    record_index = (
        lines.filter(_HAS_OPEN_QUOTE)
        .withColumn("nth", row_number().over(split_window))
        .groupBy(*FILE_KEY, expr("(nvl(open_quotes_before, 0) + nth - 1) div 2"))
        .agg(
            *exprs("min(line_no) AS start", "max(line_no) AS end"),
            expr(f"min_by({has_unclosed_quote('line_text')}, line_no) AS opens_field"),
        )
        .filter("opens_field")
        .selectExpr(*FILE_KEY, "start", "explode(sequence(start, end)) AS line_no")
    )
    record_index = stage(record_index, "wrapped")
    join_keys = [*FILE_KEY, "line_no"]
    merged_text_sql = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    merged_records = (
        lines.join(record_index, join_keys)
        .groupBy(*FILE_KEY, "start")
        .agg(expr(f"{merged_text_sql} AS line_text"))
        .withColumnRenamed("start", "line_no")
    )
    single_line_records = lines.join(record_index, join_keys, "left_anti").select(
        *SNAPSHOT_LINES.columns
    )
    return single_line_records.unionByName(stage(merged_records, "joined"))
