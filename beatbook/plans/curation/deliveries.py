"""Read CSV deliveries from front desks permissively, or load them and quarantine invalid lines."""

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from beatbook.functions import to_aliased_columns
from beatbook.functions.parsing import read_date
from beatbook.operators.frames import with_columns_evaluated_once, run_concurrently
from beatbook.operators.joins import join_lookup
from beatbook.sources.batches import BatchStore
from beatbook.sources.csv_files import DIALECT
from beatbook.sources.folder import DataFolder
from beatbook.sources.lines import list_files, read_lines
from beatbook.sources.schemas import (
    CURATED_SCHEMA,
    REPORT_COLUMNS,
    TEXT_SCHEMA,
    to_ddl_schema,
    cast_columns,
)
from beatbook.sources.scratch import (
    checkpoint,
    materialize,
    create_scratch_dir,
    truncate_lineage,
)

OUTCOMES = ("loaded", "bad_header", "bad_shape", "bad_id", "bad_date")

QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string, reason string"
LEDGER_SCHEMA = to_ddl_schema(
    {"file_name": "string", "data_lines": "bigint", **dict.fromkeys(OUTCOMES, "bigint")}
)

# A field is quoted, with inner quotes doubled, or has no quotes. Possessive quantifiers avoid backtracking.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(REPORT_COLUMNS) - 1}}}\z'"
)
_REPORT_NUMBER_PATTERN = r"r'^[0-9]{1,18}\z'"


class DeliveryStore:
    """Loaded incidents, quarantined lines and a ledger of files, committed together per load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = BatchStore(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Load the files in ``lines`` that are not yet in the ledger."""
        batch_id = self.folder.next_batch()
        new_files = truncate_lineage(
            check_headers(lines).join(self.ledger(), "file_name", "left_anti")
        )
        if new_files.isEmpty():
            return
        validated_lines = checkpoint(validate_lines(lines, new_files))
        tables = {
            "incidents": cast_columns(
                validated_lines.filter("outcome = 'loaded'").select("fields.*")
            ),
            "quarantine": validated_lines.filter("outcome != 'loaded'").selectExpr(
                "file_name",
                "bigint(line_no) AS line_no",
                "raw_line",
                "outcome AS reason",
            ),
            "ledger": count_outcomes(validated_lines, new_files),
        }
        writes = (
            partial(self.folder.write, batch_id, name, df)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        self.folder.commit(batch_id)

    def incidents(self) -> DataFrame:
        """Return the loaded lines as typed incidents."""
        return self.folder.read("incidents", CURATED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, line number and rejection reason."""
        return self.folder.read("quarantine", QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return every processed file with its data line count per outcome."""
        return self.folder.read("ledger", LEDGER_SCHEMA)


def check_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_ok`` per file: whether line 1 has one field per column, ignoring any BOM."""
    header_expr = r"regexp_replace(raw_line, r'^\x{FEFF}', '')"
    header_ok_expr = (
        f"bool_or(line_no = 1 AND {header_expr} RLIKE {_VALID_LINE_PATTERN})"
    )
    return lines.groupBy("file_name").agg(*to_aliased_columns(header_ok=header_ok_expr))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into string ``fields``, skipping headers and empty or space-only lines."""
    data_lines = lines.filter("line_no != 1 AND trim(raw_line) != ''")
    return data_lines.withColumn("fields", from_csv("raw_line", TEXT_SCHEMA, DIALECT))


def validate_lines(lines: DataFrame, checked_files: DataFrame) -> DataFrame:
    """Return the data lines of the checked files with their ``fields`` and validation ``outcome``."""
    parsed = parse_data_lines(join_lookup(lines, checked_files, ["file_name"]))
    outcome_expr = f"""CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN raw_line NOT RLIKE {_VALID_LINE_PATTERN} THEN 'bad_shape'
        WHEN (fields.dr_no RLIKE {_REPORT_NUMBER_PATTERN}) IS NOT TRUE THEN 'bad_id'
        WHEN {read_date("fields.date_rptd")} IS NULL THEN 'bad_date'
        WHEN {read_date("fields.date_occ")} IS NULL THEN 'bad_date'
        ELSE 'loaded' END"""
    return with_columns_evaluated_once(parsed, outcome=outcome_expr).selectExpr(
        "file_name",
        "line_no",
        "outcome",
        "IF(outcome = 'loaded', fields, NULL) AS fields",
        "IF(outcome = 'loaded', NULL, raw_line) AS raw_line",
    )


def count_outcomes(validated_lines: DataFrame, checked_files: DataFrame) -> DataFrame:
    """Build the ledger rows for a load. Files without data lines get zero counts."""
    outcomes = validated_lines.select("file_name", "outcome").unionByName(
        checked_files.select("file_name"), allowMissingColumns=True
    )
    count_exprs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
    return outcomes.groupBy("file_name").agg(
        *to_aliased_columns(data_lines="count(outcome)", **count_exprs)
    )


def csv_directory_scan(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read a directory of CSV files with headers as strings, padding or truncating ragged rows."""
    return parse_data_lines(read_lines(spark, inbox_dir)).select(
        "file_name", "fields.*"
    )


def load_csv_files(
    spark: SparkSession, inbox_dir: str, out_dir: str, files_per_load: int = 10_000
) -> DataFrame:
    """Load new CSV files from a directory, quarantine invalid lines, and return the file ledger.

    A backlog is processed in batches of ``files_per_load`` files, each committed separately.
    """
    store = DeliveryStore(spark, out_dir)
    new_files = list_files(spark, inbox_dir).join(
        store.ledger(), "file_name", "left_anti"
    )
    pending_files = (row.file_name for row in materialize(new_files).toLocalIterator())
    while file_names := list(islice(pending_files, files_per_load)):
        store.load(read_lines(spark, inbox_dir, file_names))
    return store.ledger()


def load_csv_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the files in ``extract_lines``, quarantine invalid lines, and return the file ledger."""
    store = DeliveryStore(spark, out_dir or create_scratch_dir(spark, "deliveries"))
    store.load(DataFolder(spark, data_dir).table("extract_lines"))
    return store.ledger()
