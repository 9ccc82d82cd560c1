"""CSV exports for reporting tools, written to round-trip exactly.

Each table is a directory of part files with a header. Quoting follows RFC 4180, and spaces,
backslashes and line breaks in labels are preserved. Null is written as an empty field, so empty
strings read back as null.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, expr, lit, replace, when
from pyspark.sql.types import StructType

from outturn.session import run_concurrently
from outturn.storage.publishing import Publication, replacing

# Spark's defaults trim whitespace, escape with backslashes and auto-detect the line separator.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so cap the rows in each file that a single task has to read.
ROWS_PER_FILE = 2_000_000

# Gzip files cannot be split into byte ranges, so they get a lower row limit.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 200_000}

_MANIFEST = "manifest.json"


def write_csv(rows: DataFrame, path: str, packed: bool = False) -> None:
    """Write `rows` as CSV, replacing the table at `path` only after the write succeeds.

    If `packed` is set, part files are gzip-compressed (`*.csv.gz`) to save space.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        _write_new_csv(rows, staging_path, packed)


def write_csv_columns(
    rows: DataFrame, columns: Mapping[str, Column], path: str, line_sep: str = "\r\n"
) -> None:
    """Replace the CSV table at `path` with `columns` of `rows`, allowing arbitrary header names.

    Spark's CSV writer rejects column names that differ only in case, so lines are built manually.
    """

    def format_line(fields: list[Column]) -> Column:
        return concat_ws(",", *[_quote_field(field.cast("string")) for field in fields])

    header = concat(format_line([lit(name) for name in columns]), lit(line_sep))
    # The low 33 bits are the row index within a partition; a new file starts every ROWS_PER_FILE.
    is_file_start = expr(
        f"monotonically_increasing_id() % {1 << 33} % {ROWS_PER_FILE} = 0"
    )
    lines_df = rows.select(
        concat_ws("", when(is_file_start, header), format_line([*columns.values()]))
    )
    with replacing(rows.sparkSession, path) as staging_path:
        lines_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).text(
            staging_path, lineSep=line_sep
        )


def _write_new_csv(rows: DataFrame, path: str, packed: bool = False) -> None:
    file_options = _GZIP_OPTIONS if packed else {"maxRecordsPerFile": ROWS_PER_FILE}
    rows.write.options(**_CSV_OPTIONS, **file_options, emptyValue="").csv(path)


def _quote_field(field: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.rlike('[",\r\n]'), quoted).otherwise(coalesce(field, lit("")))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV table with an explicit schema.

    The job fails on a header that does not match `schema` or on a malformed field. Exports are
    machine-generated, so either one means that this is not the expected table.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine="true",
        mode="FAILFAST",
        enforceSchema="false",
        enableDateTimeParsingFallback="false",
    )
    return reader.csv(path)


class CsvExport:
    """A set of CSV tables in one directory that must stay consistent, such as a star schema.

    Tables have stable paths, `<folder>/<table>`, because reporting tools reference them directly.
    `manifest.json` records their schemas. No table is replaced until all new ones are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.publication = Publication(spark, folder, "csv_export")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables as a unit. If any write fails, the previous export is kept."""
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        with self.publication.draft() as staging_dir:
            dfs_by_path = {
                f"{staging_dir.uri}/{name}": df for name, df in tables.items()
            }
            run_concurrently(
                self.spark,
                [
                    partial(_write_new_csv, dfs_by_path[path], path)
                    for path in dfs_by_path
                ],
            )
            (staging_dir / _MANIFEST).write_text(json.dumps(schemas))
            self.publication.release(staging_dir)

    def path(self, table: str) -> str:
        """Return the URI of a table's directory."""
        return self.publication.locate(table).uri

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return list(self._schemas())

    def read(self, table: str) -> DataFrame:
        """Read a published table with the schema recorded in the manifest."""
        return read_csv(
            self.spark, self.path(table), StructType.fromJson(self._schemas()[table])
        )

    def _schemas(self) -> dict[str, dict]:
        manifest = self.publication.locate(_MANIFEST)
        if not manifest.exists():
            raise FileNotFoundError(f"no export has written {manifest.uri}")
        return json.loads(manifest.read_text())
