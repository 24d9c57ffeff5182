"""CSV dumps of the source database: one directory per table, holding UTF-8 files with headers.

The dialect matches standard database exports: records end in a line feed, quotes are escaped by
doubling, backslashes are literal, an unquoted empty field is null and a quoted empty field is an
empty string.
"""

import uuid
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillhouse.session import run_concurrently
from tillhouse.sources.files import FileSystem
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL and the parser drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Read amounts with extra scale, because the reader would otherwise silently round them to cents.
_WIDE_DECIMAL = DecimalType(38, 18)


class LandingError(ValueError):
    """Raised when a dump is missing a table or has a record that violates the table's schema."""


def write_dump(spark: SparkSession, source_dir: str, dump_dir: str) -> None:
    """Export the eight source tables to `dump_dir`, which must not already contain them."""
    source = Source(spark, source_dir)

    def write_table(table: str) -> None:
        source.table(table).write.options(**_CSV_OPTIONS).csv(f"{dump_dir}/{table}")

    run_concurrently(spark, [partial(write_table, table) for table in SOURCE_SCHEMAS])


def land_dump(spark: SparkSession, dump_dir: str, landing_dir: str) -> Source:
    """Atomically publish the dump's eight tables to `landing_dir`, typed but untransformed."""
    fs = FileSystem(spark, dump_dir)
    if missing_tables := [
        table for table in SOURCE_SCHEMAS if not fs.names_in(f"{dump_dir}/{table}")
    ]:
        raise LandingError(f"{dump_dir} lacks {', '.join(missing_tables)}")
    draft = Draft(spark, landing_dir)

    def load_table(table: str) -> None:
        try:
            draft.replace(
                table, read_csv(spark, f"{dump_dir}/{table}", SOURCE_SCHEMAS[table])
            )
        except (Py4JJavaError, PySparkException) as exc:
            raise LandingError(f"{table} in {dump_dir} could not be landed") from exc

    run_concurrently(spark, [partial(load_table, table) for table in SOURCE_SCHEMAS])
    draft.publish()
    return Source(spark, landing_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on a wrong header, field count or type, or a null required value."""
    widened_fields = [
        (
            StructField(field.name, _WIDE_DECIMAL)
            if isinstance(field.dataType, DecimalType)
            else field
        )
        for field in schema
    ]
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Only string columns can contain line breaks. The large tables have no string columns, so
        # their files stay splittable.
        multiLine=any(isinstance(field.dataType, StringType) for field in schema),
        # Any field equal to nullValue is also read as null, so use a sentinel that never occurs.
        nullValue=uuid.uuid4().hex,
    ).csv(path, schema=StructType(widened_fields))
    return raw_df.select([_validate_field(field) for field in schema])


def _validate_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    cast_value = raw_value.try_cast(field.dataType)
    is_valid = (
        cast_value.eqNullSafe(raw_value) if field.nullable else cast_value == raw_value
    )
    expected_type = field.dataType.simpleString() + (
        "" if field.nullable else " not null"
    )
    error_message = F.format_string(
        f"{field.name}: %s is no {expected_type}", raw_value.cast("string")
    )
    return (
        F.when(is_valid, cast_value)
        .otherwise(F.raise_error(error_message))
        .alias(field.name)
    )
