"""File and line sources.

A file stream watches a folder and reads each new file once; the files it
has read are recorded in the query's checkpoint, so a restart reads no file
twice.  Schemas are declared, never guessed per batch: ``infer_json_schema``
scans the files present once, before the stream starts, when no declared
schema exists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.json import decode_json_fields, is_json_object
from tillstream.schemas import INVOICE_SCHEMA, LINE_SCHEMA
from tillstream.session import case_sensitive


ANY_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    fmt: str,
    path: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = None,
    clean_source: str | None = None,
    archive_dir: str | None = None,
    latest_first: bool = False,
    max_file_age: str = ANY_AGE,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A stream of new files of ``fmt`` under the folder ``path``.

    ``max_files_per_trigger`` admits at most that many new files per
    micro-batch, oldest modification time first.  ``clean_source`` is off by
    default; ``"delete"`` or ``"archive"`` (with ``archive_dir``) removes a
    file once the batch that read it has committed.

    A file is read whatever its modification time.  Spark itself passes over
    files dated more than ``max_file_age`` before the newest one, and forgets
    the names of files of that age; lower it only where files never arrive
    with an old date and the list of names grows too long.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", True)
    if clean_source is not None:
        if clean_source not in ("delete", "archive"):
            raise ValueError("clean_source is 'delete' or 'archive'")
        if clean_source == "archive" and not archive_dir:
            raise ValueError("archiving needs an archive folder")
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def json_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = INVOICE_SCHEMA,
    with_file_name: bool = False,
    **kwargs,
) -> DataFrame:
    """JSON-lines files decoded line by line with ``schema``.

    Lines are read as text (cut at line feeds only, so a carriage return
    before one is JSON white space); blank lines give no row; a line that
    is not one well-formed JSON object gives a row of nulls; a mistyped
    field is null while its siblings survive; unknown keys are ignored.
    ``with_file_name`` adds the name of the file each row came from, as
    ``file_name`` in front.
    """
    options = {"lineSep": "\n", **kwargs.pop("options", {})}
    lines = file_stream(spark, "text", path, LINE_SCHEMA, options=options, **kwargs)
    if with_file_name:
        lines = lines.select(F.col("_metadata.file_name").alias("file_name"), "value")
    return decode_json_lines(lines, schema, ["file_name"] if with_file_name else [])


def decode_json_lines(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Lines of JSON files, in a column ``value``, decoded as ``json_stream`` does."""
    return decode_json_fields(lines.filter(F.regexp_replace("value", r"\s", "") != ""), "value", schema, keep)


def csv_stream(spark: SparkSession, path: str, columns: list[str], **kwargs) -> DataFrame:
    """CSV files with a header row, every column read as a string.

    Header lines are skipped, quoted fields unquoted, an empty field is null
    and nothing is trimmed.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {"header": "true", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", **kwargs.pop("options", {})}
    return file_stream(spark, "csv", path, schema, options=options, **kwargs)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType = INVOICE_SCHEMA, **kwargs) -> DataFrame:
    """New Parquet files read with ``schema``; columns not in it are not read."""
    return file_stream(spark, "parquet", path, schema, **kwargs)


def line_stream(
    spark: SparkSession, path: str, fmt: str = "text", schema: T.StructType | None = None, **kwargs
) -> DataFrame:
    """Text lines as a replayable stream.

    ``fmt="text"`` reads plain text files, one row per line in a column
    ``value``; lines end at line feeds only, so a carriage return stays.  Lines kept in a columnar format (``parquet``, ``json``) keep
    their other columns, such as a line id; null lines deliver nothing.
    """
    if fmt == "text":
        options = {"lineSep": "\n", **kwargs.pop("options", {})}
        return file_stream(spark, "text", path, LINE_SCHEMA, options=options, **kwargs)
    if schema is None:
        raise ValueError("a columnar line source needs its schema")
    return file_stream(spark, fmt, path, schema, **kwargs).filter(F.col("value").isNotNull())


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket.  The socket source runs on the driver
    and cannot replay after a failure; prefer ``line_stream`` on a landing
    folder for anything that must survive a restart."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


def infer_json_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Infer a schema from the JSON-lines files present under ``path``.

    A distributed job: every task infers the types of its lines and the
    results merge.  Integers of any length infer as bigint, numbers with a fraction or
    exponent as double, mixed strings and numbers as string, and struct
    fields come out sorted by name.  If any line is not a JSON object a
    ``_corrupt_record`` string column is added.  Keys are compared
    case-sensitively, so every spelling becomes its own field; a stream
    read with such a schema must run while the session resolves names
    case-sensitively (see ``case_sensitive``).
    """
    with case_sensitive(spark):
        schema = spark.read.option("samplingRatio", float(sampling_ratio)).json(path).schema
    lines = spark.read.option("lineSep", "\n").text(path).filter(F.col("value").rlike(r"\S"))
    fields = {f.name: T.StructField(f.name, _whole_as_bigint(f.dataType)) for f in schema.fields}
    if "_corrupt_record" not in fields and lines.filter(~is_json_object("value")).limit(1).count():
        fields["_corrupt_record"] = T.StructField("_corrupt_record", T.StringType())
    return T.StructType([fields[name] for name in sorted(fields)])


def _whole_as_bigint(kind: T.DataType) -> T.DataType:
    """Spark infers integers beyond 64 bits as decimals; one such value must
    not change the type of a field."""
    if isinstance(kind, T.DecimalType):
        return T.LongType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_whole_as_bigint(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _whole_as_bigint(f.dataType)) for f in kind.fields])
    return kind
