"""Sources: the dataset catalog, file and line streams, and topics."""

from tillstream.sources.catalog import Catalog, Dataset, normalize_catalog
from tillstream.sources.files import (
    csv_stream,
    file_stream,
    infer_json_schema,
    json_stream,
    line_stream,
    parquet_stream,
    socket_line_stream,
)
from tillstream.sources.kafka import kafka_options, kafka_stream, kafka_table

__all__ = [
    "Catalog",
    "Dataset",
    "csv_stream",
    "file_stream",
    "infer_json_schema",
    "json_stream",
    "kafka_options",
    "kafka_stream",
    "kafka_table",
    "line_stream",
    "normalize_catalog",
    "parquet_stream",
    "socket_line_stream",
]
