"""A catalog of named datasets: format, location and read options.

The catalog is a parameter: build one from ``Dataset`` entries or from a
table of links (``name, format, path, options``).  Opening a name reads it
as a table or as a stream with the entry's own format and options.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.session import case_sensitive
from tillstream.sources.files import ANY_AGE, decode_json_lines
from tillstream.streaming.queries import Sink

# Formats that read from a location given as an option, not a path.
_PATHLESS = {"kafka", "socket", "rate"}
# File-stream options that a bounded read does not take.
_STREAM_ONLY = {"maxfilespertrigger", "maxbytespertrigger", "cleansource", "sourcearchivedir", "latestfirst",
                "maxfileage", "filenameonly"}


@dataclass(frozen=True)
class Dataset:
    """One catalog entry.  ``format`` is what is actually read."""

    name: str
    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: T.StructType | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "format", self.format.strip().lower())
        object.__setattr__(self, "options", _dedupe_options(self.options.items()))


def _dedupe_options(pairs: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Keys compare case-insensitively, as Spark's reader options do; a
    repeated key keeps its last value (under its last spelling)."""
    out: dict[str, tuple[str, str]] = {}
    for key, value in pairs:
        out.pop(key.lower(), None)
        out[key.lower()] = (key, value)
    return {k: v for k, v in out.values()}


class Catalog:
    """Named datasets.  An unknown name raises ``KeyError``."""

    def __init__(self, entries: Iterable[Dataset]):
        self._entries = {e.name: e for e in entries}

    @classmethod
    def from_links(cls, links: DataFrame) -> "Catalog":
        """Build from a links table.  The table is configuration (a handful
        of rows), so it is read on the driver."""
        entries = []
        for row in normalize_catalog(links).collect():
            entries.append(Dataset(row["name"], row["format"], row["path"], dict(row["options"] or {})))
        return cls(entries)

    def names(self) -> list[str]:
        return sorted(self._entries)

    def entry(self, name: str) -> Dataset:
        if name not in self._entries:
            raise KeyError(f"no dataset named {name!r} in the catalog")
        return self._entries[name]

    def load(
        self,
        spark: SparkSession,
        name: str,
        streaming: bool = False,
        schema: T.StructType | None = None,
        **extra_options: str,
    ) -> DataFrame:
        """Open ``name`` as a table, or as a stream when ``streaming``.

        A file stream needs a fixed schema: the given one, else the entry's,
        else one inferred once from the files present (a bounded read of
        the same location), never one guessed per batch.

        JSON lines with a fixed schema are decoded as ``json_stream`` decodes
        them, both ways, so a table and a stream of one entry agree.
        """
        entry = self.entry(name)
        reader = (spark.readStream if streaming else spark.read).format(entry.format)
        options = _dedupe_options([*entry.options.items(), *extra_options.items()])
        if streaming and entry.format not in _PATHLESS:
            reader = reader.option("maxFileAge", ANY_AGE)
        if options:
            reader = reader.options(**options)
        fixed = schema if schema is not None else entry.schema
        if fixed is None and streaming and entry.format not in _PATHLESS:
            batch_options = {k: v for k, v in options.items() if k.lower() not in _STREAM_ONLY}
            with case_sensitive(spark):
                fixed = spark.read.format(entry.format).options(**batch_options).load(entry.path).schema
        if entry.format == "json" and fixed is not None and not any(k.lower() == "multiline" for k in options):
            return decode_json_lines(reader.format("text").option("lineSep", "\n").load(entry.path), fixed)
        if fixed is not None:
            reader = reader.schema(fixed)
        return reader.load() if entry.format in _PATHLESS else reader.load(entry.path)

    def sink(self, name: str, trigger: Mapping[str, object] | None = None, output_mode: str = "append") -> Sink:
        """The entry as a streaming sink: a folder for file formats, the
        entry's options (servers, topic) for a topic."""
        entry = self.entry(name)
        path = None if entry.format in _PATHLESS else entry.path
        return Sink(entry.format, path, dict(entry.options), output_mode, dict(trigger or {}))


def rows_and_time_range(dataset: DataFrame, time: str = "CreatedTime") -> DataFrame:
    """One row: the dataset's rows, and the least and greatest whole number in
    its ``time`` column, whatever the column's type."""
    moment = F.col(time).try_cast("bigint")
    return dataset.agg(F.count(F.lit(1)).alias("rows"), F.min(moment).alias("first"), F.max(moment).alias("last"))


def normalize_catalog(links: DataFrame) -> DataFrame:
    """The links table resolved as the catalog reads it: format lower-cased
    and trimmed; options as a map in which a key repeated in one entry keeps
    its last value (keys compared case-insensitively); a null option list is
    an empty map.  Runs as one projection."""
    options = F.coalesce(F.col("options"), F.array().cast("array<struct<key:string,value:string>>"))
    last_wins = F.filter(
        options,
        lambda o, i: ~F.exists(
            F.slice(options, i + 2, F.greatest(F.size(options), F.lit(1))),
            lambda later: F.lower(later["key"]) == F.lower(o["key"]),
        ),
    )
    return links.select(
        "name",
        F.lower(F.regexp_replace("format", r"^\s+|\s+$", "")).alias("format"),
        "path",
        F.map_from_entries(last_wins).alias("options"),
    )
