"""Table specs as value objects. Schemas are declared and applied on read, never inferred."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from lakewarden.functions.sql import quote

# Supported storage formats, mapped to the InputFormat class recorded in the catalog.
INPUT_FORMAT_CLASSES = {
    "textfile": "org.apache.hadoop.mapred.TextInputFormat",
    "sequencefile": "org.apache.hadoop.mapred.SequenceFileInputFormat",
    "parquet": "org.apache.hadoop.hive.ql.io.parquet.MapredParquetInputFormat",
    "orc": "org.apache.hadoop.hive.ql.io.orc.OrcInputFormat",
    "avro": "org.apache.hadoop.hive.ql.io.avro.AvroContainerInputFormat",
    "rcfile": "org.apache.hadoop.hive.ql.io.RCFileInputFormat",
}
DEFAULT_FORMAT = "textfile"
DELIMITED_SERDE = "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe"
CSV_SERDE = "org.apache.hadoop.hive.serde2.OpenCSVSerde"
HEADER_PROPERTY = "skip.header.line.count"


@dataclass(frozen=True)
class Column:
    """A column definition. ``type`` is any Spark SQL type, including ``varchar(n)``."""

    name: str
    type: str = "string"
    comment: str | None = None

    @property
    def plain_type(self) -> str:
        """The normalized type: lowercase, with spaces removed."""
        return self.type.lower().replace(" ", "")

    @property
    def width(self) -> int | None:
        """The maximum length of a ``char`` or ``varchar`` column, or None for other types."""
        match = re.fullmatch(r"(?:var)?char\((\d+)\)", self.plain_type)
        return int(match.group(1)) if match else None

    @property
    def value_type(self) -> str:
        """The type used in DataFrames, where ``char`` and ``varchar`` map to ``string``."""
        return "string" if self.width is not None else self.plain_type


class Delimiters(NamedTuple):
    """The separators, escape settings and null marker of a delimited text format."""

    field: str = "|"
    escape: str | None = None
    item: str = "\x02"
    map_key: str = "\x03"
    line: str | None = None
    null: str = "\\N"
    escape_line_breaks: bool = False


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage settings of a table whose files are in ``location``."""

    name: str
    columns: tuple[Column, ...]
    partition_keys: tuple[Column, ...] = ()
    location: str | None = None
    stored_as: str | None = None
    comment: str | None = None
    bucket_columns: tuple[str, ...] = ()
    num_buckets: int | None = None
    serde: str | None = None
    serde_properties: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def all_columns(self) -> tuple[Column, ...]:
        return (*self.columns, *self.partition_keys)

    @property
    def column_names(self) -> list[str]:
        """The data column names, followed by the partition key names."""
        return [column.name for column in self.all_columns]

    @property
    def key_names(self) -> list[str]:
        return [key.name for key in self.partition_keys]

    @property
    def schema(self) -> str:
        """The read schema as DDL. It includes partition keys so ``01`` is not inferred as 1."""
        return columns_to_ddl(self.all_columns)

    @property
    def storage_format(self) -> str:
        """The lowercase format name, defaulting to text. Raises ValueError if it is unknown."""
        name = (self.stored_as or DEFAULT_FORMAT).lower()
        if name not in INPUT_FORMAT_CLASSES:
            supported_formats = ", ".join(INPUT_FORMAT_CLASSES)
            raise ValueError(
                f"{self.name}: unknown format {self.stored_as!r}; use one of {supported_formats}"
            )
        return name

    @property
    def is_text(self) -> bool:
        return self.storage_format == "textfile"

    @property
    def is_csv(self) -> bool:
        """Whether the table uses the quoted CSV SerDe rather than plain delimited text."""
        return (self.serde or "").lower() == CSV_SERDE.lower()

    @property
    def header_lines(self) -> int:
        return int(self.table_property(HEADER_PROPERTY, "0"))

    @property
    def compression(self) -> str | None:
        """The compression codec. The format-specific property overrides ``write.compression``."""
        default_codec = self.table_property("write.compression")
        codec = self.table_property(f"{self.storage_format}.compress", default_codec)
        return codec and codec.lower()

    @property
    def delimiters(self) -> Delimiters:
        defaults = Delimiters()
        get_property = self.serde_property
        return Delimiters(
            field=get_property("field.delim", defaults.field),
            escape=get_property("escape.delim"),
            # Fall back to the misspelled key used by older catalogs.
            item=get_property(
                "collection.delim", get_property("colelction.delim", defaults.item)
            ),
            map_key=get_property("mapkey.delim", defaults.map_key),
            line=get_property("line.delim"),
            null=get_property("serialization.null.format", defaults.null),
            escape_line_breaks=get_property("serialization.escape.crlf", "").lower()
            == "true",
        )

    def table_property(self, key: str, default: str | None = None) -> str | None:
        return _get_case_insensitive(self.properties, key, default)

    def serde_property(self, key: str, default: str | None = None) -> str | None:
        return _get_case_insensitive(self.serde_properties, key, default)

    def at(self, location: str) -> Self:
        """Return a copy of this spec with a different location."""
        return replace(self, location=str(location))

    def without_header(self) -> Self:
        """Return a copy of this spec for files with no header lines."""
        properties = {
            k: v for k, v in self.properties.items() if k.lower() != HEADER_PROPERTY
        }
        return replace(self, properties=properties)

    def unpartitioned(self) -> Self:
        """Return a copy of this spec with the partition keys stored as regular data columns."""
        return replace(self, columns=self.all_columns, partition_keys=())

    def one_partition(self, folder: str) -> Self:
        """Return a standalone spec for one partition folder, with the data columns only."""
        return replace(self, partition_keys=(), location=str(folder))


@dataclass(frozen=True)
class Feed:
    """A type of incoming file, and the raw and typed tables it is loaded into.

    A file belongs to the feed if its name fully matches ``file_pattern``. ``partition_values``
    maps each partition key to a value template, where ``$1`` is the pattern's first capture group.
    ``renames`` maps raw column names to typed column names where they differ.
    """

    name: str
    file_pattern: str
    partition_values: Mapping[str, str]
    raw: TableSpec
    typed: TableSpec
    renames: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unmapped_columns := set(self.typed.columns) - set(self.field_targets):
            names = ", ".join(sorted(column.name for column in unmapped_columns))
            raise ValueError(f"{self.name}: no raw field for the columns {names}")

    @property
    def field_targets(self) -> list[Column | None]:
        """The target typed column for each raw field, in order, or None for dropped fields."""
        typed_by_name = {column.name: column for column in self.typed.columns}
        return [
            typed_by_name.get(self.renames.get(raw.name, raw.name))
            for raw in self.raw.columns
        ]


def columns_to_ddl(columns: tuple[Column, ...]) -> str:
    return ", ".join(f"{quote(column.name)} {column.value_type}" for column in columns)


def _get_case_insensitive(
    properties: Mapping[str, str], key: str, default: str | None
) -> str | None:
    return {name.lower(): value for name, value in properties.items()}.get(
        key.lower(), default
    )
