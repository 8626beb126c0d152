"""Declarations of the captured source tables.

Each source table is declared once, in its logical types. Everything else is
derived from that declaration: the wire schema used to parse flat change
messages, the envelope schema, the decoders of the transform layer and the
checks of the source database's constraints.

Column kinds:

* ``id``     -- integer key or reference, ``bigint`` on the wire and decoded.
* ``text``   -- character data, kept byte for byte; ``max_length`` counts code points.
* ``date``   -- days since 1970-01-01 on the wire, ``date`` once decoded.
* ``amount`` -- ``NUMERIC(precision, scale)`` sent as base64 of the big-endian
  two's-complement unscaled integer, ``decimal(precision, scale)`` once decoded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    max_length: int | None = None
    precision: int = 15
    scale: int = 2

    def __post_init__(self) -> None:
        if self.kind not in ("id", "text", "date", "amount"):
            raise ValueError(f"unknown column kind {self.kind!r} for {self.name}")
        if self.kind == "amount" and self.precision > 18:
            raise ValueError("amounts wider than 8 bytes (precision > 18) are not supported")

    @property
    def wire_type(self) -> DataType:
        """Type of the column as landed in the raw layer (still wire-encoded)."""
        return LongType() if self.kind == "id" else StringType()

    @property
    def decoded_type(self) -> DataType:
        if self.kind == "id":
            return LongType()
        if self.kind == "date":
            return DateType()
        if self.kind == "amount":
            return DecimalType(self.precision, self.scale)
        return StringType()

    @property
    def json_types(self) -> tuple[str, ...]:
        """Variant type names a well-typed JSON value of this column may have."""
        if self.kind in ("id", "date"):
            return ("BIGINT",)
        return ("STRING",)


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: tuple[tuple[str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def wire_schema(self) -> StructType:
        return StructType([StructField(c.name, c.wire_type, True) for c in self.columns])

    @property
    def decoded_schema(self) -> StructType:
        return StructType([StructField(c.name, c.decoded_type, True) for c in self.columns])

    def flat_topic(self, prefix: str = "source.public") -> str:
        return f"{prefix}.{self.name}"

    def envelope_topic(self, prefix: str = "dbserver1.public") -> str:
        return f"{prefix}.{self.name}"


@dataclass(frozen=True)
class Catalog:
    """A set of source tables captured together from one database."""

    tables: tuple[TableSpec, ...]
    schema_name: str = "public"
    flat_prefix: str = "source.public"
    envelope_prefix: str = "dbserver1.public"
    heartbeat_prefix: str = "__debezium-heartbeat"

    def __getitem__(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def all_columns(self) -> list[ColumnSpec]:
        """Union of the columns of every table, first declaration wins, in table order."""
        seen: dict[str, ColumnSpec] = {}
        for t in self.tables:
            for c in t.columns:
                seen.setdefault(c.name, c)
        return list(seen.values())

    def landing_columns(self) -> list[ColumnSpec]:
        """Columns of the combined raw landing layout: ids first, then the other fields."""
        cols = self.all_columns()
        return [c for c in cols if c.kind == "id"] + [c for c in cols if c.kind != "id"]

    def union_wire_schema(self) -> StructType:
        return StructType([StructField(c.name, c.wire_type, True) for c in self.landing_columns()])

    def envelope_schema(self) -> StructType:
        """Schema of a change envelope whose row images may belong to any table."""
        row = self.union_wire_schema()
        source = StructType(
            [
                StructField("version", StringType()),
                StructField("connector", StringType()),
                StructField("name", StringType()),
                StructField("ts_ms", LongType()),
                StructField("snapshot", StringType()),
                StructField("db", StringType()),
                StructField("sequence", StringType()),
                StructField("schema", StringType()),
                StructField("table", StringType()),
                StructField("txId", LongType()),
                StructField("lsn", LongType()),
                StructField("xmin", LongType()),
            ]
        )
        transaction = StructType(
            [
                StructField("id", StringType()),
                StructField("total_order", LongType()),
                StructField("data_collection_order", LongType()),
            ]
        )
        return StructType(
            [
                StructField("before", row),
                StructField("after", row),
                StructField("source", source),
                StructField("op", StringType()),
                StructField("ts_ms", LongType()),
                StructField("transaction", transaction),
            ]
        )


def _id(name: str) -> ColumnSpec:
    return ColumnSpec(name, "id")


# The property-management database: building complexes (condominios), residents
# (moradores), properties (imoveis) and transactions (transacoes), with the NOT NULL
# columns, VARCHAR limits and foreign keys of the source schema.
CONDOMINIOS = TableSpec(
    "condominios",
    "condominio_id",
    (_id("condominio_id"), ColumnSpec("nome", "text", max_length=255), ColumnSpec("endereco", "text")),
)
MORADORES = TableSpec(
    "moradores",
    "morador_id",
    (
        _id("morador_id"),
        ColumnSpec("nome", "text", max_length=255),
        _id("condominio_id"),
        ColumnSpec("data_registro", "date"),
    ),
    foreign_keys=(("condominio_id", "condominios"),),
)
IMOVEIS = TableSpec(
    "imoveis",
    "imovel_id",
    (
        _id("imovel_id"),
        ColumnSpec("tipo", "text", max_length=50),
        _id("condominio_id"),
        ColumnSpec("valor", "amount", precision=15, scale=2),
    ),
    foreign_keys=(("condominio_id", "condominios"),),
)
TRANSACOES = TableSpec(
    "transacoes",
    "transacao_id",
    (
        _id("transacao_id"),
        _id("imovel_id"),
        _id("morador_id"),
        ColumnSpec("data_transacao", "date"),
        ColumnSpec("valor_transacao", "amount", precision=15, scale=2),
    ),
    foreign_keys=(("imovel_id", "imoveis"), ("morador_id", "moradores")),
)

PROPERTY_CATALOG = Catalog((CONDOMINIOS, MORADORES, IMOVEIS, TRANSACOES))

# Landing coordinates kept next to every raw row.
LANDING_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp")
