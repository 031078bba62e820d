"""The product record contract: the single source of truth for the schema and validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """Contract field types, mapped to their Spark SQL types."""

    TEXT = "string"
    NUMBER = "double"
    WHOLE_NUMBER = "bigint"
    FLAG = "boolean"
    URI_LIST = "array<string>"


@dataclass(frozen=True)
class Field:
    """A field definition. ``length`` is an inclusive (min, max) range in code points."""

    name: str
    kind: FieldType
    required: bool = False
    length: tuple[int, int] | None = None
    minimum: float | None = None

    @property
    def spark_type(self) -> str:
        return self.kind.value


@dataclass(frozen=True)
class RecordContract:
    """The fields allowed in a record. Any other field is undeclared."""

    fields: tuple[Field, ...]

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self)

    def only(self, names: Iterable[str]) -> RecordContract:
        """Return a contract with only the fields in ``names``, ignoring undeclared names."""
        selected_names = set(names)
        return RecordContract(
            tuple(field for field in self if field.name in selected_names)
        )


# Product fields and the constraints that supplier data must satisfy.
PRODUCT = RecordContract(
    (
        Field("title", FieldType.TEXT, required=True, length=(1, 255)),
        Field("sku", FieldType.TEXT, required=True, length=(1, 100)),
        Field("vendor", FieldType.TEXT, length=(0, 100)),
        Field("product_type", FieldType.TEXT, length=(0, 100)),
        Field("tags", FieldType.TEXT, length=(0, 500)),
        Field("price", FieldType.NUMBER, minimum=0),
        Field("description", FieldType.TEXT, length=(0, 2000)),
        Field("features", FieldType.TEXT, length=(0, 1000)),
        Field("inventory_quantity", FieldType.WHOLE_NUMBER, minimum=0),
        Field("weight", FieldType.NUMBER, minimum=0),
        Field("requires_shipping", FieldType.FLAG),
        Field("taxable", FieldType.FLAG),
        Field("barcode", FieldType.TEXT, length=(0, 50)),
        Field("images", FieldType.URI_LIST),
    )
)

# Fields processed by the cleaning step.
CORE = PRODUCT.only(
    ("title", "sku", "vendor", "product_type", "tags", "price", "description")
)

# Deduplication key: rows that match on these columns are the same product.
PRODUCT_KEY = ("title", "sku")
