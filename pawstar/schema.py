"""Column layout of the raw sale record, the star schema and its dimensions."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 49 record columns of a raw sale, in file order, with their batch types.
RECORD_TYPES: dict[str, str] = {
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_age": "int",
    "customer_email": "string",
    "customer_country": "string",
    "customer_postal_code": "string",
    "customer_pet_type": "string",
    "customer_pet_name": "string",
    "customer_pet_breed": "string",
    "seller_first_name": "string",
    "seller_last_name": "string",
    "seller_email": "string",
    "seller_country": "string",
    "seller_postal_code": "string",
    "product_name": "string",
    "product_category": "string",
    "product_release_date": "date",
    "product_brand": "string",
    "product_color": "string",
    "product_size": "string",
    "product_price": "double",
    "product_quantity": "int",
    "pet_category": "string",
    "product_weight": "double",
    "product_material": "string",
    "product_description": "string",
    "product_rating": "double",
    "product_reviews": "int",
    "product_expiry_date": "date",
    "store_name": "string",
    "store_location": "string",
    "store_city": "string",
    "store_state": "string",
    "store_country": "string",
    "store_phone": "string",
    "store_email": "string",
    "supplier_name": "string",
    "supplier_contact": "string",
    "supplier_email": "string",
    "supplier_phone": "string",
    "supplier_address": "string",
    "supplier_city": "string",
    "supplier_country": "string",
    "sale_date": "date",
    "sale_customer_id": "int",
    "sale_seller_id": "int",
    "sale_product_id": "int",
    "sale_quantity": "int",
    "sale_total_price": "double",
}
RECORD_COLUMNS: list[str] = list(RECORD_TYPES)
STRING_COLUMNS: list[str] = [c for c, t in RECORD_TYPES.items() if t == "string"]
TYPED_COLUMNS: list[str] = [c for c, t in RECORD_TYPES.items() if t != "string"]

# Raw text table as read from the files: file name, line id, then the record.
RAW_TEXT_COLUMNS: list[str] = ["source_file", "id", *RECORD_COLUMNS]

# Longest allowed length of a dimension string, in code points; the free-text
# description is exempt.
MAX_LABEL_LENGTH = 50
UNBOUNDED_COLUMNS = frozenset({"product_description"})

WRITTEN_BY = "written_by"  # of a member: offset of the message whose attributes it holds

FACT_COLUMNS: dict[str, str] = {
    "sale_id": "bigint",
    "customer_id": "bigint",
    "seller_id": "bigint",
    "product_id": "bigint",
    "store_id": "bigint",
    "supplier_id": "bigint",
    "sale_date": "date",
    "sale_quantity": "int",
    "sale_total_price": "double",
    "source_id": "bigint",
}


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table, surrogate id, natural key and attributes.

    ``columns`` is the stored column order after the id.  ``defaults`` fill a
    NULL key part before lookup in the batch and stream profiles.
    """

    name: str
    table: str
    id_col: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    @property
    def stored_columns(self) -> list[str]:
        return [self.id_col, *self.columns]

    @property
    def string_columns(self) -> list[str]:
        return [c for c in self.columns if RECORD_TYPES[c] == "string"]


CUSTOMER = DimensionSpec(
    name="customer",
    table="dim_customer",
    id_col="customer_id",
    key=("customer_email",),
    columns=(
        "customer_first_name", "customer_last_name", "customer_age", "customer_email",
        "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed",
    ),
)
SELLER = DimensionSpec(
    name="seller",
    table="dim_seller",
    id_col="seller_id",
    key=("seller_email",),
    columns=(
        "seller_first_name", "seller_last_name", "seller_email", "seller_country",
        "seller_postal_code",
    ),
)
# Missing brand and colour are stored as 'Unknown', a missing size as 'Standard'.
PRODUCT = DimensionSpec(
    name="product",
    table="dim_product",
    id_col="product_id",
    key=(
        "product_name", "product_category", "product_release_date", "product_brand",
        "product_color", "product_size",
    ),
    columns=(
        "product_name", "product_category", "product_release_date", "product_brand",
        "product_color", "product_size", "product_price", "product_quantity",
        "pet_category", "product_weight", "product_material", "product_description",
        "product_rating", "product_reviews", "product_expiry_date",
    ),
    defaults={"product_brand": "Unknown", "product_color": "Unknown", "product_size": "Standard"},
)
STORE = DimensionSpec(
    name="store",
    table="dim_store",
    id_col="store_id",
    key=("store_email", "store_phone"),
    columns=(
        "store_name", "store_location", "store_city", "store_state", "store_country",
        "store_phone", "store_email",
    ),
)
SUPPLIER = DimensionSpec(
    name="supplier",
    table="dim_supplier",
    id_col="supplier_id",
    key=("supplier_email",),
    columns=(
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
        "supplier_address", "supplier_city", "supplier_country",
    ),
)

DIMENSIONS: tuple[DimensionSpec, ...] = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
DIMENSION_BY_NAME: dict[str, DimensionSpec] = {d.name: d for d in DIMENSIONS}
STAR_TABLES: list[str] = [d.table for d in DIMENSIONS] + ["fact_sales"]


def ddl(columns: dict[str, str]) -> str:
    """Spark DDL string for an ordered name -> type mapping."""
    return ", ".join(f"{name} {typ}" for name, typ in columns.items())


def dimension_ddl(spec: DimensionSpec) -> str:
    cols = {spec.id_col: "bigint"}
    cols.update({c: RECORD_TYPES[c] for c in spec.columns})
    return ddl(cols)
