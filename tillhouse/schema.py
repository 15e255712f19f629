"""Schema definitions for sales extracts and warehouse tables."""

from collections.abc import Iterable
from dataclasses import dataclass

TEXT = "string"
DATE = "date"
INTEGER = "int"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


@dataclass(frozen=True)
class Field:
    """A staging column definition: CSV header, column name, data type and optional maximum length."""

    header: str
    name: str
    type: str
    max_length: int | None = None


# Required extract columns in their usual order, with their staging types and maximum string
# lengths. The "Loyality" misspelling matches the point-of-sale source data.
EXTRACT_FIELDS = (
    Field("OrderDate", "order_date", DATE),
    Field("OrderID", "order_id", TEXT, 50),
    Field("StoreID", "store_id", TEXT, 50),
    Field("CustomerID", "customer_id", TEXT, 50),
    Field("ProductID", "product_id", TEXT, 50),
    Field("Quantity", "quantity", INTEGER),
    Field("OrderAmount", "order_amount", MONEY),
    Field("DiscountAmount", "discount_amount", MONEY),
    Field("ShippingCost", "shipping_cost", MONEY),
    Field("TotalAmount", "total_amount", MONEY),
    Field("StoreName", "store_name", TEXT, 255),
    Field("StoreType", "store_type", TEXT, 100),
    Field("StoreOpeningDate", "store_opening_date", DATE),
    Field("StoreAddress", "store_address", TEXT, 255),
    Field("StoreCity", "store_city", TEXT, 100),
    Field("StoreState", "store_state", TEXT, 100),
    Field("StoreZipCode", "store_zip_code", TEXT, 20),
    Field("StoreCountry", "store_country", TEXT, 100),
    Field("StoreRegion", "store_region", TEXT, 50),
    Field("StoreManagerName", "store_manager_name", TEXT, 255),
    Field("FirstName", "first_name", TEXT, 100),
    Field("LastName", "last_name", TEXT, 100),
    Field("Gender", "gender", TEXT, 20),
    Field("DOB", "dob", DATE),
    Field("Email", "email", TEXT, 255),
    Field("CustomerAddress", "customer_address", TEXT, 255),
    Field("CustomerCity", "customer_city", TEXT, 100),
    Field("CustomerState", "customer_state", TEXT, 100),
    Field("CustomerZipCode", "customer_zip_code", TEXT, 20),
    Field("CustomerCountry", "customer_country", TEXT, 100),
    Field("LoyalityProgramID", "loyality_program_id", TEXT, 50),
    Field("ProductName", "product_name", TEXT, 255),
    Field("Category", "category", TEXT, 100),
    Field("Brand", "brand", TEXT, 100),
    Field("UnitPrice", "unit_price", MONEY),
    Field("ProgramName", "program_name", TEXT, 255),
    Field("TierLevel", "tier_level", TEXT, 50),
    Field("PointsMultiplier", "points_multiplier", "decimal(9,2)"),
    Field("AnnualFee", "annual_fee", MONEY),
)
STAGING_FIELDS = (*EXTRACT_FIELDS, Field("SourceFile", "source_file", TEXT, 255))
DATE_FIELDS = tuple(field for field in STAGING_FIELDS if field.type == DATE)
TEXT_FIELDS = tuple(field for field in STAGING_FIELDS if field.type == TEXT)
NUMBER_FIELDS = tuple(
    field for field in STAGING_FIELDS if field.type not in (TEXT, DATE)
)

EXTRACT_COLUMNS = tuple(field.name for field in EXTRACT_FIELDS)
STAGING_COLUMNS = tuple(field.name for field in STAGING_FIELDS)

PROGRAM_ID = "loyality_program_id"
REQUIRED_IDS = ("store_id", "customer_id", "product_id")
MEASURES = (
    "quantity",
    "order_amount",
    "discount_amount",
    "shipping_cost",
    "total_amount",
)
FACT_COLUMNS = (
    "sales_id",
    "date_key",
    "order_id",
    *REQUIRED_IDS,
    PROGRAM_ID,
    *MEASURES,
    "source_file",
)

# Table names have a namespace prefix: stg (staging), dw (dimensional model) or audit (data quality findings).
STAGING = "stg_sales"
REJECTS = "stg_rejects"
FILE_LOG = "stg_files"
CALENDAR = "dw_dates"
PROGRAMS = "dw_programs"
CUSTOMERS = "dw_customers"
PRODUCTS = "dw_products"
STORES = "dw_stores"
FACT = "dw_sales"
KEY_VIOLATIONS = "audit_key_violations"


@dataclass(frozen=True)
class Dimension:
    """A current-state dimension whose columns are denormalized onto each sales line. The first column is its key."""

    name: str
    table: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[1:]


LOYALTY = Dimension(
    "loyalty",
    PROGRAMS,
    (PROGRAM_ID, "program_name", "tier_level", "points_multiplier", "annual_fee"),
)
CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    (
        "customer_id",
        "first_name",
        "last_name",
        "gender",
        "dob",
        "email",
        "customer_address",
        "customer_city",
        "customer_state",
        "customer_zip_code",
        "customer_country",
        PROGRAM_ID,
    ),
)
PRODUCT = Dimension(
    "product",
    PRODUCTS,
    ("product_id", "product_name", "category", "brand", "unit_price"),
)
STORE = Dimension(
    "store",
    STORES,
    (
        "store_id",
        "store_name",
        "store_type",
        "store_opening_date",
        "store_address",
        "store_city",
        "store_state",
        "store_zip_code",
        "store_country",
        "store_region",
        "store_manager_name",
    ),
)
DIMENSIONS = (LOYALTY, CUSTOMER, PRODUCT, STORE)

_COLUMN_TYPES = {"sales_id": "bigint", "date_key": INTEGER} | {
    f.name: f.type for f in STAGING_FIELDS
}


def build_ddl(columns: Iterable[str]) -> str:
    """Build a Spark DDL schema string for the given staging or fact columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
