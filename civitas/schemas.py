"""Typed warehouse tables: column types and the declared constraints of each.

Spark's Parquet tables accept ``NOT NULL`` in DDL but do not enforce it, so the
rules are kept here and enforced in the plan (see ``civitas.operators.constraints``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

# The column types used by the warehouse tables.
_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType()}

# Default maximum string width (characters) of warehouse string columns.
DEFAULT_WIDTH = 256
# Review texts may be much longer.
REVIEW_TEXT_WIDTH = 65535

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
HOURS_COLUMNS = tuple(f"hours_{d.lower()}" for d in WEEKDAYS)

COMPLIMENT_COLUMNS = (
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema and declared constraints."""

    name: str
    ddl: str
    key: str | None = None
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def fields(self) -> list[tuple[str, str]]:
        """(column, type) pairs from ``ddl``, a comma-separated list of 'name type'."""
        pairs = [part.split() for part in self.ddl.split(",")]
        return [(name, type_name) for name, type_name in pairs]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, _TYPES[t], True) for name, t in self.fields])

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def width(self, column: str) -> int:
        return self.widths.get(column, DEFAULT_WIDTH)

    def string_columns(self) -> list[str]:
        return [name for name, t in self.fields if t == "string"]


BUSINESSES = TableSpec(
    name="businesses",
    ddl=(
        "business_id string, name string, address string, city string, state string, "
        "postal_code string, latitude double, longitude double, stars double, review_count int, "
        "is_open int, " + ", ".join(f"{c} string" for c in HOURS_COLUMNS)
    ),
    key="business_id",
    not_null=("business_id", "name"),
)

USERS = TableSpec(
    name="users",
    ddl=(
        "user_id string, name string, review_count int, member_since string, useful int, "
        "funny int, fans int, average_stars double, " + ", ".join(f"{c} int" for c in COMPLIMENT_COLUMNS)
    ),
    key="user_id",
    not_null=("user_id", "name"),
)

REVIEWS = TableSpec(
    name="reviews",
    ddl=(
        "review_id string, user_id string, business_id string, stars double, date string, "
        "text string, useful int, funny int, cool int"
    ),
    key="review_id",
    not_null=("review_id",),
    widths={"text": REVIEW_TEXT_WIDTH},
)

DEMOGRAPHICS = TableSpec(
    name="demographics",
    ddl=(
        "total_population int, female_population double, count int, foreign_born double, "
        "state_code string, average_household_size double, city string, race string, "
        "male_population double, median_age double, number_of_veterans double, state string"
    ),
)

TAX_CLIMATE = TableSpec(
    name="tax_climate",
    ddl=(
        "state string, overall_rank int, corporate_tax_rank int, individual_income_tax_rank int, "
        "sales_tax_rank int, property_tax_rank int, unemployment_insurance_tax_rank int"
    ),
    not_null=("state",),
)

RANK_COLUMNS = (
    "overall_rank", "corporate_tax_rank", "individual_income_tax_rank",
    "sales_tax_rank", "property_tax_rank", "unemployment_insurance_tax_rank",
)

STATE_SUMMARY = TableSpec(
    name="state_summary",
    ddl=(
        "state string, " + ", ".join(f"{c} int" for c in RANK_COLUMNS) + ", "
        "num_businesses bigint, num_open_businesses bigint, avg_review_count double, avg_review_rating double"
    ),
    not_null=("state",),
)

CITY_SUMMARY = TableSpec(
    name="city_summary",
    ddl=(
        "state string, state_code string, city string, median_age double, male_population int, "
        "female_population int, total_population int, number_of_veterans int, foreign_born int, "
        "average_household_size double, num_businesses bigint, num_open_businesses bigint, "
        "avg_review_count double, avg_review_rating double"
    ),
    not_null=("state", "state_code"),
)

# The five tables loaded from sources, in load order, and all seven published tables.
LOADED_TABLES = (BUSINESSES, USERS, REVIEWS, DEMOGRAPHICS, TAX_CLIMATE)
PUBLISHED_TABLES = LOADED_TABLES + (STATE_SUMMARY, CITY_SUMMARY)
