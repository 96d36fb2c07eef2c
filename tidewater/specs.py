"""Declared datasets and checks.

The spec tables are configuration: a handful of rows that decide which
columns exist and which checks run.  They are read once on the driver so
that checks become Column expressions in one plan; the data itself never
leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame

DATA_TYPES = ("bigint", "double", "string")


def _config_rows(df: DataFrame, order: str):
    """Spec tables are configuration that shapes the plan, so the driver reads them whole."""
    return df.orderBy(order).collect()


@dataclass(frozen=True)
class Field:
    """One record field: its JSON key, its bronze column and its Spark type."""

    source_path: str
    column_name: str
    data_type: str


@dataclass(frozen=True)
class DatasetSpec:
    """How one API dataset lands and flattens into its bronze table."""

    dataset: str
    record_path: str
    fields: tuple[Field, ...]
    key_columns: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = ()
    min_rows: int = 1
    max_rows: Optional[int] = None

    @property
    def columns(self) -> list[str]:
        return [f.column_name for f in self.fields]

    @property
    def id_column(self) -> str:
        return self.key_columns[0] if self.key_columns else self.fields[0].column_name

    def type_of(self, column: str) -> str:
        for f in self.fields:
            if f.column_name == column:
                return f.data_type
        return "string"


@dataclass(frozen=True)
class CheckSpec:
    """One declared check on a bronze column or a row rule."""

    spec_id: int
    dataset: str
    check_name: str
    kind: str
    column_name: Optional[str] = None
    min_value: Optional[float] = None
    max_value: Optional[float] = None
    pattern: Optional[str] = None
    allowed: Optional[tuple[str, ...]] = None
    max_rate: float = 0.0
    predicate: Optional[str] = None
    severity: str = "error"
    enabled: bool = True


# The three datasets of a shop API as presets: record array key, bronze
# column names and types, keys and required columns.
PRESETS: dict[str, DatasetSpec] = {
    "orders": DatasetSpec(
        "orders", "carts",
        (Field("id", "cart_id", "bigint"), Field("userId", "user_id", "bigint"),
         Field("total", "cart_total", "double"),
         Field("discountedTotal", "cart_discounted_total", "double"),
         Field("totalProducts", "total_products", "bigint"),
         Field("totalQuantity", "total_quantity", "bigint")),
        ("cart_id",), ("cart_id", "user_id")),
    "products": DatasetSpec(
        "products", "products",
        (Field("id", "product_id", "bigint"), Field("title", "title", "string"),
         Field("description", "description", "string"), Field("price", "price", "double"),
         Field("stock", "stock", "bigint")),
        ("product_id",), ("product_id", "price")),
    "users": DatasetSpec(
        "users", "users",
        (Field("id", "user_id", "bigint"), Field("firstName", "first_name", "string"),
         Field("lastName", "last_name", "string"), Field("email", "email", "string"),
         Field("age", "age", "bigint")),
        ("user_id",), ("user_id", "email")),
}


def dataset_specs_from(df: DataFrame) -> list[DatasetSpec]:
    """Read a dataset_specs table (a few configuration rows) into specs."""
    specs = []
    for r in _config_rows(df, "dataset"):
        fields = tuple(Field(f["source_path"], f["column_name"], f["data_type"]) for f in r["fields"])
        for f in fields:
            if f.data_type not in DATA_TYPES:
                raise ValueError(f"unsupported data_type {f.data_type!r} in dataset {r['dataset']}")
        specs.append(DatasetSpec(
            r["dataset"], r["record_path"], fields,
            tuple(r["key_columns"] or ()), tuple(r["required_columns"] or ()),
            int(r["min_rows"]) if r["min_rows"] is not None else 0,
            int(r["max_rows"]) if r["max_rows"] is not None else None))
    return specs


def check_specs_from(df: DataFrame) -> list[CheckSpec]:
    """Read a check_specs table (a few configuration rows) into checks."""
    out = []
    for r in _config_rows(df, "spec_id"):
        out.append(CheckSpec(
            int(r["spec_id"]), r["dataset"], r["check_name"], r["kind"], r["column_name"],
            r["min_value"], r["max_value"], r["pattern"],
            tuple(r["allowed"]) if r["allowed"] is not None else None,
            float(r["max_rate"]), r["predicate"], r["severity"], bool(r["enabled"])))
    return out


def spec_for(specs: list[DatasetSpec], dataset: str) -> DatasetSpec:
    for s in specs:
        if s.dataset == dataset:
            return s
    raise KeyError(f"no dataset spec named {dataset!r}")
