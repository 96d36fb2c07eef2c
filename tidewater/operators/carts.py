"""Carts with the line items nested in them: reconciled totals, product sales, customer spending.

Lines are typed where a body is read and stay an array of the cart's row, so
checks on them need no row per line.  Only the sales table explodes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import typed_value
from tidewater.operators.silver import apply_rules, dedup_per_run, drop_unusable, rules_of
from tidewater.sources.envelopes import latest_records, parse_envelopes, typed_struct
from tidewater.sources.responses import successful
from tidewater.specs import CheckSpec, DatasetSpec, Field

#: The record key that holds a cart's lines, and the fields of a line with their types.
LINES_KEY = "products"
LINE_FIELDS = (Field("id", "product_id", "bigint"), Field("quantity", "quantity", "bigint"),
               Field("total", "total", "double"), Field("discountedTotal", "discounted_total", "double"))
#: Amounts this close are equal: half a cent.
CENT = 0.005


def typed_lines(record: Column) -> Column:
    """A cart record's lines with typed fields; NULL if it has no array of them.  A null line has NULL values."""
    lines = F.try_variant_get(record[LINES_KEY], "$", "array<variant>")
    return F.transform(lines, lambda line: F.when(line.isNotNull() & ~F.is_variant_null(line), F.struct(*[
        typed_value(F.try_variant_get(line, f"$.{f.source_path}", "variant"), f.data_type).alias(f.column_name) for f in LINE_FIELDS])))


def orders_with_lines(responses: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Bronze orders rows with ``lines``, and the ``page`` and ``pos`` they were read from."""
    orders = responses.filter(F.col("dataset") == spec.dataset)
    parsed = parse_envelopes(successful(orders), [spec], {spec.dataset: [Field(LINES_KEY, "lines", "string")]})
    typed = F.transform("records", lambda rec: F.struct(*typed_struct(rec, spec.fields), typed_lines(rec).alias("lines")))
    return latest_records(parsed, typed, [*spec.columns, "lines"]).drop("dataset", "response_id")


def _total(lines: Column, field: str) -> Column:
    """The sum of a field over all lines, NULL if one of them has none; 0 for no lines."""
    kind = next(f.data_type for f in LINE_FIELDS if f.column_name == field)
    return F.aggregate(lines, F.lit(0).cast(kind), lambda total, line: total + line[field])


def order_totals_check(orders: DataFrame, run_grid: DataFrame) -> DataFrame:
    """Per run and source: carts whose stated totals disagree with their lines.

    A comparison with a NULL or NaN on either side never counts, nor does a
    cart without lines.  Runs without carts have a row of zeros and pass.
    """
    lines = F.col("lines")

    def apart(stated: str, field: str) -> Column:
        difference = F.abs(F.col(stated) - _total(lines, field))
        return ~F.isnan(difference) & (difference > CENT)

    wrong = {"wrong_count": F.col("total_products") != F.when(lines.isNotNull(), F.size(lines)),
             "wrong_quantity": F.col("total_quantity") != _total(lines, "quantity"),
             "wrong_total": apart("cart_total", "total"),
             "wrong_discounted": apart("cart_discounted_total", "discounted_total")}
    counts = orders.groupBy("run_id", "source").agg(F.count("*").alias("orders_rows"), *[F.count_if(w).alias(c) for c, w in wrong.items()])
    out = run_grid.join(counts, ["run_id", "source"], "left").na.fill(0, ["orders_rows", *wrong])
    return out.select("run_id", "source", "orders_rows", *wrong, (sum(F.col(c) for c in wrong) == 0).alias("passed"))


def counted_carts(orders: DataFrame, spec: DatasetSpec, checks: list[CheckSpec]) -> DataFrame:
    """The carts that sales and spending count: usable, keeping all rules, one per run, source and cart id.

    Of repeats the smallest by the record's other columns counts, as in
    silver; if they are equal, the one served first.
    """
    rows = drop_unusable(orders, spec).filter("kept").drop("reasons", "kept")
    rows = apply_rules(rows, rules_of(checks, spec.dataset)).filter("kept").drop("broken", "kept")
    others = [c for c in spec.columns if c != spec.id_column]
    one = rows.groupBy("run_id", "source", spec.id_column).agg(F.min(F.struct(*others, "page", "pos", "lines")).alias("_r"))
    return one.select("run_id", "source", spec.id_column, *[F.col(f"_r.{c}").alias(c) for c in [*others, "lines"]])


def _sum(c: str) -> Column:
    """The sum of a column's numbers, 0 if there are none."""
    kept = F.when(~F.isnan(c), F.col(c))
    return F.coalesce(F.sum(kept), F.lit(0)).alias(c)


def product_sales(carts: DataFrame, products: DataFrame, products_spec: DatasetSpec) -> DataFrame:
    """Carts, units and revenue per run, source and product, next to the product's title in that run's catalog.

    Lines without a product id form a group of their own.  Sums skip NULL and NaN.
    """
    lines = (carts.select("run_id", "source", "cart_id", F.explode("lines").alias("line")).filter("line is not null")
             .select("run_id", "source", "cart_id", "line.product_id", F.col("line.quantity").alias("units"), F.col("line.discounted_total").alias("revenue")))
    # first per cart: then a product's carts are counted without a set of all their ids
    per_cart = lines.groupBy("run_id", "source", "product_id", "cart_id").agg(_sum("units"), _sum("revenue"))
    sales = per_cart.groupBy("run_id", "source", "product_id").agg(F.count("*").alias("carts"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    catalog = (dedup_per_run(products.filter("product_id is not null"), products_spec)
               .select("run_id", "source", "product_id", "title", F.lit(True).alias("in_catalog")))
    return (sales.join(catalog, ["run_id", "source", "product_id"], "left")
            .select("run_id", "source", "product_id", "title", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "carts", "units", "revenue"))


def customer_spending(carts: DataFrame, users: DataFrame, users_spec: DatasetSpec) -> DataFrame:
    """Carts and spending per run, source and user, next to the user's name; users without carts have zeros.

    Carts without a user form a group of their own.  Sums skip NULL and NaN.
    """
    sums = {"units": "total_quantity", "list_total": "cart_total", "spent": "cart_discounted_total"}
    spent = (carts.select("run_id", "source", "user_id", *[F.col(c).alias(name) for name, c in sums.items()])
             .groupBy("run_id", "source", "user_id").agg(F.count("*").alias("carts"), *[_sum(c) for c in sums]))
    known = (dedup_per_run(users.filter("user_id is not null"), users_spec)
             .select("run_id", "source", "user_id", "first_name", "last_name", F.lit(True).alias("in_users")))
    return (spent.join(known, ["run_id", "source", "user_id"], "full_outer").na.fill(0, ["carts", *sums])
            .select("run_id", "source", "user_id", F.coalesce("in_users", F.lit(False)).alias("in_users"), "first_name", "last_name", "carts", *sums))


def basket_pairs(carts: DataFrame, top: int = 20, min_carts: int = 3) -> DataFrame:
    """The ``top`` pairs of products that most carts of a run and source hold together, with their lift.

    A lift over 1 means that the two are bought together more often than if
    chosen independently.  Products in fewer than ``min_carts`` carts can't
    be part of a pair that reaches this number, so they are left out before
    pairs are formed: a huge cart of rare products gives none.
    """
    feed = ["run_id", "source"]
    held = (carts.select(*feed, "cart_id", F.explode(F.array_distinct(F.transform("lines", lambda line: line["product_id"]))).alias("product"))
            .filter("product is not null"))
    counts = held.groupBy(*feed, "product").agg(F.count("*").alias("n")).filter(F.col("n") >= min_carts)
    baskets = (held.join(counts, [*feed, "product"]).groupBy(*feed, "cart_id")
               .agg(F.sort_array(F.collect_list(F.struct("product", "n"))).alias("items")))
    first = baskets.select(*feed, "items", F.posexplode("items").alias("pos", "a"))
    pairs = (first.select(*feed, "a", F.explode(F.expr("slice(items, pos + 2, size(items))")).alias("b"))
             .groupBy(*feed, "a", "b").agg(F.count("*").alias("carts")).filter(F.col("carts") >= min_carts))
    order = Window.partitionBy(*feed).orderBy(F.desc("carts"), "a.product", "b.product")
    best = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = carts.groupBy(*feed).agg(F.count("*").alias("total"))
    return (best.join(total, feed).select(*feed, F.col("rank").cast("bigint"), F.col("a.product").alias("product_id"), F.col("b.product").alias("other_product_id"),
                                          "carts", (F.col("carts") * F.col("total") / (F.col("a.n") * F.col("b.n"))).alias("lift")))
