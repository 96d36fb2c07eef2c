"""Gold jobs: product sales and customer spending per run, and the check of the totals they rest on."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import carts as K
from tidewater.plans.inputs import Inputs
from tidewater.session import work_dir
from tidewater.sources import responses as R
from tidewater.sources.envelopes import bronze_of
from tidewater.sources.sinks import written_runs


def check_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts whose stated totals disagree with their line items, per run and source."""
    inp = Inputs(spark, tables_dir)
    return K.order_totals_check(K.orders_with_lines(inp.responses, inp.spec("orders")), R.runs(inp.responses))


def _counted_carts(inp: Inputs) -> DataFrame:
    spec = inp.spec("orders")
    return K.counted_carts(K.orders_with_lines(inp.responses, spec), spec, inp.checks)


def gold_product_sales(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Sales of each product in each run's snapshot, written by run; a rerun replaces its own runs and sources."""
    inp = Inputs(spark, tables_dir)
    spec = inp.spec("products")
    sales = K.product_sales(_counted_carts(inp), bronze_of(inp.wide(["products"]), spec), spec)
    return written_runs(sales, out or work_dir(spark, "gold_product_sales"), R.runs(inp.responses))


def gold_customer_spending(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Carts and spending of each user in each run's snapshot, written by run; a rerun replaces its own runs and sources."""
    inp = Inputs(spark, tables_dir)
    spec = inp.spec("users")
    spending = K.customer_spending(_counted_carts(inp), bronze_of(inp.wide(["users"]), spec), spec)
    return written_runs(spending, out or work_dir(spark, "gold_customer_spending"), R.runs(inp.responses))


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products most often bought together, per run and source."""
    return K.basket_pairs(_counted_carts(Inputs(spark, tables_dir)))
