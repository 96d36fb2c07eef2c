import brute
import pytest

from tidewater.plans import bronze


@pytest.mark.parametrize("dataset", ["orders", "products", "users"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_bronze_matches_plain_python(spark, request, which, dataset):
    tables_dir = request.getfixturevalue(which)
    fn = {"orders": bronze.bronze_orders, "products": bronze.bronze_products, "users": bronze.bronze_users}[dataset]
    got = brute.norm_rows(tuple(r) for r in fn(spark, tables_dir).collect())
    want = brute.norm_rows(brute.bronze(tables_dir, dataset))
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_inferred_record_schema_matches_plain_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = brute.norm_rows(tuple(r) for r in bronze.infer_record_schema(spark, tables_dir).collect())
    want = brute.norm_rows(brute.inferred_fields(tables_dir))
    assert got == want
