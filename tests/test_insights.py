from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import insights as ins
from shelfwise.sources.tables import Tables


@pytest.mark.parametrize("revenues,classes", [((), ["A", "A"]), (("-3.00", "-7.00"), ["A", "A"]), (("9.00", "1.00"), ["A", "B"])])
def test_top_product_is_always_a(spark, revenues, classes):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    sales = [(i + 1, i + 1, Decimal(r)) for i, r in enumerate(revenues)]
    sales = spark.createDataFrame(sales, "sale_id long, product_id long, total_revenue decimal(10,2)")
    for name, dtype in (("warehouse_id", "long"), ("units_sold", "int"), ("unit_price", "decimal(10,2)")):
        sales = sales.withColumn(name, F.lit(None).cast(dtype))
    t = Tables(spark, "/nonexistent", {"products": products, "product_sales": sales})
    assert [r.abc_class for r in ins.abc_classification(t).orderBy("revenue_rank").collect()] == classes
