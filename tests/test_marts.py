import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import aging
from shelfwise.sources.tables import Tables
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_aging_from_history_equals_the_full_scan(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    history = aging.quantity_history(t.readings("product_id", "quantity", "created_at")).checkpoint()
    newest = history.filter(F.col("day") > aging.UNDATED).agg(F.max("day")).first()[0]
    for as_of in (aging.DEFAULT_AS_OF, newest, newest - dt.timedelta(days=45), dt.date(2020, 1, 1)):
        assert (rows_of_spark(aging.inventory_aging(t, as_of, history=history))
                == rows_of_spark(aging.inventory_aging(t, as_of)))


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")
