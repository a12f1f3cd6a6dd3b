import pytest

from shelfwise.__main__ import main
from shelfwise.sources.tables import Tables


def test_list_names_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    names = {line.split()[0] for line in lines}
    assert {"current_stock", "publish_marts", "stream_batch_ingest", "stock_turnover"} <= names
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_output(spark, sf_small, scratch):
    main(["run", "low_stock", "--source", sf_small, "--output", f"{scratch}/low"])
    assert spark.read.parquet(f"{scratch}/low").count() >= 0
    assert "quantity" in spark.read.parquet(f"{scratch}/low").columns


@pytest.mark.parametrize("job,table", [("managers", "managers"), ("products", "products"), ("facts", "inventory")])
def test_loads_append_once(spark, sf_small, scratch, job, table):
    landed = Tables(spark, sf_small)
    before = 0
    if job != "facts":
        before = landed.table(table).count()
        landed.table(table).write.parquet(f"{scratch}/{table}")
    counts = []
    for _ in range(2):
        main(["load", job, "--source", sf_small, "--target", scratch])
        counts.append(Tables(spark, scratch).table(table).count())
    assert before < counts[0] == counts[1]
