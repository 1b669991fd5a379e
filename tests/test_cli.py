"""The command-line runner lists the queries and writes a query's result."""

from __future__ import annotations

from compare import rows_of_spark
from starsmith import __main__ as cli
from starsmith.plans import queries as q


def test_lists_every_query(capsys):
    assert cli.main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert "rate_all_players" in listed and "stream_evaluation" in listed and len(listed) == len(set(listed))


def test_writes_a_query_result(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    assert cli.main(["predicted_star_distribution", d, f"{scratch}/out"]) == 0
    got = spark.read.parquet(f"{scratch}/out")
    assert rows_of_spark(got) == rows_of_spark(q.predicted_star_distribution(spark, d))
