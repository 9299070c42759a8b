"""Loads that run at the same time over one folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from shopflow.sources.sinks import TableStore


def test_tables_written_at_the_same_time_are_all_published(spark, tmp_path):
    def write(job: int) -> None:
        for turn in range(10):
            TableStore(spark, str(tmp_path), "aside_").write(spark.range(job * 100 + turn), f"table_{job}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    for job in range(4):
        assert spark.table(f"aside_table_{job}").count() == job * 100 + 9
        # A later session finds the last version from what the folder holds.
        spark.sql(f"DROP VIEW aside_table_{job}")
        assert TableStore(spark, str(tmp_path), "aside_").read(f"table_{job}").count() == job * 100 + 9
