"""How landed files are dealt to the batches of a stream."""

from __future__ import annotations

import os

from tarmac.sources import tables
from tarmac.streaming import jobs


def test_small_files_share_a_batch(spark, small_root, tmp_path):
    tables.flights(spark, small_root).repartition(5).write.parquet(f"{tmp_path}/landing")
    jobs.stream_heatmap(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [name for name in os.listdir(f"{tmp_path}/checkpoint/commits") if name.isdigit()] == ["0"]
