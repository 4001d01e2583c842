"""The feature table kept current batch by batch."""

from __future__ import annotations

from strata.sources.tables import read_table
from strata.streaming.gold import GoldMaintainer, merged_stream


def test_a_batch_is_read_once(spark, sf0001, work_dir):
    batch = merged_stream(*(read_table(spark, sf0001, name) for name in ("bronze_rows", "bronze_manifest")))
    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    maintainer = GoldMaintainer(spark, f"{work_dir}/state", f"{work_dir}/gold")
    maintainer.update(batch.mapInArrow(counted, batch.schema), 0)
    assert seen.value == batch.count()
    assert not maintainer.gold().isEmpty()
