"""Reading landed CSV files and the cleaning of frames with header names."""

from __future__ import annotations

import os

import pytest

from strata.operators.silver import clean_frame


def test_wide_frame_cleaning_matches_the_record_rules(spark):
    # Made up for the test: padded names and junk values.
    df = spark.createDataFrame(
        [(" Kenya\t", "", "2001.0", "2.8e2"), ("World", "", "2000", "0"), (None, "", "2000", "1"), ("Peru", "", "abc", "1"), ("Peru", "", "2002", "1d")],
        " Entity string, Code string, YEAR string, `Sh Mlr Incd P3` string",
    )
    got = sorted(tuple(r) for r in clean_frame(df, "SH_MLR_INCD_P3").collect())
    assert got == [("Kenya", 2001, 280.0, False), ("None", 2000, 1.0, False), ("World", 2000, 0.0, True)]
    with pytest.raises(Exception, match="lacks an entity, year or measure column"):
        clean_frame(df, "deaths").collect()
