"""Near duplicates are found at other thresholds than the usual one."""

from __future__ import annotations

import pytest

from spark_insights.llm.near_duplicates import band_count, least_equal_bits, near_duplicates


def test_pairs_at_a_low_threshold_are_found(spark):
    # Each pair has 40 words in common and 20 of its own on either side: exactly 50 %.
    rows = [(2 * p + side, " ".join([f"p{p}w{i}" for i in range(40)] + [f"p{p}s{side}w{i}" for i in range(20)])) for p in range(100) for side in (0, 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=50).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_sketch_bounds_follow_the_threshold():
    assert (band_count(80), least_equal_bits(80)) == (32, 92)
    with pytest.raises(ValueError, match="only 5 %"):
        band_count(5)
