"""Recommended settings and shuffle sizing."""

from shiftledger.session import RECOMMENDED_CONF, shuffle_partitions_for


def test_shuffle_partitions_cover_the_largest_shuffle():
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(256 << 20) == 1
    assert shuffle_partitions_for((256 << 20) + 1) == 2
    assert shuffle_partitions_for(10 * (1 << 40)) == 40960


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"]
