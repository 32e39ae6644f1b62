"""Session sizing."""

from tillroll.session import MB, scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * MB)
    big = scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 * 5 // 2 // (256 * MB))
    mid = scale_settings(1024**4)
    assert int(mid["spark.sql.shuffle.partitions"]) == 10240
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
