import pytest

from leadtime.session import run_concurrently, session_settings
from leadtime.streaming.runner import LARGE_STATE_CONF, SMALL_STATE_CONF


def test_session_settings_restores_conf_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session_settings(
        spark, LARGE_STATE_CONF | SMALL_STATE_CONF
    ):
        assert spark.conf.getAll == original_conf | LARGE_STATE_CONF | SMALL_STATE_CONF
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
