from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from feedwright.session import get_session
from tests.support import session_settings


def test_get_session_preserves_existing_session_config(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(1) as executor:
        assert (
            get_session("again") is spark
            and executor.submit(get_session, "again").result() is spark
        )
    assert spark.conf.getAll == original_conf


def test_get_session_applies_overrides_to_existing_session(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {conf_key: "5"}):
        assert get_session("again", settings={conf_key: "7"}).conf.get(conf_key) == "7"
