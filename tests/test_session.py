"""The shared work folder."""

from clickguard.session import fresh_dir, work_root


def test_work_root_comes_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_local_session_without_a_setting_gets_its_own_folder(spark, monkeypatch):
    from pyspark.sql.conf import RuntimeConfig

    real_get = RuntimeConfig.get

    def without_setting(self, key, *default):
        if key == "spark.checkpoint.dir":
            return None
        return real_get(self, key, *default)

    monkeypatch.setattr(RuntimeConfig, "get", without_setting)
    root = work_root(spark)
    assert root
