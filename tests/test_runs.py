"""Where working files go."""

from types import SimpleNamespace

import pytest

from strata.runs import shared_folder


def session(spark, master, **settings):
    """A stand-in for a session with this master and settings."""
    context = SimpleNamespace(master=master, _jvm=spark.sparkContext._jvm, _jsc=spark.sparkContext._jsc)
    values = {f"spark.{k.replace('_', '.')}": v for k, v in settings.items()}
    conf = SimpleNamespace(get=lambda name, default=None: values.get(name, default))
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_a_cluster_needs_a_shared_folder(spark):
    warehouse = {"sql_warehouse_dir": "file:/made-up/warehouse"}
    assert shared_folder(session(spark, "local[2]", **warehouse)) == "file:/made-up/warehouse"
    assert shared_folder(session(spark, "yarn", checkpoint_dir="/shared/", **warehouse)) == "/shared"
    with pytest.raises(ValueError):
        shared_folder(session(spark, "yarn", **warehouse))
