from pathlib import Path

from chicane.operators.features import build_features
from chicane.plans.feature_store import FeatureStore
from chicane.sources.timing import TimingFolder
from tests.support import assert_same_table


def list_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_rebuild_cleans_up_shuffle_files(spark, championship, folder):
    timing = TimingFolder(spark, championship)
    files_before = list_shuffle_files(spark)
    stored_features = FeatureStore(spark, folder.path).rebuild(timing).toArrow()
    assert list_shuffle_files(spark) <= files_before
    assert_same_table(stored_features, build_features(timing))
