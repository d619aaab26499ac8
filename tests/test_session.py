from unittest import mock

import pytest

from snapwatch.session import (
    CHECKPOINT_DIR_KEY,
    default_settings,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/job-"
    )
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "UTC",
            "7",
        )
    assert spark.conf.get(unset_key, None) is None
