from pyspark.sql import SparkSession

from martsmith.sessions import create_isolated_session
from martsmith.storage.scratch import SHARED_FOLDER_SETTING, shared_folder


def test_isolated_session_inherits_shared_folder_set_by_later_builder(spark, tmp_path):
    original_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    parent_session = SparkSession.builder.config(
        SHARED_FOLDER_SETTING, str(tmp_path)
    ).getOrCreate()
    try:
        session = create_isolated_session(
            parent_session, {"spark.sql.shuffle.partitions": 3}
        )
    finally:
        SparkSession.builder.config(
            SHARED_FOLDER_SETTING, original_folder
        ).getOrCreate()
    assert (
        shared_folder(session) == str(tmp_path)
        and shared_folder(spark) == original_folder
    )
    assert (
        session.conf.get("spark.sql.shuffle.partitions")
        == "3"
        != spark.conf.get("spark.sql.shuffle.partitions")
    )
