from pathlib import Path

from almanac.llm.corpus import PARTITION_BYTES_CONF, read_documents, materialize
from almanac.llm.quality import score_quality_job
from almanac.session import default_task_count
from tests.llm.support import get_sample_dir
from tests.support import get_query_plan, settings


def test_shuffle_partitions_scale_with_corpus_size_without_modifying_original_session(
    spark,
):
    default_partitions = default_task_count(spark)
    assert read_documents(spark, get_sample_dir()).sparkSession is spark

    partition_bytes = Path(get_sample_dir(), "documents.parquet").stat().st_size // (
        3 * default_partitions
    )
    with settings(
        spark,
        {
            PARTITION_BYTES_CONF: str(partition_bytes),
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        docs_df = read_documents(spark, get_sample_dir())
        assert score_quality_job(spark, get_sample_dir()).count() == docs_df.count()
    for df in (docs_df, materialize(docs_df)):
        assert f", {3 * default_partitions}), ENSURE_REQUIREMENTS" in get_query_plan(
            df.groupBy("doc_id").count()
        )
    assert docs_df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert default_task_count(spark) == default_partitions
