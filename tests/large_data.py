"""Helpers for exercising large-data code paths with small test datasets."""

import uuid
from contextlib import contextmanager

import pytest

from lexitally import session
from lexitally.operators import graphs, joins, phrases, statistics, tokens, word_sets
from lexitally.session import temporary_settings
from lexitally.sources import lists
from lexitally.sources.tables import Tables

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def lowered_thresholds(spark):
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF
    ):
        patch.setattr(lists, "MAX_INLINE_STOP_WORDS", 2)
        patch.setattr(joins, "ROWS_PER_PIECE", 5)
        patch.setattr(graphs, "LINKS_PER_PIECE", 7)
        patch.setattr(statistics, "RANKS_PER_RUN", 4)
        patch.setattr(word_sets, "LONG_BASKET", 6)
        patch.setattr(tokens, "LINE_BLOCK_BITS", 6)
        patch.setattr(phrases, "LINE_BLOCK_BITS", 6)
        patch.setattr(phrases, "SECTION_BITS", 2)
        yield


def get_max_stage_tasks(spark, query, data_dir, parts):
    """Return the maximum task count of any stage of ``query``, with the target partition size set to corpus size / ``parts``."""
    bytes_per_partition = (
        session.estimate_size_bytes(Tables(spark, data_dir).read("corpus_lines"))
        // parts
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, no_coalesce_conf
    ):
        patch.setattr(session, "INPUT_BYTES_PER_PARTITION", bytes_per_partition)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            query(spark, data_dir).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
