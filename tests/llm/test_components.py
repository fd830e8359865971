"""Connected components of links between numbers."""

from __future__ import annotations

import random

from hearth.llm.components import connected_components


def test_components_of_a_long_path_take_few_stages(spark):
    """Each stage costs the driver memory for every task, however few links there are."""
    pick, path = random.Random(3), list(range(-20, 40))
    pick.shuffle(path)
    links = [*zip(path, path[1:]), (100, 101), (101, 100), (100, 101), (7, 7)]
    spark.sparkContext.setJobGroup("components", "components of a path")
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("components")]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, found)) == [(node, -20) for node in range(-19, 40)] + [(101, 100)]
    assert sum(bool(stage and stage.numCompletedTasks) for stage in stages) <= 45
