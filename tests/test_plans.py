"""Physical plans: shuffles, Python evaluations, pruning and pushdown."""

from seriesflow.plans import topic_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_shuffles_once_and_decodes_only_the_latest_values(spark, small):
    plan = _plan(topic_reports.latest_per_key(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    above, below = plan.split("Exchange hashpartitioning")
    assert "mtms" in above and "mtms" not in below
    assert above.count("ArrowEvalPython") == below.count("ArrowEvalPython") == 1
    assert "partial_max_by" in below
    assert "timestampType" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_topic_subscription_reaches_the_scan(spark, small):
    plan = _plan(topic_reports.topic_scan_multi(spark, small))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan


def test_replays_are_removed_by_hash_aggregation_on_narrow_rows(spark, small):
    plan = _plan(topic_reports.count_written(spark, small))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("ArrowEvalPython") == 1


def test_vectors_cross_no_replay_shuffle_for_lengths(spark, small):
    plan = _plan(topic_reports.vector_length_profile(spark, small))
    assert "SortAggregate" not in plan
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and all("mtms" not in line for line in exchanges)


def test_committed_offsets_are_pushed_to_the_scan(spark, small):
    plan = _plan(topic_reports.topic_scan_from_offsets(spark, small))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(offset," in pushed
    assert "Join [topic#" in plan  # the commits decide the rest
