"""Physical plans: one scan for the summary, pruned reads, no Python evaluation."""

from cardsieve.plans import tables_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_summary_scans_lines_once_without_python(spark, data_dir):
    plan = _plan(tables_jobs.quality_summary(spark, f"{data_dir}/sf0.001"))
    assert plan.count("submission_rows") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_pruning_reaches_the_scan(spark, data_dir):
    plan = _plan(tables_jobs.ledger_status_daily(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<status:string,time_updated:date,file_id:string>" in plan
    plan = tables_jobs.clean_zip(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "client_id" in plan  # header-line test needs all fields ...
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]  # ... but not landed_at


def test_no_job_evaluates_python(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for name in ("tag_reject_reason", "conform_types", "merchant_lookup", "apply_status_changes",
                 "resent_file_changes", "merchant_quality_scorecard"):
        plan = _plan(getattr(tables_jobs, name)(spark, base))
        assert "EvalPython" not in plan, name


def test_few_but_large_rows_are_not_broadcast(spark):
    from cardsieve.session import fits_broadcast
    texts = spark.range(30).selectExpr("id", "repeat('x', 5000000) AS text")
    assert not fits_broadcast(texts) and fits_broadcast(texts.limit(3)) and not fits_broadcast(texts.select("id"), max_rows=29)
    assert not fits_broadcast(texts.selectExpr("array(struct(text)) AS nested")) and fits_broadcast(texts.limit(0))


def test_small_sides_are_broadcast(spark, data_dir):
    plan = _plan(tables_jobs.validate_submissions(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    plan = _plan(tables_jobs.merchant_lookup(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
