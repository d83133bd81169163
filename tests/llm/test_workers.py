"""Executors keep every Python worker they start, so no task should need two workers."""

from acquaint.llm.secret_patterns import bootstrap_examples
from acquaint.llm.secret_scan import train_secret_tagger
from tests.frames import frame


def test_example_generation_and_map_in_arrow_run_in_separate_stages(spark, monkeypatch):
    session, plans = spark.newSession(), []
    # This is a dummy password.
    text = "Log in to the test system with password = hunter2abc and look around."
    docs = frame(
        session, "doc_id bigint, text string", [(n, f"{n}. {text}") for n in range(5)]
    )
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, *args, **kwargs):
        if df.sparkSession is session:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return map_in_arrow(df, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    train_secret_tagger(bootstrap_examples(docs), iterations=1)
    assert len(plans) == 1 and "ArrowEvalPython" not in plans[0]
