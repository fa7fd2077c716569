import datetime as dt

from tillwise.sources.tables import POS_LINES


def line(pos=1, ticket=1, ts=dt.datetime(2025, 1, 1, 10, 0), amount=10.0, user="u1", item="A", units=1, price=1.0,
         user_type="loyal"):
    return (pos, ticket, ts, amount, user, item, units, price, user_type)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, POS_LINES)


def most_rows(df):
    """The most rows that any step of a collected query's plan gave out."""
    steps, most = [df._jdf.queryExecution().executedPlan()], 0
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        rows = step.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        steps += [step.children().apply(i) for i in range(step.children().size())]
    return most


def most_moved(df):
    """The most rows that any shuffle of a collected query's plan moved."""
    steps, most = [df._jdf.queryExecution().executedPlan()], 0
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        rows = step.metrics().get("shuffleRecordsWritten")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        steps += [step.children().apply(i) for i in range(step.children().size())]
    return most
