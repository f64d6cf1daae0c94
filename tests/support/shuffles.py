"""Read shuffle record counts from an executed plan's metrics."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the records written by all shuffles in its plan, excluding subqueries."""
    df.collect()
    return _count_shuffle_records_written(df._jdf.queryExecution().executedPlan())


def _count_shuffle_records_written(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffle_records_written(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _count_shuffle_records_written(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        _count_shuffle_records_written(children.apply(index))
        for index in range(children.size())
    )
