"""Test helpers for inspecting Spark physical plans and execution metrics."""

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, before any adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle. AQE must be disabled."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def count_sorted_rows(df: DataFrame) -> int:
    """Run the query and return the number of input rows to its final sort. AQE must be disabled."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Sort":
        node = node.children().head()
    while not node.metrics().contains("numOutputRows"):
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows read by its scans. AQE must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )
