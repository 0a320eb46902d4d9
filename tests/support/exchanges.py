"""Helpers for counting the rows that a job shuffles and broadcasts."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

_ROW_COUNT_METRICS = {
    "ShuffleExchangeExec": "shuffleRecordsWritten",
    "BroadcastExchangeExec": "numOutputRows",
}


class ExchangeMetrics:
    """Row counts of the shuffle and broadcast exchanges in executed plans."""

    def __init__(self):
        self.exchanges = []

    def run(self, df):
        df.collect()
        self._visit(df._jdf.queryExecution().executedPlan())
        return self

    def shuffled(self, *columns):
        """Return the total row count of shuffles that include all the given columns."""
        return self._rows("ShuffleExchangeExec", columns)

    def broadcast(self, *columns):
        """Return the total row count of broadcasts that include all the given columns."""
        return self._rows("BroadcastExchangeExec", columns)

    def _rows(self, exchange_type, columns):
        return sum(
            n
            for node_type, names, n in self.exchanges
            if node_type == exchange_type and names >= {*columns}
        )

    def _visit(self, node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif node_type.endswith("QueryStageExec"):
            children = [node.plan()]
        else:
            children = _seq_to_list(node.children())
        if node_type in _ROW_COUNT_METRICS:
            names = {column.name() for column in _seq_to_list(node.output())}
            self.exchanges.append(
                (
                    node_type,
                    names,
                    node.metrics().apply(_ROW_COUNT_METRICS[node_type]).value(),
                )
            )
        for child in children:
            self._visit(child)


@contextmanager
def traffic_of_writes():
    """Collect exchange metrics for every DataFrame written as Parquet within the block."""
    metrics = ExchangeMetrics()
    original_write = DataFrameWriter.parquet

    def run_and_write(writer, *args, **kwargs):
        metrics.run(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", run_and_write):
        yield metrics


def _seq_to_list(sequence):
    return [sequence.apply(index) for index in range(sequence.size())]
