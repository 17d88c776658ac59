"""Streaming area estimation and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.draws import DEFAULT_SEED, sample_draw
from tallymark.operators.sampling import fixed_size_sample
from tallymark.operators.trials import filter_valid_points
from tallymark.plans.workspace import held
from tallymark.sources.stored_table import KeyedTable, StoredTable
from tallymark.streaming.job import StreamJob, deduplicate_stream


class RunningEstimates(StreamJob[KeyedTable]):
    """Maintain ``n``, ``hits``, ``estimate`` and ``last_drawn_at`` per run from a stream of points.

    Each point is counted once, even if it is late or duplicated. Points outside their run's square
    and points with no matching run in ``runs`` are dropped.
    """

    def __init__(self, runs: DataFrame, path: str) -> None:
        schema = (
            "run_id BIGINT, half_width DOUBLE, n BIGINT, hits BIGINT, estimate DOUBLE,"
            " last_drawn_at TIMESTAMP_NTZ"
        )
        aggs = {
            "n": "sum(n)",
            "hits": "sum(hits)",
            "estimate": "4 * half_width * half_width * sum(hits) / sum(n)",
            "last_drawn_at": "max(last_drawn_at)",
        }
        super().__init__(KeyedTable(runs.sparkSession, path, schema, aggs), path)
        self._runs = runs

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, ["point_id"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # The state store needs the batch fully evaluated exactly once, regardless of join strategy.
        with held(batch):
            batch.count()
            trials = filter_valid_points(batch, self._runs).select(
                "run_id",
                "half_width",
                F.lit(1).alias("n"),
                F.col("hit").cast("int").alias("hits"),
                F.col("drawn_at").alias("last_drawn_at"),
            )
            self._table.upsert(trials, batch_id=batch_id)


class RunningSample(StreamJob[StoredTable]):
    """Maintain a uniform sample of ``size`` feed lines, along with their random draws ``u``.

    The result matches a batch sample of the whole feed and needs no additional state: a duplicate
    line is either deduplicated against the sample or outranked by the same lines as before. Once
    the sample is full, lines whose draw exceeds its maximum are filtered out on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, size: int = 500, seed: int = DEFAULT_SEED
    ) -> None:
        schema = "line_id BIGINT, source_id BIGINT, line STRING, u DOUBLE"
        super().__init__(StoredTable(spark, path, schema), path)
        self._size = size
        self._seed = seed

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        current_sample = self.read().drop("u")
        n_sampled, max_draw = self.read().agg(F.count("*"), F.max("u")).first()
        if n_sampled >= self._size:
            batch = batch.filter(sample_draw("line_id", self._seed) <= max_draw)
        candidates = current_sample.unionByName(batch.select(current_sample.columns))
        new_sample = fixed_size_sample(candidates, "line_id", self._size, self._seed)
        self._table.replace(new_sample, batch_id=batch_id)
