"""Check every catalog query against its reference SQL on ordinary, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallymark.plans.joins import BROADCAST_ROWS
from tallymark.queries import catalog
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.helpers import executed_plan, settings

QUERIES = catalog()

# Model-based, random, approximate or recursive; each is checked against brute force elsewhere.
WITHOUT_SQL = {
    "approx_frequent_words",
    "approx_vocabulary_size",
    "approx_word_lookup",
    "bootstrap_word_share",
    "file_topics",
    "frequent_word_sets",
    "line_topic_classifier",
}


def assert_efficient_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"Filter .*regexp_extract_all\((?!term)", plan
    ), "text is split twice"


def run_and_compare(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert_efficient_plan(result)
    if name in WITHOUT_SQL:
        result.collect()
    else:
        assert_matches_sql(result, get_reference_sql(QUERIES[name]), folder)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Also check the plan of every intermediate Parquet write made by a query."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_efficient_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected ``test_result`` cases concurrently; a single case leaves most cores idle."""
    folders = {"ordinary": data_dir, "awkward": awkward_dir, "empty": empty_dir}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_result
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(run_and_compare, spark, name, folders[tables])
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_result(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "document_word_weights",
        "estimate_to_precision",
        "file_search",
        "nearest_points",
        "next_word_prediction",
        "phrase_count",
        "run_estimates",
        "stratified_sample",
        "stream_hit_ratio",
        "stream_watch_word_windows",
        "word_count_drift",
        "word_count_file_changes",
        "word_graph_rank",
        "word_in_context",
        "word_pair_count",
    ],
)
def test_result_when_no_lookup_can_be_broadcast(spark, awkward_dir, nothing_fits, name):
    run_and_compare(spark, name, awkward_dir)


def test_word_weights_when_only_frequent_words_can_be_broadcast(spark, awkward_dir):
    with settings(spark, {BROADCAST_ROWS: 3}):
        run_and_compare(spark, "document_word_weights", awkward_dir)


@pytest.mark.parametrize(
    "name", ["approx_line_length_quantiles", "merge_count_files", "radius_sweep"]
)
def test_result_without_ansi_mode(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        run_and_compare(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["frequency_spectrum", "top_words", "trending_words", "word_totals_rollup"]
)
def test_totals_and_counts_are_computed_in_one_pass(spark, data_dir, name):
    plan = executed_plan(QUERIES[name](spark, data_dir))
    assert plan.count("regexp_extract_all(line") == 1
