"""Plan checks: cleaning and validation stay on the JVM; scans read only what they need."""

from tessera import jobs


def formatted(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_in_cleaning_and_validation(spark, sf_dir):
    for job in (jobs.standardized_customers, jobs.validate_orders, jobs.validate_payments,
                jobs.validate_customers, jobs.clean_phone, jobs.parse_timestamps):
        text = formatted(job(spark, sf_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    text = formatted(jobs.top_album_in_genre(spark, sf_dir))
    assert "EqualTo(genre_name,Rock)" in text
    listens_schema = text.split("ReadSchema: struct<listen_id")[1].split(">")[0]
    assert "region" not in listens_schema and "user_id" not in listens_schema


def test_percent_rank_broadcasts_the_histogram(spark, sf_dir):
    text = formatted(jobs.song_play_percent_rank(spark, sf_dir))
    assert "BroadcastExchange" in text


def test_no_nested_loop_or_cartesian_joins(spark, sf_dir):
    for job in (jobs.impute_mean, jobs.numeric_summary, jobs.customers_without_orders_not_in,
                jobs.fact_orders, jobs.dim_customer, jobs.homoglyph_groups, jobs.product_twin_groups):
        text = formatted(job(spark, sf_dir))
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text, job.__name__
