"""End-to-end pipeline test in which each job reads the previous job's output."""

from pyspark.sql.functions import col

from firmlake.functions.times import start_of_next_day
from firmlake.jobs import companies, features, landing, signals
from firmlake.jobs.serving import publish
from firmlake.operators.constraints import conform_to_schema
from firmlake.sources import serving
from firmlake.sources.tables import read_table, read_tables
from tests.support import DAY, values


def test_pipeline_runs_from_crawled_pages_to_served_scores(spark, tables, lake):
    landing.land_crawl(read_table(spark, tables, "crawl_pages"), lake.bronze)
    landing.land_registry(read_table(spark, tables, "registry_lines"), lake.bronze)
    companies.cleanse_companies(
        read_table(spark, tables, "code_lists"), lake.bronze, lake.silver, DAY
    )

    master_df, raw_activities_df, headcounts_df = read_tables(
        spark, tables, "companies", "activities", "headcounts"
    )
    companies.merge_into_dimension(
        master_df,
        companies.read_clean_records(spark, lake.silver, DAY),
        lake.gold,
        start_of_next_day(DAY),
    )
    dimension_df = companies.company_dimension(lake.gold).read(spark)
    assert set(values(dimension_df, "last_action")) == {
        "inserted",
        "unchanged",
        "updated",
    }

    signals.publish_activities(raw_activities_df, dimension_df, lake.silver)
    accepted = signals.accepted_activities(lake.silver)
    deltas_df = signals.append_deltas(spark, accepted.path, lake.gold, DAY)
    assert (
        sum(values(deltas_df, "deltas"))
        == signals.activity_facts(lake.gold).read(spark).count()
        > 0
    )

    features.write_daily_scores(
        dimension_df, accepted.read(spark), headcounts_df, lake.features, DAY
    )
    scores_df = features.intent_scores(lake.features).read(spark)
    assert not scores_df.filter(col("composite_score") > 0).isEmpty()

    report_df = publish(
        serving.ServingStore.sqlite(f"{lake.ops}/serving.db"),
        lake.ops,
        conform_to_schema(dimension_df, serving.COMPANIES, start_of_next_day(DAY)),
        intent_scores=conform_to_schema(
            scores_df, serving.INTENT_SCORES, start_of_next_day(DAY)
        ),
    )
    company_counts, score_counts = values(report_df, "offered", "loaded")
    assert company_counts == score_counts
    assert company_counts[0] == dimension_df.count() > master_df.count()
