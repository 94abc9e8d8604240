"""Sales research and model inputs: company profiles, summaries, sales openers, lead scores and vector search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from firmlake.functions import templates
from firmlake.functions.times import start_of_next_day
from firmlake.jobs import features as jobs
from firmlake.jobs import signals
from firmlake.jobs.companies import company_dimension, merge_into_dimension
from firmlake.operators import embedding, inverted_file, models, research, vectors
from firmlake.operators.dimension import row_key
from firmlake.plans import AS_OF
from firmlake.plans._inputs import load_current_deals
from firmlake.sources.lake import open_lake
from firmlake.sources.tables import read_table, read_tables


def company_dossier(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Build one research profile per company with its signals, latest news, headcount growth and summary."""
    inputs = read_tables(
        spark, tables, "companies", "activities", "headcounts", "ai_summaries"
    )
    return research.build_research_profiles(*inputs, as_of, start_of_next_day(as_of))


def stale_summaries(spark: SparkSession, tables: str, as_of: date = AS_OF) -> DataFrame:
    """Return the companies whose summary is missing, has expired, or was generated from inputs that have changed."""
    stale = research.find_stale_summaries(
        *read_tables(spark, tables, "companies", "activities", "ai_summaries"),
        start_of_next_day(as_of)
    )
    return stale.select("company_id", "reason", "activity_count", "generated_at")


def company_summary_batch(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    generator: research.TextGenerator = templates.summary_template,
    version: str = templates.TEMPLATE_VERSION,
) -> DataFrame:
    """Regenerate and upsert only the stale summaries, then return every company's summary with a ``refreshed`` flag."""
    zone = open_lake(spark, lake).features
    companies, activities, existing = read_tables(
        spark, tables, "companies", "activities", "ai_summaries"
    )
    summaries = jobs.company_summaries(zone)
    if not summaries.exists(spark):
        summaries.replace(existing)
    refreshed = jobs.refresh_summaries(
        companies, activities, zone, start_of_next_day(as_of), generator, version
    )
    return (
        companies.select("company_id")
        .join(
            refreshed.select("company_id", lit(True).alias("refreshed")),
            "company_id",
            "left",
        )
        .join(summaries.read(spark).drop("model_version"), "company_id", "left")
        .fillna({"refreshed": False})
    )


def ai_feature_generation(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    generator: research.TextGenerator = templates.summary_template,
    version: str = templates.TEMPLATE_VERSION,
) -> DataFrame:
    """Load cleaned companies, activities and headcounts into gold, then use them to score and summarise every company."""
    zones = open_lake(spark, lake)
    companies, records = read_tables(spark, tables, "companies", "company_records")
    merge_into_dimension(companies, records, zones.gold, start_of_next_day(as_of))
    signals.publish_activities(
        read_table(spark, tables, "activities"), companies, zones.silver
    )
    signals.promote_activities(spark, zones.silver, zones.gold)
    signals.build_employee_trend(
        companies, read_table(spark, tables, "headcounts"), zones.gold
    )
    summaries = jobs.company_summaries(zones.features)
    if not summaries.exists(spark):
        summaries.replace(read_table(spark, tables, "ai_summaries"))
    jobs.build_features_from_gold(spark, zones, as_of, generator, version)

    facts = signals.clean_activity_facts(zones.gold).read(spark)
    fact_counts = facts.groupBy("company_id").agg(count("*").alias("fact_count"))
    scores = jobs.intent_scores(zones.features).read(spark, [as_of])
    dimension_columns = (
        col("last_action").alias("action"),
        row_key().alias("row_key"),
        "company_id",
        "company_name",
    )
    return (
        company_dimension(zones.gold)
        .read(spark)
        .join(fact_counts, "company_id", "left")
        .join(scores, "company_id")
        .join(summaries.read(spark).drop("model_version"), "company_id", "left")
        .fillna({"fact_count": 0})
        .select(
            *dimension_columns,
            "fact_count",
            *scores.columns[1:],
            "summary_text",
            "source_hash",
            "generated_at"
        )
    )


def hook_talk_generation(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    as_of: date = AS_OF,
    generator: research.TextGenerator = templates.opener_template,
) -> DataFrame:
    """Generate and store sales openers from each company's last 30 days of signals and each tenant's own deals with it."""
    openers = jobs.sales_openers(open_lake(spark, lake).features)
    companies, activities = read_tables(spark, tables, "companies", "activities")
    generated = research.generate_openers(
        companies,
        activities,
        load_current_deals(spark, tables),
        start_of_next_day(as_of),
        generator,
    )
    openers.replace_days(generated.withColumn("dt", lit(as_of)), [as_of])
    return openers.read(spark, [as_of]).drop("dt")


def lead_scoring(
    spark: SparkSession,
    tables: str,
    as_of: date = AS_OF,
    scorer: research.TextGenerator = templates.lead_rubric,
) -> DataFrame:
    """Score every CRM lead from its company's attributes and signals, using a language model or the fixed rubric."""
    inputs = read_tables(spark, tables, "crm_events", "companies", "activities")
    return research.rate_leads(*inputs, as_of, start_of_next_day(as_of), scorer)


def ec_switch_score(
    spark: SparkSession, tables: str, as_of: date = AS_OF, switches: str | None = None
) -> DataFrame:
    """Score each company's propensity to switch e-commerce platforms, using rules and a trained model.

    ``switches`` is the path to a Parquet table with ``company_id`` and ``switched`` columns. The company master has no
    switch history, so without this table the model is trained on an online-seller proxy label, and its holdout
    metrics apply only to that proxy. The ``label`` column records which label source was used.
    """
    companies, code_lists = read_tables(spark, tables, "companies", "code_lists")
    if switches:
        label_source = "known_switches"
        labels = spark.read.schema("company_id string, switched boolean").parquet(
            switches
        )
    else:
        label_source = "online_seller_proxy"
        labels = models.build_online_seller_labels(companies, code_lists)
    return models.compute_switch_scores(
        companies, code_lists, labels, as_of
    ).withColumn("label", lit(label_source))


def activity_embeddings(
    spark: SparkSession,
    tables: str,
    lake: str | None = None,
    encoder: embedding.Encoder = embedding.hashed_characters,
) -> DataFrame:
    """Store an embedding for every activity title that passes the language gate."""
    zone = open_lake(spark, lake).features
    jobs.embed_new_titles(read_table(spark, tables, "activities"), zone, encoder)
    return jobs.title_embeddings(zone).read(spark)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten stored vectors nearest to each label's centroid, using exact cosine similarity search."""
    embeddings = _read_valid_vectors(spark, tables)
    neighbours = vectors.find_nearest_neighbours(
        vectors.compute_mean_vectors(embeddings, "label", embedding.DIMENSIONS),
        embeddings,
    )
    label = col("id").cast("int").alias("query_label")
    return neighbours.select(
        label, "neighbour_rank", col("neighbour_id").alias("vec_id"), "cosine"
    )


def approx_vector_neighbours(
    spark: SparkSession, tables: str, effort: float = inverted_file.EFFORT
) -> DataFrame:
    """Precompute the approximate top-10 nearest neighbours of every stored vector, as an IVF index would return them."""
    neighbours = inverted_file.find_approximate_neighbours(
        _read_valid_vectors(spark, tables), effort=effort
    )
    return neighbours.select(
        col("id").alias("vec_id"), "neighbour_id", "neighbour_rank", "cosine"
    )


def _read_valid_vectors(spark: SparkSession, tables: str) -> DataFrame:
    embeddings = read_table(spark, tables, "embeddings").withColumnRenamed(
        "vec_id", "id"
    )
    return vectors.filter_valid_vectors(embeddings, embedding.DIMENSIONS)
