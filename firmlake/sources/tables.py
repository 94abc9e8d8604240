"""Schemas and readers for the input tables.

Each table is stored in the input directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

CODE_LISTS = "code string, kind string, code_name string, sector string"
COMPANIES = """
    company_id string, corporate_number string, company_name string, prefecture_code string,
    address string, postal_code string, industry_code string, employee_count int, capital_amount bigint,
    listing_status string, founded_date date, website_url string, salesforce_account_id string,
    hubspot_company_id string, created_at timestamp, updated_at timestamp"""
COMPANY_RECORDS = """
    record_id bigint, source string, corporate_number string, company_name string, prefecture string,
    prefecture_code string, address string, postal_code string, industry_code string, employee_count int,
    website_url string, business_description string, attributes map<string,string>,
    updated_at timestamp, ingested_at timestamp"""
ACTIVITIES = """
    activity_id string, company_id string, activity_type string, activity_date timestamp, title string,
    source_url string, signal_strength double, raw_payload string, created_at timestamp"""
HEADCOUNTS = "company_id string, observed_on date, employee_count int"
CRAWL_PAGES = (
    "fetch_id bigint, url string, fetched_at timestamp, charset string, body binary"
)
CRAWL_RUNS = "run_id bigint, started_at timestamp, start_urls string"
REGISTRY_LINES = "line_id bigint, landed_at timestamp, raw_line string"
CRM_EVENTS = """
    event_id bigint, tenant_id bigint, crm string, object_type string, object_id bigint,
    occurred_at timestamp, received_at timestamp, account_id string, company_name string,
    corporate_number string, prefecture_code string, website_url string, stage string, amount_jpy bigint,
    enriched_at timestamp"""
CONTACTS = """
    contact_id bigint, company_id string, department string, email string, phone string,
    collected_at timestamp"""
OPT_OUTS = "request_id bigint, email string, phone string, requested_at timestamp"
AI_SUMMARIES = """
    company_id string, summary_text string, source_hash string, model_version string,
    generated_at timestamp, expires_at timestamp"""
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

SCHEMAS = {
    "code_lists": CODE_LISTS,
    "companies": COMPANIES,
    "company_records": COMPANY_RECORDS,
    "activities": ACTIVITIES,
    "headcounts": HEADCOUNTS,
    "crawl_pages": CRAWL_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "registry_lines": REGISTRY_LINES,
    "crm_events": CRM_EVENTS,
    "contacts": CONTACTS,
    "opt_outs": OPT_OUTS,
    "ai_summaries": AI_SUMMARIES,
    "embeddings": EMBEDDINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, tables_dir, name) for name in names]
