"""DuckDB reference queries for ``plans.companies``."""

from firmlake.plans import expressions_sql as x
from firmlake.plans.intent_sql import DAILY_INTENT_SCORES, INTENT_SCORE_BACKFILL

_NEWEST_FIRST = "ORDER BY updated_at DESC NULLS LAST, record_id DESC"

GROUPED_RECORDS = f"""(
SELECT *, first_value(record_id) OVER (entity {_NEWEST_FIRST}) AS survivor_id, count(*) OVER entity AS group_size,
    min(ingested_at) OVER entity AS first_ingested_at
FROM {x.RECORDS}
WINDOW entity AS (PARTITION BY corporate_number, if(corporate_number IS NULL, {x.match_key("company_name")}, NULL),
    if(corporate_number IS NULL, prefecture_code, NULL))
)"""

COMPANY_ENRICHMENT = rf"""
WITH segmented AS (
    SELECT *, {x.size_segment("employee_count")} AS size_segment,
        CASE WHEN prefecture IN ('茨城県', '栃木県', '群馬県', '埼玉県', '千葉県', '東京都', '神奈川県') THEN 'kanto'
            WHEN prefecture IN ('滋賀県', '京都府', '大阪府', '兵庫県', '奈良県', '和歌山県') THEN 'kansai'
            WHEN prefecture <> '' THEN 'other' END AS region
    FROM {x.RECORDS})
SELECT record_id, {x.normalized_name("company_name")} AS company_name,
    regexp_replace(corporate_number, '\P{{Nd}}', '', 'g') AS corporate_number, {x.strip("address")} AS address,
    size_segment, region,
    list_sort(map_entries(map_concat(
        coalesce(attributes, MAP {{}}),
        if(size_segment IS NULL, MAP {{}}, MAP {{'size_segment': size_segment}}),
        if(region IS NULL, MAP {{}}, MAP {{'region': region}})))) AS attributes
FROM segmented
"""

ENTITY_RESOLUTION = f"""
SELECT record_id, source, corporate_number, company_name, nullif(prefecture_code, '') AS prefecture_code, address,
    postal_code, industry_code, employee_count, updated_at
FROM {GROUPED_RECORDS} WHERE record_id = survivor_id
"""

RESOLUTION_LINEAGE = f"""
SELECT record_id, survivor_id, if(corporate_number IS NULL, 'name', 'number') AS matched_on, group_size
FROM {GROUPED_RECORDS}
"""

GOLD_DIMENSIONAL_MODEL = f"""
WITH changes AS (
    SELECT * FROM company_records
    WHERE company_name <> '' AND updated_at IS NOT NULL AND regexp_full_match(corporate_number, '[0-9]{{13}}')
    QUALIFY row_number() OVER (PARTITION BY corporate_number {_NEWEST_FIRST}) = 1),
merged AS (
    SELECT if(n.record_id IS NULL, 'unchanged', 'updated') AS action, c.company_id AS row_key, c.company_id,
        c.corporate_number, coalesce(n.company_name, c.company_name) AS company_name,
        coalesce(n.prefecture_code, c.prefecture_code) AS prefecture_code, coalesce(n.address, c.address) AS address,
        coalesce(n.postal_code, c.postal_code) AS postal_code,
        coalesce(n.industry_code, c.industry_code) AS industry_code,
        coalesce(n.employee_count, c.employee_count) AS employee_count,
        coalesce(n.website_url, c.website_url) AS website_url, c.created_at,
        if(n.record_id IS NULL, c.updated_at, {x.RUN_TIME}) AS updated_at
    FROM companies c LEFT JOIN changes n ON n.corporate_number = c.corporate_number AND n.updated_at > c.updated_at
    UNION ALL
    SELECT 'inserted', corporate_number, {x.stable_uuid("corporate_number")},
        corporate_number, company_name, prefecture_code, address, postal_code, industry_code, employee_count,
        website_url, {x.RUN_TIME}, {x.RUN_TIME}
    FROM changes ANTI JOIN companies USING (corporate_number))
SELECT action, row_key, company_id, corporate_number, company_name,
    {x.normalized_name("company_name")} AS company_name_normalized, prefecture_code, address, postal_code,
    industry_code, employee_count, website_url, created_at, updated_at
FROM merged
"""

NAME_VARIANTS = f"""
WITH spellings AS (SELECT company_name, count(*) AS uses FROM {x.RECORDS} GROUP BY company_name)
SELECT {x.normalized_name("company_name")} AS normalized_name, sum(uses)::BIGINT AS records, count(*) AS spellings,
    count(DISTINCT {x.match_key("company_name")}) AS match_keys,
    first(company_name ORDER BY uses DESC, company_name) AS usual_spelling
FROM spellings WHERE normalized_name <> '' GROUP BY normalized_name
"""

COMPANY_CHANGE_HISTORY = f"""
WITH sightings AS (
    SELECT corporate_number, record_id, {x.normalized_name("company_name")} AS company_name,
        {x.strip("address")} AS address, employee_count, updated_at AS valid_from
    FROM company_records WHERE updated_at IS NOT NULL AND regexp_full_match(corporate_number, '[0-9]{{13}}')
    QUALIFY row_number() OVER (PARTITION BY corporate_number, updated_at ORDER BY record_id DESC) = 1),
versions AS (
    SELECT * FROM sightings
    QUALIFY [company_name, address, employee_count::VARCHAR] IS DISTINCT FROM
        lag([company_name, address, employee_count::VARCHAR]) OVER (PARTITION BY corporate_number ORDER BY valid_from))
SELECT corporate_number, (row_number() OVER history)::INTEGER AS version, record_id, company_name, address,
    employee_count, valid_from, lead(valid_from) OVER history AS valid_to
FROM versions WINDOW history AS (PARTITION BY corporate_number ORDER BY valid_from)
"""

CLUSTERED_RECORDS = f"""(
WITH RECURSIVE keyed AS (
    SELECT *, nullif(regexp_extract({x.folded_digits("corporate_number")}, '^[0-9]{{13}}$'), '') AS number,
        {x.name_key("company_name")} AS name
    FROM {x.RECORDS}),
keys AS (
    SELECT record_id, [number] AS key FROM keyed WHERE number IS NOT NULL
    UNION ALL SELECT record_id, [name, prefecture_code] FROM keyed WHERE name IS NOT NULL AND prefecture_code <> ''),
spokes AS (SELECT record_id AS a, min(record_id) OVER (PARTITION BY key) AS b FROM keys),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach(record_id, label) AS (
    SELECT record_id, record_id FROM keyed
    UNION SELECT links.b, reach.label FROM reach JOIN links ON links.a = reach.record_id AND reach.label < links.b)
SELECT * FROM keyed JOIN (SELECT record_id, min(label) AS cluster_id FROM reach GROUP BY record_id) USING (record_id)
)"""

ENTITY_CLUSTERS = f"""
SELECT record_id, cluster_id, count(*) OVER entity AS cluster_size,
    first_value(record_id) OVER (entity {_NEWEST_FIRST}) AS survivor_id,
    count(DISTINCT number) OVER entity AS number_count
FROM {CLUSTERED_RECORDS} WINDOW entity AS (PARTITION BY cluster_id)
"""


def _latest_non_empty(column: str) -> str:
    return f"first({column} {_NEWEST_FIRST}) FILTER ({column}::VARCHAR <> '')"


GOLDEN_RECORDS = f"""
SELECT cluster_id, count(*) AS records, count(DISTINCT number) > 1 AS numbers_conflict,
    {_latest_non_empty("number")} AS corporate_number, {_latest_non_empty("company_name")} AS company_name,
    {_latest_non_empty("prefecture_code")} AS prefecture_code, {_latest_non_empty("address")} AS address,
    {_latest_non_empty("postal_code")} AS postal_code, {_latest_non_empty("industry_code")} AS industry_code,
    {_latest_non_empty("employee_count")} AS employee_count, {_latest_non_empty("website_url")} AS website_url
FROM {CLUSTERED_RECORDS} GROUP BY cluster_id
"""

COMPANY_TRIGRAMS = f"""(
SELECT *, {x.trigrams("key")} AS grams
FROM (SELECT *, {x.name_key("company_name")} AS key FROM companies) WHERE key IS NOT NULL
)"""

FUZZY_DUPLICATE_COMPANIES = f"""
WITH named AS MATERIALIZED {COMPANY_TRIGRAMS}
SELECT a.company_id AS company_id_a, b.company_id AS company_id_b, {x.similarity("a.grams", "b.grams")} AS similarity
FROM named a JOIN named b ON a.prefecture_code = b.prefecture_code AND a.company_id < b.company_id
WHERE coalesce(a.corporate_number = b.corporate_number, true) AND similarity >= 0.6
"""

NAME_SEARCH = f"""
WITH terms AS (
    SELECT term, {x.name_key("term")} AS key
    FROM (VALUES ('物流'), ('テック'), ('LABS'), ('ｷｬﾋﾟﾀﾙ'), ('蒼凪システム')) AS typed(term)),
compared AS (
    SELECT term, company_id, company_name, {x.similarity("c.grams", x.trigrams("t.key"))} AS similarity,
        contains(c.key, t.key) AS is_substring
    FROM terms t, {COMPANY_TRIGRAMS} c)
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY similarity DESC, company_id))::INTEGER AS hit_rank,
    company_id, company_name, similarity, is_substring
FROM compared WHERE is_substring OR similarity >= 0.3 QUALIFY hit_rank <= 20
"""

_FACTS = "company_name prefecture_code address postal_code industry_code employee_count website_url".split()
_SCORES = "hiring_intent growth_intent funding_intent composite_score".split()
CDC_COLUMNS = _FACTS + _SCORES

GOLD_CHANGE_FEED = f"""
WITH earlier AS (
    SELECT * FROM companies JOIN ({INTENT_SCORE_BACKFILL}) USING (company_id) WHERE score_date = {x.SCORE_DATE} - 1),
later AS (
    SELECT d.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _SCORES)}
    FROM ({GOLD_DIMENSIONAL_MODEL}) d LEFT JOIN ({DAILY_INTENT_SCORES}) USING (company_id))
SELECT if(e.company_id IS NULL, 'insert', 'update') AS change_type, row_key, l.company_id, l.corporate_number,
    list_filter([{", ".join(f"if(e.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)" for name in CDC_COLUMNS)}],
        lambda name: name IS NOT NULL) AS changed_fields,
    {", ".join(f"l.{name}" for name in CDC_COLUMNS)}
FROM later l LEFT JOIN earlier e ON e.company_id = l.company_id
WHERE len(changed_fields) > 0
"""

REACHABLE_CONTACTS = f"""(
WITH requests AS {x.with_address_keys("opt_outs")}
SELECT contact_id, company_id, department, email, phone, {x.utc_date("collected_at")} AS dt
FROM {x.with_address_keys("contacts")} c
WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.email = c.email OR r.phone = c.phone)
)"""


def _count_rows_after_merge(table: str) -> str:
    return f"(SELECT count(*) FROM {table} r JOIN fates owner USING (company_id) WHERE owner.survivor_id = f.company_id)"


MERGE_DUPLICATE_COMPANIES = f"""
WITH keyed AS MATERIALIZED (
    SELECT company_id, updated_at, nullif(corporate_number, '') AS number, nullif(prefecture_code, '') AS prefecture,
        {x.name_key("company_name")} AS key
    FROM companies),
by_number AS (
    SELECT *, if(number IS NULL, company_id,
        first_value(company_id) OVER (PARTITION BY number ORDER BY updated_at DESC, company_id)) AS kept
    FROM keyed),
by_name AS (
    SELECT kept, if(prefecture IS NULL OR key IS NULL OR count(number) OVER (PARTITION BY prefecture, key) > 1, kept,
        first_value(kept) OVER (PARTITION BY prefecture, key ORDER BY number IS NULL, updated_at DESC, kept))
        AS survivor_id
    FROM by_number WHERE kept = company_id),
fates AS MATERIALIZED (SELECT company_id, survivor_id FROM by_number JOIN by_name USING (kept))
SELECT *, survivor_id <> company_id AS merged, {_count_rows_after_merge(x.ACTIVITIES)} AS activity_rows,
    {_count_rows_after_merge("(SELECT DISTINCT * FROM headcounts)")} AS headcount_rows,
    {_count_rows_after_merge(REACHABLE_CONTACTS)} AS contact_rows
FROM fates f
"""
