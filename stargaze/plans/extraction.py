"""From landed responses to extract rows: topic list, search results, language shares.

Search responses are judged per run: a run is accepted only when every one of
its payloads has status 200, valid JSON and complete items. Language lookups
are judged one by one: a failed lookup only loses that repo's languages.
Bodies are read against fixed schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargaze import schemas
from stargaze.functions.repos import clean_text, hours_between, join_topics
from stargaze.functions.rounding import half_up_ratio
from stargaze.functions.sql import half_up_sql
from stargaze.operators.latest import first_per_key

EXTRACT_COLUMNS = ["run_id"] + schemas.REPO_COLUMN_NAMES
LANGUAGE_EXTRACT_COLUMNS = ["run_id", "repo_id", "full_name", "language", "bytes", "pct",
                            "snapshot_at"]
REJECT_COLUMNS = ["payload_id", "run_id", "topic", "status", "snapshot_at", "reason"]


# Topic list ------------------------------------------------------------------

def parse_topic_list(tracked: DataFrame) -> DataFrame:
    """Enabled entries, trimmed and lower-cased, first position kept, numbered from 0.

    The configured list is a handful of rows, so the final numbering is a
    global window over that small table.
    """
    cleaned = (tracked.where(F.col("enabled") == F.lit(True))
               .select(clean_text("topic").alias("topic"), "list_position", "topic_id")
               .where(F.col("topic") != F.lit("")))
    kept = first_per_key(cleaned, ["topic"], [F.col("list_position"), F.col("topic_id")])
    order = Window.orderBy(F.col("list_position"), F.col("topic_id"))
    return kept.select("topic", (F.row_number().over(order) - 1).cast("int").alias("topic_position"),
                       "topic_id")


# Search responses ------------------------------------------------------------

def _missing_required(item: Column) -> Column:
    missing = F.lit(False)
    for path in schemas.REQUIRED_ITEM_FIELDS:
        value = item
        for part in path.split("."):
            value = value.getField(part)
        missing = missing | value.isNull()
    return missing


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """True if `body` is one whole JSON value of any size, repeated keys allowed; NULL becomes false.

    The body is read as the first of two array elements, so that anything
    after its value breaks the array.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit("\n,0]")), "array<string>", _STRICT_JSON)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def judge_search_payloads(search: DataFrame) -> DataFrame:
    """Parse every landed search payload and give the reason it is bad, if any.

    Adds `items` (parsed against the fixed item schema) and `reason`:
    'status' for a status other than 200, else 'malformed' for a NULL or
    invalid JSON body, else 'missing_field' when an item lacks a required
    field; NULL for a good payload. Row-local: no shuffle.
    """
    valid = is_json(F.col("body"))
    item_type = schemas.SEARCH_BODY["items"].dataType.elementType
    # Each item is parsed by itself, so that one that is no object spoils no other.
    items = F.transform(F.from_json(F.col("body"), "items array<string>").getField("items"),
                        lambda item: F.from_json(item, item_type))
    parsed = search.withColumn("items", F.when(valid, items))
    incomplete = F.coalesce(F.exists(F.col("items"), _missing_required), F.lit(False))
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(F.col("body").isNull() | ~valid, F.lit("malformed"))
              .when(incomplete, F.lit("missing_field")))
    return parsed.withColumn("reason", reason)


def rejected_search_payloads(search: DataFrame) -> DataFrame:
    """Every landed search payload that is itself bad, with its reason."""
    judged = judge_search_payloads(search)
    return judged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def run_acceptance(judged: DataFrame) -> DataFrame:
    """One row per run: accepted when none of its payloads is bad."""
    return judged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.col("reason")).alias("bad_payloads"),
        F.max("snapshot_at").alias("snapshot_at"),
    ).withColumn("accepted", F.col("bad_payloads") == 0)


def search_hits(search: DataFrame) -> DataFrame:
    """Every item of every readable response (status 200, valid JSON), in body order."""
    judged = judge_search_payloads(search).where((F.col("status") == 200) & F.col("items").isNotNull())
    exploded = judged.select("payload_id", "run_id", "topic", "topic_position",
                             F.posexplode("items").alias("item_position", "item"))
    return exploded.select(
        "payload_id", "run_id", "topic", "topic_position",
        F.col("item_position").cast("int").alias("item_position"),
        F.col("item.id").alias("repo_id"), F.col("item.full_name").alias("full_name"),
        F.col("item.stargazers_count").alias("stars"),
    )


def _utc(text: Column) -> Column:
    """ISO-8601 text (offset included) as a UTC wall-clock timestamp."""
    instant = F.try_to_timestamp(text)
    return F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp_ntz"))


def _first_hits(judged: DataFrame) -> DataFrame:
    """The first item of every accepted run and repo id, earliest topic winning.

    Acceptance is decided on a tiny per-run aggregate that is joined back to
    the payloads (adaptive execution turns that join into a broadcast once it
    has measured the run list). The dedup window is keyed by (run_id,
    repo_id): a run holds at most one page of items per topic, so no group is
    larger than the number of topics times their copies.
    """
    accepted = run_acceptance(judged).where(F.col("accepted")).select("run_id")
    good = judged.join(accepted, "run_id", "left_semi")
    hits = good.select("run_id", "payload_id", "topic", "topic_position", "snapshot_at",
                       F.posexplode("items").alias("item_position", "item"))
    return first_per_key(hits.withColumn("repo_id", F.col("item.id")), ["run_id", "repo_id"],
                         [F.col("topic_position"), F.col("item_position"), F.col("payload_id")])


def note_search(search: DataFrame) -> DataFrame:
    """Search payloads with what later loads need to know of their bodies: `reason`, and each item's id and full name."""
    judged = judge_search_payloads(search)
    names = F.transform("items", lambda item: F.struct(item["id"].alias("id"), item["full_name"].alias("full_name")))
    return judged.withColumn("items", F.when(F.col("reason").isNull(), names)).withColumn("judged", F.lit(True))


def found_repos(noted: DataFrame) -> DataFrame:
    """The run_id, repo_id and full_name of `extract_search_results`, from noted findings instead of bodies."""
    return _first_hits(noted).select("run_id", "repo_id", F.col("item.full_name").alias("full_name"))


def extract_search_results(search: DataFrame) -> DataFrame:
    """One flat repo row per accepted run and repo id, earliest topic winning."""
    first = _first_hits(judge_search_payloads(search))
    i = F.col("item")
    return first.select(
        "run_id",
        F.col("repo_id"),
        i.getField("name").alias("name"),
        i.getField("full_name").alias("full_name"),
        i.getField("owner").getField("login").alias("owner_login"),
        i.getField("owner").getField("type").alias("owner_type"),
        i.getField("description").alias("description"),
        i.getField("language").alias("primary_language"),
        i.getField("stargazers_count").alias("stars"),
        i.getField("forks_count").alias("forks"),
        i.getField("open_issues_count").alias("open_issues"),
        i.getField("watchers_count").alias("watchers"),
        i.getField("fork").alias("is_fork"),
        i.getField("archived").alias("is_archived"),
        _utc(i.getField("created_at")).alias("created_at"),
        _utc(i.getField("pushed_at")).alias("pushed_at"),
        join_topics(i.getField("topics")).alias("topics"),
        i.getField("license").getField("spdx_id").alias("license"),
        i.getField("html_url").alias("html_url"),
        F.col("topic").alias("source_topic"),
        "snapshot_at",
    )


# Language lookups ------------------------------------------------------------

def judge_language_lookups(lookups: DataFrame) -> DataFrame:
    """Parse every lookup body as language -> bytes and give the reason it fails, if any.

    'status' for a status other than 200, 'malformed' for a NULL body or one
    that is not an object of whole numbers; an empty object is fine.
    """
    read = F.from_json(F.col("body"), schemas.LANGUAGE_BODY)
    # Rebuilding the map leaves the last value of a repeated key.
    parsed = F.when(is_json(F.col("body")), F.map_from_entries(F.map_entries(read)))
    with_map = lookups.withColumn("languages", F.when(F.col("status") == 200, parsed))
    whole = F.col("languages").isNotNull() & ~F.exists(F.map_values("languages"), lambda v: v.isNull())
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(~whole, F.lit("malformed")))
    return with_map.withColumn("reason", reason)


def failed_language_lookups(lookups: DataFrame) -> DataFrame:
    """Every landed lookup that yields no language rows, with its reason."""
    return (judge_language_lookups(lookups).where(F.col("reason").isNotNull())
            .select("lookup_id", "run_id", "full_name", "status", "reason"))


def extract_languages(extracted_repos: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per accepted repo and language with its share of the lookup's bytes.

    Repeated lookups of a run and repo count once (last landed, then larger
    lookup_id).
    """
    return _language_rows(extracted_repos, judge_language_lookups(_latest_lookups(lookups)))


def note_lookups(lookups: DataFrame) -> DataFrame:
    """Language lookups with what later loads need to know of their bodies: `reason` and `languages`."""
    return judge_language_lookups(lookups).withColumn("judged", F.lit(True))


def found_languages(repos: DataFrame, noted: DataFrame) -> DataFrame:
    """The rows of `extract_languages`, from noted findings instead of bodies."""
    return _language_rows(repos, _latest_lookups(noted))


def _latest_lookups(lookups: DataFrame) -> DataFrame:
    return first_per_key(lookups, ["run_id", "full_name"], [F.col("landed_at").desc(), F.col("lookup_id").desc()])


def _language_rows(extracted_repos: DataFrame, judged: DataFrame) -> DataFrame:
    """The languages of good lookups of accepted repos.

    The byte total is folded over the map before it is exploded, so the share
    needs no second pass or shuffle.
    """
    totals = judged.where(F.col("reason").isNull()).select(
        "run_id", "full_name", "snapshot_at", "languages",
        F.aggregate(F.map_values("languages"), F.lit(0).cast("long"), lambda acc, v: acc + v)
        .alias("total"))
    repos = extracted_repos.select("run_id", "full_name", "repo_id")
    matched = totals.join(repos, ["run_id", "full_name"], "inner")
    exploded = matched.select("run_id", "repo_id", "full_name", "snapshot_at", "total",
                              F.explode("languages").alias("language", "bytes"))
    pct = F.coalesce(half_up_ratio(F.col("bytes") * 100, "total", 2), F.lit(0.0))
    return exploded.select("run_id", "repo_id", "full_name", "language", "bytes",
                           pct.alias("pct"), "snapshot_at")


def late_landings(search: DataFrame, lookups: DataFrame, max_hours: int = 24) -> DataFrame:
    """Landed files that arrived more than `max_hours` after their run, with the delay."""
    def late(df, source, id_col):
        return (df.where(F.col("landed_at") > F.col("snapshot_at") + F.expr(f"INTERVAL {max_hours} HOURS"))
                .select(F.lit(source).alias("source"), F.col(id_col).alias("id"), "run_id",
                        "snapshot_at", "landed_at",
                        hours_between("snapshot_at", "landed_at").alias("delay_hours")))
    return late(search, "search", "payload_id").unionByName(late(lookups, "language", "lookup_id"))


def run_overview(search: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per run: payloads, bad payloads, acceptance and the rows each stage produced.

    Every part is a per-run aggregate, so the joins are between tables with one
    row per run.
    """
    judged = judge_search_payloads(search)
    runs = run_acceptance(judged)
    extracted = extract_search_results(search)
    repos = extracted.groupBy("run_id").agg(F.count(F.lit(1)).alias("repos_extracted"))
    looked = judge_language_lookups(lookups).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.count(F.col("reason")).alias("failed_lookups"))
    langs = extract_languages(extracted, lookups).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("language_rows"))
    zero = F.lit(0).cast("long")
    return (runs.join(repos, "run_id", "left").join(looked, "run_id", "left")
            .join(langs, "run_id", "left")
            .select("run_id", "snapshot_at", "payloads", "bad_payloads", "accepted",
                    F.coalesce("repos_extracted", zero).alias("repos_extracted"),
                    F.coalesce("lookups", zero).alias("lookups"),
                    F.coalesce("failed_lookups", zero).alias("failed_lookups"),
                    F.coalesce("language_rows", zero).alias("language_rows")))


# Equivalent SQL, run by the tests against the same tables ------------------------

PARSE_TOPIC_LIST_SQL = """
with cleaned as (
  select lower(regexp_replace(topic, '^\\s+|\\s+$', '', 'g')) as topic, list_position, topic_id
  from tracked_topics where enabled
), kept as (
  select * from (
    select *, row_number() over (partition by topic order by list_position, topic_id) as rn
    from cleaned where topic <> ''
  ) where rn = 1
)
select topic, cast(row_number() over (order by list_position, topic_id) - 1 as integer) as topic_position,
       topic_id
from kept
"""

_ITEM_STRUCTURE = (
    '{"items":[{"id":"BIGINT","name":"VARCHAR","full_name":"VARCHAR",'
    '"owner":{"login":"VARCHAR","type":"VARCHAR"},"description":"VARCHAR","language":"VARCHAR",'
    '"stargazers_count":"BIGINT","forks_count":"BIGINT","open_issues_count":"BIGINT",'
    '"watchers_count":"BIGINT","fork":"BOOLEAN","archived":"BOOLEAN","created_at":"VARCHAR",'
    '"pushed_at":"VARCHAR","topics":["VARCHAR"],"license":{"spdx_id":"VARCHAR"},"html_url":"VARCHAR"}]}'
)

_REQUIRED_SQL = " or ".join(
    f"it.{p.replace('.', '.')} is null" for p in schemas.REQUIRED_ITEM_FIELDS)

JUDGED_SEARCH_CTE_SQL = f"""
parsed as (
  select *, case when body is not null and json_valid(body) then json_transform(body, '{_ITEM_STRUCTURE}').items end as items,
         body is not null and json_valid(body) as valid
  from search_results
),
judged as (
  select *, case when status <> 200 then 'status'
                 when not valid then 'malformed'
                 when coalesce(list_bool_or(list_transform(items, lambda it: {_REQUIRED_SQL})), false) then 'missing_field'
            end as reason
  from parsed
)
"""

REJECTED_SEARCH_PAYLOADS_SQL = f"""with {JUDGED_SEARCH_CTE_SQL}
select payload_id, run_id, topic, status, snapshot_at, reason from judged where reason is not null
"""

SEARCH_HITS_SQL = f"""with {JUDGED_SEARCH_CTE_SQL}
select payload_id, run_id, topic, topic_position, cast(u.pos - 1 as integer) as item_position,
       u.item.id as repo_id, u.item.full_name as full_name, u.item.stargazers_count as stars
from judged, unnest(items) with ordinality as u(item, pos)
where status = 200 and valid
"""

EXTRACT_CTE_SQL = f"""{JUDGED_SEARCH_CTE_SQL},
accepted as (select run_id from judged group by run_id having count(reason) = 0),
hits as (
  select j.run_id, j.payload_id, j.topic, j.topic_position, j.snapshot_at, u.pos - 1 as item_position, u.item
  from judged j join accepted a using (run_id), unnest(j.items) with ordinality as u(item, pos)
),
ranked as (
  select *, row_number() over (partition by run_id, item.id order by topic_position, item_position, payload_id) as rn
  from hits
),
extracted as (
  select run_id, item.id as repo_id, item.name as name, item.full_name as full_name,
         item.owner.login as owner_login, item.owner.type as owner_type,
         item.description as description, item.language as primary_language,
         item.stargazers_count as stars, item.forks_count as forks,
         item.open_issues_count as open_issues, item.watchers_count as watchers,
         item.fork as is_fork, item.archived as is_archived,
         cast(cast(item.created_at as timestamptz) at time zone 'UTC' as timestamp) as created_at,
         cast(cast(item.pushed_at as timestamptz) at time zone 'UTC' as timestamp) as pushed_at,
         coalesce(array_to_string(item.topics, ','), '') as topics,
         item.license.spdx_id as license, item.html_url as html_url,
         topic as source_topic, snapshot_at
  from ranked where rn = 1
)
"""

EXTRACT_SEARCH_RESULTS_SQL = f"with {EXTRACT_CTE_SQL} select * from extracted"

FAILED_LOOKUPS_CTE_SQL = """
lookup_judged as (
  select l.*,
         case when status <> 200 then 'status'
              when body is null or not json_valid(body) then 'malformed'
              when json_type(body) <> 'OBJECT' then 'malformed'
              when exists (select 1 from json_each(l.body) e where e.type not in ('UBIGINT', 'BIGINT')) then 'malformed'
         end as reason
  from language_results l
)
"""

FAILED_LANGUAGE_LOOKUPS_SQL = f"""with {FAILED_LOOKUPS_CTE_SQL}
select lookup_id, run_id, full_name, status, reason from lookup_judged where reason is not null
"""

EXTRACT_LANGUAGES_CTE_SQL = f"""{EXTRACT_CTE_SQL},
{FAILED_LOOKUPS_CTE_SQL},
latest_lookups as (
  select * from (
    select *, row_number() over (partition by run_id, full_name order by landed_at desc, lookup_id desc) as rn
    from lookup_judged
  ) where rn = 1 and reason is null
),
entries as (
  select l.run_id, l.full_name, l.snapshot_at, e.key as language, cast(e.value as bigint) as bytes,
         sum(cast(e.value as bigint)) over (partition by l.lookup_id) as total
  from latest_lookups l, json_each(l.body) e
),
language_extract as (
  select x.run_id, r.repo_id, x.full_name, x.language, x.bytes,
         coalesce({half_up_sql('x.bytes * 100', 'x.total', 2)}, 0.0) as pct, x.snapshot_at
  from entries x join extracted r on r.run_id = x.run_id and r.full_name = x.full_name
)
"""

EXTRACT_LANGUAGES_SQL = f"with {EXTRACT_LANGUAGES_CTE_SQL} select * from language_extract"

LATE_LANDINGS_SQL = """
select 'search' as source, payload_id as id, run_id, snapshot_at, landed_at,
       date_diff('microsecond', snapshot_at, landed_at) / 3600e6 as delay_hours
from search_results where landed_at > snapshot_at + interval 24 hour
union all
select 'language', lookup_id, run_id, snapshot_at, landed_at,
       date_diff('microsecond', snapshot_at, landed_at) / 3600e6
from language_results where landed_at > snapshot_at + interval 24 hour
"""

RUN_OVERVIEW_SQL = f"""with {EXTRACT_LANGUAGES_CTE_SQL},
runs as (select run_id, max(snapshot_at) as snapshot_at, count(*) as payloads,
                count(reason) as bad_payloads, count(reason) = 0 as accepted
         from judged group by run_id),
repos as (select run_id, count(*) as n from extracted group by run_id),
looked as (select run_id, count(*) as lookups, count(reason) as failed from lookup_judged group by run_id),
langs as (select run_id, count(*) as n from language_extract group by run_id)
select r.run_id, r.snapshot_at, r.payloads, r.bad_payloads, r.accepted,
       coalesce(p.n, 0) as repos_extracted, coalesce(k.lookups, 0) as lookups,
       coalesce(k.failed, 0) as failed_lookups, coalesce(g.n, 0) as language_rows
from runs r left join repos p using (run_id) left join looked k using (run_id)
left join langs g using (run_id)
"""


MERGE_CURRENT_REPOS_SQL = f"""with {EXTRACT_CTE_SQL},
candidates as (
  select *, 0 as from_batch from repo_snapshots
  union all
  select * exclude (run_id), 1 from extracted
)
select * exclude (from_batch, rn) from (
  select *, row_number() over (partition by repo_id order by snapshot_at desc, from_batch desc) as rn
  from candidates
) where rn = 1
"""
