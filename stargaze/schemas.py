"""Fixed schemas of the stored and landed tables.

Schemas are never inferred: payloads and histories are read against these
definitions so that a malformed file cannot change a column's type.
"""

from pyspark.sql import types as T

REPO_COLUMNS = [
    ("repo_id", T.LongType()),
    ("name", T.StringType()),
    ("full_name", T.StringType()),
    ("owner_login", T.StringType()),
    ("owner_type", T.StringType()),
    ("description", T.StringType()),
    ("primary_language", T.StringType()),
    ("stars", T.LongType()),
    ("forks", T.LongType()),
    ("open_issues", T.LongType()),
    ("watchers", T.LongType()),
    ("is_fork", T.BooleanType()),
    ("is_archived", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
    ("pushed_at", T.TimestampNTZType()),
    ("topics", T.StringType()),
    ("license", T.StringType()),
    ("html_url", T.StringType()),
    ("source_topic", T.StringType()),
    ("snapshot_at", T.TimestampNTZType()),
]

LANGUAGE_COLUMNS = [
    ("repo_id", T.LongType()),
    ("full_name", T.StringType()),
    ("language", T.StringType()),
    ("bytes", T.LongType()),
    ("pct", T.DoubleType()),
    ("snapshot_at", T.TimestampNTZType()),
]

TRACKED_TOPIC_COLUMNS = [
    ("topic_id", T.LongType()),
    ("topic", T.StringType()),
    ("list_position", T.IntegerType()),
    ("enabled", T.BooleanType()),
    ("added_at", T.TimestampNTZType()),
]

SEARCH_RESULT_COLUMNS = [
    ("payload_id", T.LongType()),
    ("run_id", T.LongType()),
    ("topic", T.StringType()),
    ("topic_position", T.IntegerType()),
    ("snapshot_at", T.TimestampNTZType()),
    ("landed_at", T.TimestampNTZType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
]

LANGUAGE_RESULT_COLUMNS = [
    ("lookup_id", T.LongType()),
    ("run_id", T.LongType()),
    ("full_name", T.StringType()),
    ("status", T.IntegerType()),
    ("snapshot_at", T.TimestampNTZType()),
    ("landed_at", T.TimestampNTZType()),
    ("body", T.StringType()),
]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


REPO_SNAPSHOTS = struct_of(REPO_COLUMNS)
LANGUAGE_SNAPSHOTS = struct_of(LANGUAGE_COLUMNS)
TRACKED_TOPICS = struct_of(TRACKED_TOPIC_COLUMNS)
SEARCH_RESULTS = struct_of(SEARCH_RESULT_COLUMNS)
LANGUAGE_RESULTS = struct_of(LANGUAGE_RESULT_COLUMNS)

TABLES = {
    "repo_snapshots": REPO_SNAPSHOTS,
    "language_snapshots": LANGUAGE_SNAPSHOTS,
    "tracked_topics": TRACKED_TOPICS,
    "search_results": SEARCH_RESULTS,
    "language_results": LANGUAGE_RESULTS,
}

REPO_COLUMN_NAMES = [n for n, _ in REPO_COLUMNS]
LANGUAGE_COLUMN_NAMES = [n for n, _ in LANGUAGE_COLUMNS]

# One item of a search response, as the extract reads it. Fields the extract
# does not use (node_id, private, default_branch, score, ...) are left out so
# the JSON reader skips them.
SEARCH_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("owner", T.StructType([
        T.StructField("login", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("open_issues_count", T.LongType()),
    T.StructField("watchers_count", T.LongType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("license", T.StructType([T.StructField("spdx_id", T.StringType())])),
    T.StructField("html_url", T.StringType()),
])

SEARCH_BODY = T.StructType([T.StructField("items", T.ArrayType(SEARCH_ITEM))])

# A language response maps language name to bytes of code.
LANGUAGE_BODY = T.MapType(T.StringType(), T.LongType())

# Item fields that must be present and non-null for a search response to be
# usable; a missing one rejects the whole run.
REQUIRED_ITEM_FIELDS = [
    "id", "name", "full_name", "owner.login", "owner.type", "stargazers_count",
    "forks_count", "open_issues_count", "watchers_count", "fork", "archived",
    "created_at", "pushed_at", "html_url",
]
