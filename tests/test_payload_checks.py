"""Which landed bodies are accepted: all bodies here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from stargaze import session
from stargaze.plans import extraction

AT = dt.datetime(2024, 3, 1, 8)
ITEM = {"id": 1, "name": "a", "full_name": "o/a", "owner": {"login": "o", "type": "User"}, "stargazers_count": 200,
        "watchers_count": 200, "forks_count": 1, "open_issues_count": 0, "fork": False, "archived": False,
        "created_at": "2020-01-01T00:00:00Z", "pushed_at": "2024-01-01T00:00:00Z", "html_url": "https://example.com/o/a",
        "topics": [], "license": None, "description": None, "language": None}


def _reasons(spark, bodies):
    session.configure(spark)
    rows = [(i, i, "t", 0, AT, AT, 200, b) for i, b in enumerate(bodies)]
    search = spark.createDataFrame(rows, "payload_id long, run_id long, topic string, topic_position int, "
                                         "snapshot_at timestamp_ntz, landed_at timestamp_ntz, status int, body string")
    return [r.reason for r in extraction.judge_search_payloads(search).orderBy("payload_id").collect()]


def test_only_one_whole_json_value_is_accepted(spark):
    good = json.dumps({"items": [ITEM]})
    repeated_key = '{"total_count":1,"total_count":2,' + good[1:]
    bodies = [good, good + " junk", good + "}", good[:-5], "", None, repeated_key, good.replace('"', "'")]
    assert _reasons(spark, bodies) == [None, "malformed", "malformed", "malformed", "malformed", "malformed", None,
                                       "malformed"]


def test_an_item_that_is_no_object_lacks_its_fields(spark):
    assert _reasons(spark, [json.dumps({"items": [5, ITEM]})]) == ["missing_field"]


def test_language_bodies(spark):
    session.configure(spark)
    bodies = ['{"P":1,"P":2}', "{'P':1}", '{"P":1} junk', "{}", "[1]", None]
    lookups = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "lookup_id long, status int, body string")
    got = extraction.judge_language_lookups(lookups).orderBy("lookup_id").collect()
    assert [r.reason for r in got] == [None, "malformed", "malformed", None, "malformed", "malformed"]
    assert got[0].languages == {"P": 2}
