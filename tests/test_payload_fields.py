"""Fields of landed search items, on made-up responses."""

import json
from datetime import date, datetime

from stargaze import schemas, session
from stargaze.plans.payload_fields import payload_field_profile


def search_results(spark, landed):
    blank = dict.fromkeys(schemas.SEARCH_RESULTS.fieldNames())
    return spark.createDataFrame([tuple((blank | {"landed_at": at, "status": status, "body": body}).values())
                                  for at, status, body in landed], schemas.SEARCH_RESULTS)


def test_profile_of_every_depth(spark):
    session.checkpoint_root(spark)
    first, second = datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2)
    body = json.dumps({"items": [{"id": 1, "owner": {"login": "a"}, "topics": ["x", None, 2]},
                                 {"id": None, "ID": True, "topics": []}, "no object", '{"id": 1}', None]})
    rows = payload_field_profile(search_results(spark, [
        (first, 200, body), (first, 200, body), (first, 500, body), (first, 200, body[:-1]), (first, 200, None),
        (second, 200, '{"items": [{"id": "7", "\\ud800": 1e999}]}'), (second, 200, '{"items": [{"id": NaN}]}'),
        (datetime(2024, 1, 3), 200, '{"items": []}'), (datetime(2024, 1, 3), 200, "[" * 100_000)])).collect()
    found = {(r.day, r.path): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) == 14
    one, two = date(2024, 1, 1), date(2024, 1, 2)
    assert found[one, "id"] == (4, 4, 2, "number") and found[two, "id"] == (1, 1, 0, "string")
    assert found[one, "ID"] == (4, 2, 0, "boolean")
    assert found[one, "owner"] == (4, 2, 0, "object") and found[one, "owner.login"] == (4, 2, 0, "string")
    assert found[one, "topics"] == (4, 4, 0, "array") and found[one, "topics[]"] == (4, 2, 2, "number,string")
    assert found[two, "topics[]"] == (1, 0, 0, "") and found[one, "?"] == (4, 0, 0, "") and found[two, "?"] == (1, 1, 0, "number")


def test_no_payloads(spark):
    session.checkpoint_root(spark)
    assert payload_field_profile(search_results(spark, [])).count() == 0
