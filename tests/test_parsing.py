"""Lines and request bodies are one JSON value each, whoever reads them and in whatever session."""

import pytest
from pyspark.sql import functions as F

from keyfall.operators import envelope, ingest, timestamps
from keyfall.plans.landing import land_requests
from keyfall.session import scratch_path

SETTING = "spark.sql.variant.allowDuplicateKeys"


@pytest.fixture
def fresh(spark):
    """A session in which nothing has been parsed yet."""
    session = spark.newSession()
    session.conf.unset(SETTING)
    return session


def test_timestamps_of_whole_lines_only(fresh):
    texts = ['{"timestamp": 1}', '{"timestamp": 1} trailing', '{"timestamp": 1}{"timestamp": 2}',
             '{"timestamp": 1, "timestamp": "2026-03-01"}', '[{"timestamp": 1}]', '{"timestamp": null}']
    df = fresh.createDataFrame(list(enumerate(texts)), "line_no bigint, line string").withColumns(
        {"file_path": F.lit("raw/2026/03/01/a.json.gz"), "landed_at": F.current_timestamp()})
    assert {r.line_no: r.raw_value for r in timestamps.normalize_timestamps(df).collect()} == {0: "1", 3: "2026-03-01"}
    assert envelope.parse_line(df).where("_v is not null").count() == 4


def test_request_bodies_are_one_array(fresh):
    bodies = ['[{"event_id": "a"}]', '[{"event_id": "a"}] trailing', '[{"event_id": "a"}][]', "[]", "{}", "",
              '[{"event_id": "a", "event_id": "b"}, 1]']
    requests = fresh.createDataFrame([(str(i), body, None, "x") for i, body in enumerate(bodies)],
                                     "request_id string, body string, country_header string, region_header string")
    requests = requests.withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    want = [("0", "a"), ("6", "b"), ("6", None)]
    assert [(r.request_id, r.event_id) for r in ingest.enrich_geo(requests).orderBy("request_id", "event_index").collect()] == want
    landed = land_requests(fresh, requests, scratch_path(fresh, "t_bodies"))
    assert [(r.request_id, r.event_id) for r in landed.orderBy("request_id", "line_no").collect()] == want
