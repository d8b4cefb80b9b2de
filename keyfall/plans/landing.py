"""The ingest job: received requests to raw-zone objects.

Each non-empty request lands as one gzip JSON-lines object under
``raw/YYYY/MM/DD/`` (UTC receive date), its events one per line with the
server's geo fields enforced.  Landing only appends: nothing is validated,
deduplicated or rewritten.  A request row received twice lands twice; object
names are derived from the request id, the run and the row's position in the
scan, so a retried task rewrites the same object instead of leaving a stray
one, and a later run never touches an earlier one's objects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfall.operators.ingest import request_lines
from keyfall.sinks.raw_zone import write_raw_objects
from keyfall.sinks.tables import write_table

LANDED_COLUMNS = ["request_id", "raw_date", "line_no", "event_id", "session_id", "event_type", "timezone",
                  "language", "country", "region"]


def land_requests(spark: SparkSession, requests: DataFrame, raw_root: str) -> DataFrame:
    """Write every request's events to the raw zone and return the landed event rows.

    Each received row gets the scan's row id (split index and position, the
    same on a task retry), so repeated rows of one request land as separate
    objects without grouping the repeats together.
    """
    run = uuid.uuid4().hex[:12]
    numbered = requests.withColumn("_copy", F.monotonically_increasing_id())
    lines = request_lines(numbered, keep=("_copy",))
    file_path = F.concat(F.lit("raw/"), F.date_format(F.col("raw_date"), "yyyy/MM/dd"), F.lit("/events_"),
                         F.col("request_id"), F.lit(f"-{run}-"), F.col("_copy").cast("string"), F.lit(".json.gz"))
    objects = lines.select(file_path.alias("file_path"), F.col("received_at").alias("landed_at"),
                           "line_no", "line")
    write_table(write_raw_objects(objects, raw_root), f"{raw_root.rstrip('/')}/_manifests/{run}")
    return lines.select(*LANDED_COLUMNS)
