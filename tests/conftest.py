import datetime as dt
import os
import tempfile

import pytest

from kinship.session import build_session

LINE_SCHEMA = "line_id bigint, source_file string, line_no int, landed_at timestamp, line string"
EVENT_SCHEMA = ("event_id bigint, user_id string, friend_id string, action string, "
                "event_time timestamp, received_at timestamp, client string")
SNAPSHOT_SCHEMA = "snapshot_row bigint, taken_at timestamp, user_id string, friends array<string>"
PAIR_SCHEMA = "request_id bigint, user_a string, user_b string, requested_at timestamp"


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                                     "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kinship-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def line_rows(lines, source="file-a", landed=dt.datetime(2024, 1, 1), start_id=0):
    """Raw line rows for a list of texts, numbered from 1 within the file."""
    return [(start_id + i, source, i + 1, landed, text) for i, text in enumerate(lines)]


def write_tables(spark, folder, **tables):
    """Write {name: (rows, schema)} as <folder>/<name>.parquet and return folder."""
    defaults = {"friend_lists": ([], LINE_SCHEMA), "profile_lines": ([], LINE_SCHEMA),
                "score_lines": ([], "line_id bigint, source_file string, line string"),
                "pair_requests": ([], PAIR_SCHEMA), "friend_events": ([], EVENT_SCHEMA),
                "friend_snapshots": ([], SNAPSHOT_SCHEMA)}
    defaults.update(tables)
    for name, (rows, schema) in defaults.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="kinship-test-")
