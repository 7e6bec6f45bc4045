import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from depotflow.session import build_session
    s = build_session("local[4]", app_name="depotflow-tests", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false",
                             "spark.sql.autoBroadcastJoinThreshold": "-1"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
