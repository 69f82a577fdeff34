"""A session without any preset folder can run jobs that need the checkpoint folder."""

import os
import subprocess
import sys

from tests.conftest import data_dir

SCRIPT = """
from cohortscope.session import build_session, checkpoint_dir, fresh_dir
from cohortscope.plans import products
spark = build_session(master="local[2]", shuffle_partitions=4)
assert checkpoint_dir(spark) == checkpoint_dir(spark)
assert fresh_dir(spark, "x").startswith(checkpoint_dir(spark))
assert products.student_risk(spark, %r).count() > 0
"""


def test_first_example_runs_without_a_checkpoint_setting(tmp_path):
    conf = tmp_path / "conf"
    conf.mkdir()  # no defaults file, so no setting but those of the session itself
    env = os.environ | {"SPARK_CONF_DIR": str(conf), "TMPDIR": str(tmp_path),
                        "PYTHONPATH": os.pathsep.join(p or os.getcwd() for p in sys.path)}
    run = subprocess.run([sys.executable, "-c", SCRIPT % data_dir("sf0.001")], env=env,
                         capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]
