import os
import subprocess
import sys
import textwrap


def test_checkpoint_root_without_configuration(tmp_path):
    """With no ``spark.checkpoint.dir`` configured, one local folder is made
    the SparkContext's checkpoint directory and reused."""
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = textwrap.dedent(
        """
        from pyspark.sql import SparkSession
        from rivulet.session import checkpoint_root, scratch_path
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        first, second = checkpoint_root(spark), checkpoint_root(spark)
        print(first == second, first.startswith("file:"), scratch_path(spark, "x").startswith(first))
        """
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir), PYTHONPATH=repo)
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().splitlines()[-1] == "True True True", out.stderr[-2000:]
