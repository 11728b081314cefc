import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession, functions as F
from bankmart.functions.text import category_key, long_name_key
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .getOrCreate())
df = spark.createDataFrame([(" Farmácia ", "Ana  Maria da Silva")], "c string, n string")
row = df.select(category_key(F.col("c")), long_name_key(F.col("n"))).first()
print(row[0], "|", row[1])
"""


def test_python_udfs_run_without_installing_the_package():
    """The key functions reach Spark's Python workers even when the package is only
    on the calling process's path (workers start elsewhere)."""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tempfile.mkdtemp(), env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "farmacia | ana maria da silva" in out.stdout


def test_command_line_refresh_and_report(data_root):
    """The documented command line runs the daily chain and writes the report."""
    work = tempfile.mkdtemp()
    env = dict(os.environ, ALLOW_PII="false")
    base = [sys.executable, "-m", "bankmart"]
    refresh = subprocess.run(base + ["refresh", "--source", f"{data_root}/sf0.001",
                                     "--warehouse", f"{work}/wh", "--master", "local[2]"],
                             cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    assert refresh.returncode == 0, refresh.stderr[-2000:]
    assert "positive_amounts" in refresh.stdout
    report = subprocess.run(base + ["report", "--warehouse", f"{work}/wh", "--out",
                                    f"{work}/report", "--master", "local[2]"],
                            cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    assert report.returncode == 0, report.stderr[-2000:]
    lines = [line for line in report.stdout.splitlines() if line.startswith('{"nome":')]
    assert len(lines) == 5
    assert any(name.endswith(".txt") for name in os.listdir(f"{work}/report"))
