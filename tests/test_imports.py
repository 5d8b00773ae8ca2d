import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_library_imports_without_a_spark_session():
    code = "import mailyard.plans.jobs, mailyard.operators.identity, mailyard.streaming.mail_stream"
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
