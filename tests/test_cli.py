import subprocess
import sys

from engagekit.__main__ import jobs


def test_every_job_is_listed():
    names = set(jobs())
    assert {"course_scores", "word_count", "price_model", "table_as_of", "ltv_features"} <= names
    assert not any(n.startswith(("train_", "fit_", "_")) for n in names)


def test_run_writes_a_result(tiny, tmp_path):
    out = tmp_path / "scores"
    done = subprocess.run([sys.executable, "-m", "engagekit", "run", "chapter_totals", tiny, "--master",
                           "local[2]", "--out", str(out)], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())
