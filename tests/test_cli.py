"""The command line runs the three jobs end to end."""

from __future__ import annotations

import os

from tablefit.plans import cli
from tablefit.session import new_run_dir


def test_profile_train_and_score(spark, sf001, capsys):
    root = new_run_dir(spark, "test-cli")
    lines = os.path.join(sf001, "listing_csv.parquet")
    cli.main(["profile", "--lines", lines])
    cli.main(["train", "--lines", lines, "--model", f"{root}/model"])
    cli.main(["score", "--model", f"{root}/model", "--requests", os.path.join(sf001, "price_requests.parquet"), "--out", f"{root}/out"])
    out = capsys.readouterr().out
    assert "total_rows" in out and "price_prediction" in out
    assert "model saved to" in out and "scored" in out
    assert spark.read.parquet(f"{root}/out/predictions").count() > 0
