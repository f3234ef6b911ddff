import runpy
import sys

import numpy as np


def test_cli_writes_full_job_report(spark, data_dir, stored, tmp_path, monkeypatch):
    options = ["--data-dir", data_dir, "--output", str(tmp_path / "report")]
    monkeypatch.setattr(sys, "argv", ["llm", "embedding_duplicates", *options])
    runpy.run_module("lakewarden.llm", run_name="__main__")
    report = spark.read.parquet(str(tmp_path / "report")).orderBy("vec_id").collect()
    vectors = np.vstack(stored("embeddings").sort_values("vec_id").embedding).astype(
        float
    )
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row.n_links for row in report] == list(
        (normed @ normed.T >= 0.95).sum(axis=1) - 1
    )
