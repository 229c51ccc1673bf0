"""Corpus features on long files made here."""

from __future__ import annotations

import datetime as dt
import math

from kontoflow.plans import corpus_jobs


def test_idf_of_long_files_tokenises_each_once(spark, tmp_path):
    # Made-up files: two share 20,000 different words, one is blank.
    text = " ".join(f"w{i}" for i in range(20_000))
    rows = [(name, content, 1, dt.datetime(2016, 1, 1)) for name, content in (("a", text), ("b", text), ("c", " "))]
    files = spark.createDataFrame(rows, "path string, content string, size_bytes long, modified_at timestamp")
    files.write.parquet(str(tmp_path / "corpus_files.parquet"))
    idf = corpus_jobs.fit_idf(spark, str(tmp_path))
    assert idf._jdf.queryExecution().optimizedPlan().toString().count("sort_array") == 1
    found = idf.collect()
    assert len(found) > 19_900
    assert {(r.doc_freq, r.n_docs, round(r.idf, 9)) for r in found} == {(2, 3, round(math.log(4 / 3), 9))}
