"""Exact duplicates against SQL and with texts that share a hash."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from hydroweek.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates, run_exact_duplicates


def test_exact_duplicates_of_a_corpus(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert sorted(map(tuple, run_exact_duplicates(spark, sf001).collect())) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(text, 1, 1)])
def test_texts_that_share_a_hash_are_told_apart(spark, content_hash):
    rows = [(5, "ab"), (3, "ab"), (4, "ac"), (9, None), (8, ""), (7, "a"), (6, "ab "), (4, "ac"), (None, "x"), (None, "ab")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, keep_id int")
    for keep, best in (("smallest", min), ("largest", max)):
        got = sorted(((row.doc_id or 0, row.keep_id, row.group_size, row.kept)
                     for row in exact_duplicates(docs, keep, content_hash).collect()), key=repr)
        want = []
        for doc_id, text in rows:
            same = [i for i, other in rows if (other or "") == (text or "")]
            kept = best((i for i in same if i is not None), default=None)
            want.append((doc_id or 0, kept, len(same), doc_id == kept))
        assert got == sorted(want, key=repr)
    assert exact_duplicates(docs.limit(0)).count() == 0
