"""Each pipeline stage over odd rows, over nothing, and all of them in a row."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.rows import SCHEMA, documents, frame, with_repeats


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up labels: prose is good, copies of one word are not."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = documents() + [(3000 + i, "BUY!! " * (i + 9), "en", "s1", None, None, None) for i in range(60)]
    frame(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] < 3000), 0) for r in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_rows(spark, root):
    rows = with_repeats(documents())
    docs = frame(spark, rows).withColumns({"mix": F.lit(1), "row": F.lit(2), "label": F.lit(3)})
    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.columns == docs.columns, name
        kept = Counter(tuple(r)[:7] for r in found.collect())
        assert set(kept) <= set(rows), name
        if stage is pipeline.mix:
            assert set(kept) == set(rows)
        if stage is pipeline.drop_exact_copies:
            assert len({r[1] or "" for r in kept}) == sum(kept.values()) == len({r[1] or "" for r in rows})
    assert pipeline.STAGES[-1][1](spark, docs, root).count() > 0


def test_one_row_of_each_group_of_near_copies_stays(spark, root):
    first, second, third = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(1, first), (1, first.upper()), (2, first.title()), (2, "a text without near copies"),
            (None, second), (None, second.upper()), (None, third), (7, third.upper()), (8, third.title())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = pipeline.drop_near_copies(spark, docs, root).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in found) == Counter(
        [(1, first), (2, "a text without near copies"), (None, second), (7, third)])


def test_stages_take_empty_tables(spark, root):
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, root).count() == 0, name


def test_whole_pipeline_drops_what_each_stage_should(spark, root):
    found = {r.doc_id for r in pipeline.run(spark, root).select("doc_id").distinct().collect()}
    assert found and not any(i >= 3000 for i in found if i is not None)
