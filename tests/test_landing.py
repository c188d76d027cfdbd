"""Landing-folder reading on small folders written by the tests.

All file contents here are made up for the tests.
"""

import io
import os

import pytest

import compare as C
from bibweave.plans import pipeline
from bibweave.sources import ledger

CROSSWALK_SCHEMA = (
    "fetch_id bigint, from_scheme string, from_key string, to_scheme string, to_literal string, "
    "priority int, service string, fetched_at timestamp"
)


def csv_text(rows: list[list[str | None]]) -> str:
    """CSV text: null as an empty field, empty string as ``""``."""
    buf = io.StringIO()
    for r in rows:
        cells = []
        for v in r:
            if v is None:
                cells.append("")
            elif v == "" or any(ch in v for ch in ',"\r\n'):
                cells.append('"' + v.replace('"', '""') + '"')
            else:
                cells.append(v)
        buf.write(",".join(cells) + "\n")
    return buf.getvalue()


def put(root, rel, content, mode="w"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, **({} if "b" in mode else {"encoding": "utf-8", "newline": ""})) as fh:
        fh.write(content)


@pytest.fixture
def folder(scratch):
    root = os.path.join(scratch, "landing")
    put(root, "dump-2024-01/a.csv", csv_text([
        ["id", "title", "author"],
        ["omid:br/1 doi:10.1/x", "First, with comma", None],
        ["omid:br/2", 'Quoted "title"\nwith a newline', "A"],
        ["", "  padded  ", None],
    ]))
    put(root, "dump-2024-01/sub/b.CSV", csv_text([
        ["title", "venue", "id"],
        ["Reordered", "V", "omid:br/3 issn:1234-5678"],
    ]))
    put(root, "dump-2024-02/no id.Csv", csv_text([["title"], ["Lonely"]]))
    put(root, "dump-2024-02/_hidden.csv", csv_text([["id", "title"], ["omid:br/4", "Hidden"]]))
    put(root, "dump-2024-02/.dot.csv", csv_text([["title", "id"], ["Dot", "omid:br/5"]]))
    put(root, "dump-2024-02/bom.csv", "﻿id,title\nomid:br/6,Bom\n")
    put(root, "dump-2024-02/empty.csv", "")
    put(root, "dump-2024-02/notes.txt", "id,title\nomid:br/9,Not csv\n")
    return root


def test_folder_run_writes_outputs(spark, folder, scratch):
    out = os.path.join(scratch, "out")
    crosswalk = spark.createDataFrame([], CROSSWALK_SCHEMA)
    run = pipeline.folder_to_graph(spark, folder, crosswalk, out)
    assert run.triples.count() > 0
    assert run.incomplete_written
    assert os.path.isdir(os.path.join(out, "enriched")) and os.path.isdir(os.path.join(out, "incomplete"))
    summary = pipeline.summary(spark, out).collect()[0]
    assert summary.created_br == 6 and summary.n_errors == 0


def test_folder_run_rejects_bad_arguments(spark, folder, scratch):
    crosswalk = spark.createDataFrame([], CROSSWALK_SCHEMA)
    with pytest.raises(ValueError):
        pipeline.folder_to_graph(spark, "", crosswalk, scratch)
    with pytest.raises(ValueError):
        pipeline.folder_to_graph(spark, folder, crosswalk, scratch, base_iri="")


def test_empty_folder_gives_empty_graph(spark, scratch):
    root = os.path.join(scratch, "void")
    os.makedirs(root)
    out = os.path.join(scratch, "out")
    run = pipeline.folder_to_graph(spark, root, spark.createDataFrame([], CROSSWALK_SCHEMA), out)
    assert run.triples.count() == 0
    assert not run.incomplete_written
    assert os.path.isdir(os.path.join(out, "enriched"))


def test_incremental_run_then_no_op(spark, folder, scratch):
    path = os.path.join(scratch, "ledger")
    crosswalk = spark.createDataFrame([], CROSSWALK_SCHEMA)
    first = pipeline.incremental_run(spark, folder, path, crosswalk, os.path.join(scratch, "o1"))
    assert len(first.files) == 7
    second = pipeline.incremental_run(spark, folder, path, crosswalk, os.path.join(scratch, "o2"))
    assert second.files == [] and second.records.count() == 0
    assert not os.path.exists(os.path.join(scratch, "o2"))
    assert ledger.read_ledger(spark, path).count() == 7
    put(folder, "dump-2024-03/c.csv", csv_text([["id", "title"], ["omid:br/7", "Later"]]))
    third = pipeline.incremental_run(spark, folder, path, crosswalk, os.path.join(scratch, "o3"))
    assert third.files == ["dump-2024-03/c.csv"]
    assert [r.omid for r in third.records.collect()] == ["br/7"]
