"""Tests for WARC archive handling. All records, valid and corrupt, are synthetic."""

import gzip
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from marketloom.llm import queries, warc
from marketloom.llm.arrays import batches_by_size
from marketloom.llm.corpus import TABLES
from marketloom.llm.warc_export import write_archives
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_dataframe, add_conflicting_columns, write_corpus

BLOCKS = [
    b"",
    b"WARC/1.0\r\n\r\n\x1f\x8b",
    random.Random(0).randbytes(3 << 20),
    b"last\r\n\r\n",
]
RECORDS = [
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:%d>\r\nNote: two\r\n lines\r\n"
    b"CONTENT-LENGTH:%d\r\n\r\n%s\r\n\r\n" % (n, len(block), block)
    for n, block in enumerate(BLOCKS)
]


def write_archive(folder: Path, content: bytes) -> str:
    folder.mkdir(parents=True)
    (folder / "crawl.warc.gz").write_bytes(content)
    return str(folder)


def test_each_record_is_written_as_gzip_member_at_indexed_offset(spark, tmp_path):
    source_dir = tmp_path / "in put"
    out_dir = str(tmp_path / "out put")
    write_archive(source_dir / "whole", gzip.compress(b"".join(RECORDS), 1))
    write_archive(
        source_dir / "members", b"".join(gzip.compress(record, 1) for record in RECORDS)
    )
    write_archive(source_dir / "empty", gzip.compress(b""))
    index = warc.normalize_archives(spark, str(source_dir), out_dir)
    entries = index.orderBy("offset").collect()
    archives = {entry.archive for entry in entries}
    assert len(archives) == 2
    for archive in archives:
        content = Path(archive.removeprefix("file:")).read_bytes()
        members = [
            content[e.offset : e.offset + e.length]
            for e in entries
            if e.archive == archive
        ]
        assert (
            b"".join(members) == content
            and list(map(gzip.decompress, members)) == RECORDS
        )

    records = warc.read_records(index.filter("record_id = '<urn:n:3>'")).collect()
    assert [(row.headers["note"], row.payload) for row in records] == [
        ("two lines", BLOCKS[3])
    ] * 2
    first_run_rows = collect_sorted_rows(index)
    assert (
        collect_sorted_rows(warc.normalize_archives(spark, str(source_dir), out_dir))
        == first_run_rows
    )


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1] + RECORDS[3])[:-12],
        gzip.compress(RECORDS[3].replace(b"LENGTH:8", b"LENGTH:2")),
        gzip.compress(RECORDS[0][:20]),
        b"not gzip at all",
    ],
    ids=["cut off", "wrong length", "half a head", "other format"],
)
def test_corrupt_archive_raises_with_filename_and_is_not_published(
    spark, tmp_path, content
):
    out_dir = str(tmp_path / "out")
    with pytest.raises(
        PythonException, match="crawl.warc.gz is not an intact WARC archive"
    ):
        warc.normalize_archives(spark, write_archive(tmp_path / "in", content), out_dir)
    assert warc.read_index(spark, out_dir).isEmpty()


def test_revisit_record_references_original_response(spark, tmp_path):
    html = "<p>é</p>" * 20
    rows = [(2, "http://example.com/b", html), (1, "http://example.com/a b", html)]
    pages = add_conflicting_columns(
        make_dataframe(spark, rows, TABLES["pages"]), "digest first_id copies"
    )
    write_archives(pages, f"{tmp_path}/streams", datetime(2024, 5, 6, 7, 8, 9))
    index = warc.normalize_archives(
        spark, f"{tmp_path}/streams", f"{tmp_path}/archives"
    )
    records = {
        row.headers["warc-type"]: row for row in warc.read_records(index).collect()
    }
    response = records["response"]
    revisit = records["revisit"]
    assert (response.payload, revisit.payload) == (html.encode(), b"")
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert response.headers["warc-target-uri"] == "http://example.com/a%20b"
    assert response.headers["warc-date"] == "2024-05-06T07:08:09Z"


def test_rerun_excludes_output_directory_from_input(spark, tmp_path):
    source_dir = write_archive(
        tmp_path / "a crawl", gzip.compress(RECORDS[0] + RECORDS[1])
    )
    first_run_rows = collect_sorted_rows(
        warc.normalize_archives(spark, source_dir, f"{source_dir}/seekable")
    )
    assert len(first_run_rows) == 2
    assert (
        collect_sorted_rows(
            warc.normalize_archives(spark, source_dir, f"{source_dir}/seekable/")
        )
        == first_run_rows
    )
    with pytest.raises(ValueError, match="another folder"):
        warc.normalize_archives(spark, source_dir, source_dir)


def test_batches_flush_at_size_threshold():
    batches = batches_by_size(["a", "bb", "c" * 9, "d", "e"], len, 3)
    assert list(batches) == [["a", "bb"], ["c" * 9], ["d", "e"]]


def test_archiving_highly_compressible_pages_is_restartable_and_idempotent(
    spark, tmp_path
):
    pages = [(n, "https://example.org/", f"<p>{n:4d}</p>" * 100_000) for n in range(12)]
    data_dir = write_corpus(spark, tmp_path, pages=pages)
    out_dir = tmp_path / "out"
    write_archive(out_dir / "streams" / "stopped", b"cut off")
    first_run_rows = collect_sorted_rows(
        queries.archived_pages(spark, data_dir, str(out_dir))
    )
    assert [row[:2] for row in first_run_rows] == [(n, 1_100_000) for n in range(12)]
    assert (
        collect_sorted_rows(queries.archived_pages(spark, data_dir, str(out_dir)))
        == first_run_rows
    )
    index_with_nulls = make_dataframe(
        spark, [(None, 0, 5, "", "", ""), ("x", None, 5, "", "", "")], warc.INDEX_SCHEMA
    )
    assert warc.read_records(index_with_nulls).isEmpty()
