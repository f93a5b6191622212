"""CSV files held in table rows, against Python's own CSV reader and against rows written out."""

from __future__ import annotations

import csv
import io
import os

from quarry.plans import resale_jobs
from quarry.sources.csv_files import csv_records

TYPES = {"town": "string", "price": "double", "year": "bigint"}


def records(spark, *contents):
    files = spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")
    found = csv_records(files, "content", TYPES).orderBy("file_id", "record_no").collect()
    return [tuple(r[c] for c in ["file_id", "record_no", "town", "price", "year", "loaded"]) for r in found]


def test_quotes_line_breaks_and_header_order(spark):
    # Made-up files.
    first = 'town,price,year\n"A, ""B""\nC",1.5,1990\n  x ,,\n"",2,1991\n'
    second = 'year,"town",price\r\n1992,"line\r\nbreak",3\r\n,,\r\n1993,last,4'
    assert records(spark, first, second) == [
        (0, 1, 'A, "B"\nC', 1.5, 1990, True), (0, 2, "  x ", None, None, True), (0, 3, "", 2.0, 1991, True),
        (1, 1, "line\r\nbreak", 3.0, 1992, True), (1, 2, None, None, None, True), (1, 3, "last", 4.0, 1993, True)]


def test_broken_records_are_marked_and_counted(spark):
    broken = 'town,price,year\na,1\nb,1,2,3\nc,N.A.,4\nd,"",5\ne,95f,6\nf,NaN,7\ng,8,9\n'
    assert [(n, loaded) for _, n, _, _, _, loaded in records(spark, broken)] == [(i, i == 7) for i in range(1, 8)]


def test_files_without_records_and_long_values(spark):
    long = "x" * 300_000 + '""' * 50_000
    found = records(spark, None, "", "town,price,year", "town,price,year\r\n", f'town,price,year\n"{long}",1,2\n')
    assert [(r[0], len(r[2])) for r in found] == [(4, 350_000)]


def test_no_record_carries_its_whole_file(spark):
    files = spark.createDataFrame([(1, "town,price,year\na,1,2\n")], "file_id long, content string")
    plan = csv_records(files, "content", TYPES)._jdf.queryExecution().optimizedPlan().toString()
    per_record, listed, _ = plan.partition("Generate posexplode")
    assert listed and "content#" not in per_record


def test_landed_files_load_as_the_csv_reader_reads_them(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    expected = {}
    for file in spark.read.parquet(f"{source}/landed_csv.parquet").collect():
        header, *rows = csv.reader(io.StringIO(file.content, newline=""))
        for n, row in enumerate(rows, 1):
            named = dict(zip(header, row))
            if len(row) == len(header) and "N.A." not in (named["resale_price"], named["floor_area_sqm"]):
                expected[file.file_id, n] = {k: v or None for k, v in named.items()}
    loaded = resale_jobs.load_landed_csv(spark, source).collect()
    assert len(loaded) == len(expected)
    for row in loaded:
        want = expected[row.file_id, row.record_no]
        for name, value in want.items():
            got = row[name] if row[name] != "" else None
            assert got == (value if value is None or isinstance(got, str) else float(value))
