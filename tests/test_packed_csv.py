"""Gzipped CSV holds the same rows as plain CSV, in less space."""

import gzip

import pytest

from outturn import schemas
from outturn.plans.gold_csv import read_gold_csv
from outturn.plans.queries import gold_csv_remodel
from outturn.sources import csv_file
from outturn.steps.queries import scan_csv_table
from tests.support import assert_same_rows, run_reference_sql, write_files

HEADER = b"department,category,budget_eur,project_id,country,date,amount_eur\n"
ROW = b"Ops,Fuel,1,T1,Testland,2024-02-29,2\n"
GZIPPED_CSV = gzip.compress(HEADER + ROW * 50)

# Synthetic test files, deliberately corrupted.
CORRUPT_GZIP_FILES = {
    "cut_short": GZIPPED_CSV[:-12],
    "wrong_checksum": GZIPPED_CSV[:-8] + bytes(4) + GZIPPED_CSV[-4:],
    "garbled": GZIPPED_CSV[:10] + b"\xff" * 20,
    "not_packed": HEADER + ROW,
}


@pytest.mark.parametrize(
    "query, export", [(scan_csv_table, "gold_csv"), (gold_csv_remodel, "gold_df")]
)
def test_gold_csv_round_trip_uses_gzip(spark, odd_tables, tmp_path, query, export):
    actual_df = query(spark, str(odd_tables), str(tmp_path))
    assert_same_rows(actual_df, run_reference_sql(odd_tables, query.__name__))
    parts = [part.read_bytes() for part in (tmp_path / export).glob("part-*")]
    assert 3 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)


def test_gzip_file_is_read_in_batches_of_complete_records(tmp_path, monkeypatch):
    monkeypatch.setattr(csv_file, "_BLOCK_BYTES", 40)
    lines = [f'{n},"a,""b""\n{"é" * (n % 7)}\nc"\r\n' for n in range(100)]
    compressed = gzip.compress("".join(["\ufeff\nid,label\r\n", *lines]).encode())
    uri = f"file:{write_files(tmp_path, {'rows.csv.gz': compressed})}/rows.csv.gz"
    (bounds,) = csv_file.plan_slices(uri, len(compressed), 40)
    batches = list(csv_file.read_slice(uri, bounds))
    assert max(map(len, batches)) <= 3
    assert [row for batch in batches for row in batch.to_pylist()] == [
        {"id": str(n), "label": f'a,"b"\n{"é" * (n % 7)}\nc'} for n in range(100)
    ]


def test_reads_mixed_gzip_and_uncompressed_files(spark, tmp_path):
    files = {
        "a.csv": HEADER + ROW,
        "b.csv.gz": GZIPPED_CSV,
        "c.csv.gz": gzip.compress(HEADER),
    }
    assert read_gold_csv(spark, write_files(tmp_path, files)).count() == 51


@pytest.mark.parametrize("damage", CORRUPT_GZIP_FILES)
def test_corrupt_gzip_raises_error_with_file_name(spark, tmp_path, damage):
    with pytest.raises(schemas.SchemaError, match="gold.csv.gz: "):
        read_gold_csv(
            spark, write_files(tmp_path, {"gold.csv.gz": CORRUPT_GZIP_FILES[damage]})
        )
