"""Raw n-gram text files (plain and gzip, one folder per order) load like the table."""

from __future__ import annotations

import gzip
import os
import tempfile
from seriesloom.sources.order_folders import text_tree_to_parquet


def _write(folder: str, name: str, lines: list[str], zipped: bool) -> None:
    os.makedirs(folder, exist_ok=True)
    data = "\n".join(lines).encode() + b"\n"
    if zipped:
        with gzip.open(os.path.join(folder, name + ".gz"), "wb") as f:
            f.write(data)
    else:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)


def test_order_comes_from_folder_name(spark):
    from seriesloom.sources.gram_lines import read_text_lines

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/3", "x", ["a b c\t1800,1,1"], zipped=True)
    (row,) = read_text_lines(spark, f"{root}/[0-9]*").collect()
    assert row["n_order"] == 3 and row["file_name"] == "x.gz"


def test_text_tree_becomes_a_parquet_tree(spark, tmp_path):
    """Made-up files: carriage returns, copies, odd folders and folders inside an order."""
    root = tmp_path / "text"
    _write(f"{root}/1", "plain", ["a\rb\t1800,5,1\r", "", "  ", "c", "c\t1800,1,1\t1800,,2\r\r"], zipped=False)
    _write(f"{root}/2/deeper", "zip", ["a  b\t1801,3,x\tno,1,1", "a b\t1801,3,1"], zipped=True)
    _write(f"{root}/12", "last", ["z\t1,2,3"], zipped=False)
    for other in ("2old", "logs", "²"):
        _write(f"{root}/{other}", "x", ["never\t1800,1,1"], zipped=False)
    found = text_tree_to_parquet(spark, str(root), str(tmp_path / "out"))
    assert found.columns == ["n_order", "ngram", "frequency", "book_frequency"]
    # Of "\r\r" one is the line end; the other makes the book count no number.
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        (1, "a\rb", {1800: 5}, {1800: 1}), (1, "c", {}, {}), (1, "c", {1800: None}, {1800: None}),
        (2, "a b", {1801: 3}, {1801: None}), (2, "a b", {1801: 3}, {1801: 1}), (12, "z", {1: 2}, {1: 3}),
    ], key=str)
    assert sorted(p.name for p in (tmp_path / "out").glob("*/n_order=*")) == ["n_order=1", "n_order=12", "n_order=2"]


def test_text_tree_without_lines(spark, tmp_path):
    (tmp_path / "text" / "logs").mkdir(parents=True)
    assert text_tree_to_parquet(spark, str(tmp_path / "text"), str(tmp_path / "out")).count() == 0
    _write(f"{tmp_path}/text/3", "blank", ["", " "], zipped=False)
    assert text_tree_to_parquet(spark, str(tmp_path / "text"), str(tmp_path / "out")).count() == 0
