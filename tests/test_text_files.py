import duckdb
from hubspan.sources.text_files import read_text_lines


def test_long_file_is_numbered_across_blocks(spark, tmp_path):
    # made-up point lines; the file spans many 2 KB splits
    lines = [f"{i}.5,{-i}.25" for i in range(5000)]
    (tmp_path / "points" / "pickup").mkdir(parents=True)
    (tmp_path / "points" / "pickup" / "big_0001.csv").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_text_lines(spark, str(tmp_path / "points"), strip_prefix=str(tmp_path), recursive=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i + 1, line) for i, line in enumerate(lines)]
    assert {r["file_name"] for r in got} == {"points/pickup/big_0001.csv"}
