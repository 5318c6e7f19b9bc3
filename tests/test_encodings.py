"""CSV feeds in several encodings, and files that begin with blank lines."""

import pytest

from propline.plans import imports
from propline.sources.feeds import list_feed_files, read_feed_files

LINES = ["Property,Floor,Unit,SQFT,Exclude", "Café Ö,1,a,10,N", "", "“Łódź”,2,b,20,Y", "x,3,c,30,N"]
WESTERN = [line.replace("Łódź", "Lodz") for line in LINES]


@pytest.mark.parametrize("codec, name, lines", [
    ("utf-8", "UTF-8", LINES), ("utf-8-sig", "UTF-8", LINES), ("utf-16", "UTF-16", LINES), ("cp1252", "Windows-1252", WESTERN)])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_encodings_are_found(spark, tmp_path, codec, name, lines, end):
    (tmp_path / "CommUnits_1.csv").write_bytes(end.join(lines).encode(codec))
    got = imports.import_mixed_folder(spark, f"{tmp_path}/*.csv", str(tmp_path / "staged")).collect()
    assert sorted((r.encoding, r.fields) for r in got) == sorted((name, line.split(",")) for line in lines[1:] if line)


def test_utf16_without_the_little_end_first(spark, tmp_path):
    (tmp_path / "CommUnits_1.csv").write_bytes(b"\xfe\xff" + "\n".join(LINES).encode("utf-16-be"))
    (tmp_path / "CommUnits_2.csv").write_bytes(b"")
    (tmp_path / "CommUnits_3.csv").write_bytes(b"h\n\x81\xe9,1\n")
    got = imports.import_mixed_folder(spark, f"{tmp_path}/*.csv", str(tmp_path / "staged")).collect()
    assert len(got) == 4 and {r.fields[0] for r in got if r.encoding == "Windows-1252"} == {"\x81é"}


def test_files_without_lines_are_no_deliveries(spark, tmp_path):
    """The contents are made up: marks alone, line ends alone and a broken character."""
    for i, data in enumerate([b"", b"\xff\xfe", b"\xfe\xff", b"\xef\xbb\xbf", b"\n", b"\n\nb", b"\xff\xfea", b"\xef\xbb", b"h\nA,1,a"]):
        (tmp_path / f"CommUnits_{i}.csv").write_bytes(data)
    files = f"{tmp_path}/*.csv"
    with_lines = read_feed_files(spark, files).select(*imports.DELIVERY).distinct()
    assert sorted(list_feed_files(spark, files).collect()) == sorted(with_lines.collect()) and with_lines.count() == 5
    imports.import_csv_folder(spark, files, str(tmp_path / "staged"))
    assert imports.read_loaded(spark, str(tmp_path / "staged")).count() == 5


def test_a_load_reads_lines_once_and_does_not_shuffle_them(spark, tmp_path, monkeypatch):
    n, seen = 5000, spark.sparkContext.accumulator(0)
    (tmp_path / "CommUnits_1.csv").write_text("".join(f"P{i},1,a,10,N\n" for i in range(n)))

    def counted(*args, **options):
        lines = read_feed_files(*args, **options)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        return lines.mapInArrow(count, lines.schema)

    monkeypatch.setattr(imports, "read_feed_files", counted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        got = imports.import_mixed_folder(spark, f"{tmp_path}/*.csv", str(tmp_path / "staged"))
        assert "BroadcastHashJoin" in got._jdf.queryExecution().sparkPlan().toString()
        assert got.count() == n - 1 and seen.value == n + 1  # all lines, and one more for the encoding
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
