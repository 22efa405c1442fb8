"""CSV exports and versioned tables, on small made-up files."""

import pytest
from pyspark.sql import types as T

from attrition.sources import tables, versions

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("logins", T.LongType()),
                       T.StructField("rate", T.DoubleType())])


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def test_csv_text_comes_back_as_written(spark, tmp_path):
    file = write(tmp_path / "a.csv", (
        "rate,extra,name,logins\n"
        "0.1,x, Service ,1\n"
        '1e-300,x,"a ""b"" \\ c,\nd\r\ne",2.0\n'
        '0.30000000000000004,x,"é é",-3\n'
        "NA,x,na,\n"
        ',"x",N/A,NaN\n'
        '"-0.5",,"","7"\n'))
    rows = [tuple(r) for r in tables.read_csv_export(spark, file, SCHEMA).collect()]
    assert rows == [(" Service ", 1, 0.1), ('a "b" \\ c,\nd\r\ne', 2, 1e-300), ("é é", -3, 0.30000000000000004),
                    ("na", None, None), (None, None, None), (None, 7, -0.5)]


@pytest.mark.parametrize("cell", ["many", "3.5"])
def test_other_text_in_a_number_column_is_an_error(spark, tmp_path, cell):
    file = write(tmp_path / "a.csv", f"name,logins,rate\nx,{cell},1\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        tables.read_csv_export(spark, file, SCHEMA).collect()


def test_first_export_that_exists_is_read(spark, tmp_path):
    first, second = str(tmp_path / "first.csv"), str(tmp_path / "second.csv")
    write(tmp_path / "second.csv", "name,logins,rate\nsecond,1,1\n")
    assert tables.read_first_export(spark, [first, second], SCHEMA).first().name == "second"
    write(tmp_path / "first.csv", "name,logins,rate\nfirst,1,1\n")
    assert tables.read_first_export(spark, [first, second], SCHEMA).first().name == "first"
    with pytest.raises(FileNotFoundError):
        tables.read_first_export(spark, [f"{first}-no"], SCHEMA)
    write(tmp_path / "first.csv", "name,rate\nfirst,1\n")
    with pytest.raises(Exception, match="logins"):
        tables.read_first_export(spark, [first, second], SCHEMA)


def test_last_published_version_counts(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, path)
    versions.publish(spark.range(3), path)
    first = versions.current_version(spark, path)
    versions.publish(spark.range(5), path)
    assert versions.read_current(spark, path).count() == 5
    versions.restore(spark, path, first)
    assert versions.read_current(spark, path).count() == 3
    assert [r.number for r in versions.history(spark, path).orderBy("number").collect()] == [1, 2, 3]


def test_unfinished_version_does_not_count(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    versions.publish(spark.range(3), path)

    def stops(df, target):
        df.write.parquet(target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "write_and_verify", stops)
    with pytest.raises(RuntimeError):
        versions.publish(spark.range(5), path)
    assert versions.read_current(spark, path).count() == 3
