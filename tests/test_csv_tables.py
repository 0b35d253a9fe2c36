import pytest

from foldwise.sources.tables import read_csv_tables

# Made-up records; the ones of b and d are broken on purpose.
GAMES = 'id,name,points\n1,"a, ""A""\nå",1.5\n2,b,1.5,9\n3,NA,\n4,d,x1\n5, e ,NaN\n5," e ",-0.25\n'


def test_malformed_records_are_kept_apart(spark, tmp_path):
    (tmp_path / "games.csv").write_text(GAMES)
    schema = spark.createDataFrame([], "id long, name string, points double").schema
    tables, malformed = read_csv_tables(spark, {"games": str(tmp_path / "games.csv")}, {"games": schema})
    assert tables["games"].schema == schema
    assert sorted(map(tuple, tables["games"].collect()), key=repr) == [(1, 'a, "A"\nå', 1.5), (3, None, None), (5, " e ", -0.25), (5, " e ", None)]
    rows = sorted(malformed.collect())
    assert [(row.table, row.record.strip()) for row in rows] == [("games", "2,b,1.5,9"), ("games", "4,d,x1")]
    assert all(row.file.endswith("games.csv") for row in rows)


def test_types_are_found_without_a_schema(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    (folder / "a.csv").write_text("a,b,c,d\n1,3000000000,1,x\n")
    (folder / "b.csv").write_text("a,b,c,d\nNULL,2,1.5,3\n")
    tables, malformed = read_csv_tables(spark, {"parts": str(folder)})
    assert tables["parts"].dtypes == [("a", "int"), ("b", "bigint"), ("c", "double"), ("d", "string")]
    assert sorted(map(tuple, tables["parts"].collect()), key=repr) == [(1, 3000000000, 1.0, "x"), (None, 2, 1.5, "3")]
    assert malformed.isEmpty()


def test_other_formats_are_refused(spark):
    with pytest.raises(ValueError, match="unsupported file type for games"):
        read_csv_tables(spark, {"games": "/data/games.xlsx"})
