"""Extracts delivered as comma-separated files; all values are made up."""

from surveyframe.sources.extracts import read_extract


def test_values_survive_and_columns_match_by_name(spark, tmp_path):
    (tmp_path / "first.csv").write_text(
        'idref,OCCTXT,AGE\n1,"say ""hi"", twice\nthen go", 7\n2,"back\\slash",\n3,"",02082020\n4,NA,"  x "\n', newline=""
    )
    (tmp_path / "second.csv").write_text('AGE,IDREF,occtxt\n 7,1,"say ""hi"", twice\nthen go"\n', newline="")
    first = read_extract(spark, str(tmp_path / "first.csv"), "then").orderBy("IDREF").collect()
    assert [tuple(r) for r in first] == [
        ("1", 'say "hi", twice\nthen go', " 7", "then"),
        ("2", "back\\slash", None, "then"),
        ("3", None, "02082020", "then"),
        ("4", None, "  x ", "then"),
    ]
    second = read_extract(spark, str(tmp_path / "second.csv"), "then")
    assert second.select("IDREF", "OCCTXT", "AGE", "SOURCE_PERIOD").collect() == first[:1]
