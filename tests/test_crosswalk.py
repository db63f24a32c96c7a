"""The area crosswalk against its SQL statement, and each kind of match on names made up for the tests."""

import pytest

from civmetrics.operators.matching import LOST, lost_character_matches
from civmetrics.plans import crosswalk
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sample_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_matches_sql(spark, folder):
    src = sample_dir(folder)
    assert_same_rows(crosswalk.build_area_crosswalk(spark, src), duck_for(src).sql(crosswalk.AREA_CROSSWALK_SQL))


def test_every_kind_of_match(spark):
    names = ["Arden", "ARDEN", "belmor ", "São Lume", "Sao Lume", "Kestrel Bay", "Kestrel Bax", "Ünn", "x", "y", None]
    asked = {"Arden": ("exact", "Arden", 1), "arden": ("ambiguous", None, 2), "Belmor": ("normalized", "belmor ", 1), "Nowhere": ("none", None, 0),
             f"S{LOST}o Lume": ("ambiguous", None, 2), f"São Lum{LOST}": ("repaired", "São Lume", 1), f" K{LOST}strel Bay": ("repaired", "Kestrel Bay", 1),
             f"{LOST}{LOST}n": ("repaired", "Ünn", 1), f"{LOST}": ("ambiguous", None, 2), f"Kestrel{LOST}": ("none", None, 0), "": ("none", None, 0)}
    countries = spark.createDataFrame([(c,) for c in [*asked, "Arden", None]], "country string")
    found = crosswalk.area_crosswalk(countries, spark.createDataFrame([("s", n) for n in names + names], "source_table string, name string"), ["s"]).collect()
    assert {r.country: (r.match, r.source_name, r.candidates) for r in found} == asked and len(found) == len(asked)


def test_lost_characters_match_like_wildcards(spark):
    names = ["aaaa", "aaab", "abab", "bbbbbbbbb", "bbbbabbbb", "😀bcd", "abcde"]
    damaged = [f"aaa{LOST}", f"{LOST}{LOST}ab", f"bbbb{LOST}bbbb", f"{LOST}bcd", f"{LOST * 5}", f"{LOST}aaaaaaa", ""]
    agree = lambda d, n: len(d) == len(n) and all(x in (LOST, y) for x, y in zip(d, n))
    found = lost_character_matches(spark.createDataFrame([(d,) for d in damaged], "damaged string"),
                                   spark.createDataFrame([("s", n) for n in names], "source string, name string"), ["s"])
    assert sorted((r.damaged, r.name) for r in found.collect()) == sorted((d, n) for d in damaged for n in names if agree(d, n))
