"""Small deliveries with answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import pytest

from tables import biz, frame, write_tables
from venuelens.plans import business, checkins, tips


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_attributes_and_hours_are_one_object_each(spark):
    table = frame(spark, "business", [
        biz("a", attributes='{"WiFi": "no", "Noise": null, "WiFi": "u\'free\'"}', hours='{"Monday": "9:0-17:30"}'),
        biz("b", attributes='{"WiFi": "no"} junk', hours='{"Monday": "9:0-17:0"} {}'), biz("c", attributes="[]")])
    assert sorted(rows(business.attribute_rows(table))) == [("a", "Noise", None), ("a", "WiFi", "u'free'")]
    assert rows(business.hours_rows(table)) == [("a", "Monday", 540, 1050)]


def test_quality_report(spark):
    table = spark.createDataFrame([("x", 0.0), ("x", -0.0), ("", None), (None, 1.5)], "name string, stars double")
    want = [("name", 4, 1, 1, 2), ("stars", 4, 1, None, 2)]
    assert sorted(rows(business.quality_report(table))) == want
    assert sorted(rows(business.quality_report(table.where("false")))) == [("name", 0, 0, 0, 0), ("stars", 0, 0, None, 0)]


def test_city_variants(spark):
    cities = ["Las Vegas", "Las Vegas", "las  vegas", " Las Vegas ", "Montréal", "MONTREAL", "Montréal", None, " "]
    table = frame(spark, "business", [biz(f"b{i}", city=c, state="nv" if i == 2 else "NV") for i, c in enumerate(cities)]
                  + [biz("other", city="las vegas", state="AZ")])
    found = {(r["city"], r["state"]): (r["canonical_city"], r["canonical_state"], r["businesses"])
             for r in business.city_variants(table).collect()}
    assert found == {
        ("Las Vegas", "NV"): ("Las Vegas", "NV", 2), ("las  vegas", "nv"): ("Las Vegas", "NV", 1),
        (" Las Vegas ", "NV"): ("Las Vegas", "NV", 1), ("las vegas", "AZ"): ("las vegas", "AZ", 1),
        ("Montréal", "NV"): ("MONTREAL", "NV", 1), ("MONTREAL", "NV"): ("MONTREAL", "NV", 1),
        ("Montréal", "NV"): ("MONTREAL", "NV", 1), (None, "NV"): (None, "NV", 1), (" ", "NV"): (None, "NV", 1)}


def test_chain_presence(spark):
    table = frame(spark, "business", [biz(f"a{i}", name="Chain", city="x" if i < 3 else None, stars=float(i)) for i in range(5)]
                  + [biz("a0", name="Chain", city="x", stars=0.0)] + [biz(f"b{i}", name="Small") for i in range(4)])
    assert sorted(rows(business.chain_presence(table)), key=repr) == [
        ("Chain", "x", "ZZ", 3, 1.0), ("Chain", None, "ZZ", 2, 3.5)]


def test_visits_by_local_hour(spark):
    """Phoenix has no summer time, Los Angeles has."""
    table = frame(spark, "business", [biz("la", state="ca"), biz("ph", state="AZ"), biz("no", state=None)])
    visits = frame(spark, "checkin", [
        {"business_id": "la", "date": "2019-01-01 02:10:00, 2019-07-01 02:59:59, 2019-07-02 02:00:00, 2019-02-30 02:00:00, 2019-07-02"},
        {"business_id": "ph", "date": "2019-07-01 02:10:00"}, {"business_id": "no", "date": "2019-07-01 02:10:00"},
        {"business_id": "unknown", "date": "2019-07-01 02:10:00"}])
    assert sorted(rows(checkins.visits_by_local_hour(visits, table)), key=repr) == [
        ("AZ", 19, 1, 1.0), ("CA", 18, 1, pytest.approx(1 / 3)), ("CA", 19, 2, pytest.approx(2 / 3)), (None, None, 1, 1.0)]


def test_words_of_a_business_named_like_a_number(spark, scratch):
    data = write_tables(spark, scratch, business=[biz("a", name="1900"), biz("b", name="Other")], tip=[
        {"business_id": "a", "text": "Great soup, great bread"}, {"business_id": "b", "text": "great"}])
    assert rows(tips.named_business_term_frequencies(spark, data, "1900")) == [("great", 2), ("bread", 1), ("soup", 1)]
