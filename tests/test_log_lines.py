"""Decoding of single log lines, on lines made up for the test."""

import pytest

from shopflow.operators import logs

ADD = '{"timestamp":"04:03:2024 7:05:09","CustomerId":"1_CId","EventType":{"AddToCart":{"ProductId":"2_PId","Price":%s}},"Source":"a.example"}'
BUY = ('{"timestamp":"04:03:2024 7:05:09","CustomerId":"1_CId","EventType":{"Purchase":['
       '{"ProductId":"2_PId","Price":3,"Quantity":"2"},{"ProductId":"4_PId","Price":"1.5"}]},"Source":"a.example"}')


def _decoded(spark, line):
    return logs.decode_lines(spark.createDataFrame([(1, line)], "line_id BIGINT, line STRING"))


@pytest.mark.parametrize("line,whole", [
    (ADD % 5, True), (f"  {ADD % 5} ", True), (f"{ADD % 5} junk", False), (ADD % 5 + ADD % 5, False), ((ADD % 5)[:-4], False),
    ("[1]", False), ("", False), (None, False),
])
def test_only_one_whole_object_is_a_log_line(spark, line, whole):
    row = _decoded(spark, line).first()
    assert row["is_json"] is whole
    assert (row["CustomerId"] == "1_CId") is whole


@pytest.mark.parametrize("price,number", [("276", 276.0), ("2.5", 2.5), ('"12.5"', None), ("null", None), ('"NaN"', None), ('"Infinity"', None)])
def test_cart_prices_are_finite_numbers_or_null(spark, price, number):
    assert logs.add_to_cart_feed(_decoded(spark, ADD % price)).first()["Price"] == number


def test_cart_text_and_purchase_lines(spark):
    row = logs.add_to_cart_text(_decoded(spark, ADD % 276)).first()
    assert (row["ProductId"], row["Price"]) == ("2_PId", "276")
    assert logs.add_to_cart_text(_decoded(spark, ADD % "null")).count() == 0
    lines = logs.purchase_lines(_decoded(spark, BUY)).collect()
    assert [(r["ProductId"], r["Price"], r["Quantity"]) for r in lines] == [("2_PId", "3", "2"), ("4_PId", "1.5", None)]
